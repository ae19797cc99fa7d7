"""State for incremental jobs, stored as Parquet tables with one version per batch.

Each version is derived from the previous one, and writes alternate between two slots (double buffering).
This makes retries idempotent, and neither the files read nor the storage used grow with the number of batches.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.sources import files, tables

# Order IDs increase over time, so a batch touches the latest ranges plus one for each late-arriving order.
ORDERS_PER_RANGE = 1 << 16
# Range IDs wrap around at this limit, which bounds the size of any list of ranges.
MAX_RANGES = 1 << 18


@dataclass(frozen=True)
class SnapshotState:
    """A state table that each batch rewrites in full."""

    spark: SparkSession
    path: str

    def with_previous(self, version: int, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous version, if there is one."""
        if version == 0:
            return df
        return self.spark.read.parquet(self._folder(version - 1)).unionByName(df)

    def plus_previous(
        self, version: int, increments: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Add ``increments`` to the previous version's running totals, grouped by ``key_columns``."""
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in key_columns
        ]
        return self.with_previous(version, increments).groupBy(*key_columns).agg(*sums)

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as this version and return a DataFrame backed by the written files."""
        return tables.write_table(df, self._folder(version))

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot-{version % 2}"


@dataclass(frozen=True)
class OrderState:
    """A narrow state table partitioned by ``order_id`` range. A batch reads and writes only the affected ranges.

    A version is committed by writing its manifest, which maps each range to its slot.
    """

    spark: SparkSession
    path: str

    def next_version(self) -> int:
        manifests = (
            files.read_json(self.spark, self._note_file(slot)) for slot in (0, 1)
        )
        return max(
            (manifest["version"] + 1 for manifest in manifests if manifest), default=0
        )

    def before(
        self, version: int, ranges: Collection[int], schema: StructType
    ) -> DataFrame:
        """Read ``ranges`` from the previous version."""
        slots = self._slots(version - 1)
        paths = [
            f"{self.path}/range={range_id}/slot={slots[range_id]}"
            for range_id in ranges
            if range_id in slots
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else tables.create_empty_df(self.spark, schema)
        )

    def write(self, version: int, ranges: Collection[int], df: DataFrame) -> None:
        """Write a version that replaces the contents of ``ranges`` with ``df``, leaving other ranges unchanged."""
        slots = self._slots(version - 1)
        slot_zero_ranges = ", ".join(
            str(range_id) for range_id in ranges if slots.get(range_id) == 0
        )
        observation = Observation()
        partitioned_df = (
            df.withColumn("range", _order_range_id())
            .hint("rebalance", "range")
            .withColumn(
                "slot", F.expr(f"IF(range IN ({slot_zero_ranges or -1}), 1, 0)")
            )
            .observe(observation, F.collect_set("range").alias("ranges"))
        )
        new_slots = {
            range_id: slots[range_id] for range_id in slots.keys() - set(ranges)
        }
        if ranges:
            writer = partitioned_df.write.option(
                "partitionOverwriteMode", "dynamic"
            ).mode("overwrite")
            writer.partitionBy("range", "slot").parquet(self.path)
            new_slots |= {
                range_id: int(slots.get(range_id) == 0)
                for range_id in observation.get["ranges"]
            }
        files.write_json(
            self.spark,
            self._note_file(version),
            {"version": version, "slots": list(new_slots.items())},
        )

    def _slots(self, version: int) -> dict[int, int]:
        if version < 0:
            return {}
        manifest = files.read_json(self.spark, self._note_file(version))
        if not manifest or manifest["version"] != version:
            raise tables.UncommittedTableError(
                f"{self.path} does not hold version {version}"
            )
        return dict(manifest["slots"])

    def _note_file(self, version: int) -> str:
        return f"{self.path}/_version-{version % 2}.json"


def get_order_ranges(df: DataFrame) -> list[int]:
    """Return the distinct ``OrderState`` range IDs for the orders in ``df``."""
    return [
        range_id for (range_id,) in df.select(_order_range_id()).distinct().collect()
    ]


def _order_range_id() -> Column:
    return F.expr(f"pmod(coalesce(order_id, 0) DIV {ORDERS_PER_RANGE}, {MAX_RANGES})")
