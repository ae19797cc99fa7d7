"""Date-partitioned Parquet tables, such as bronze and silver.

The tables work with any Parquet reader. Two hidden metadata files are stored next to the partitions:
the schema, which keeps an empty table readable and avoids schema merging when columns are added, and
a rewrite manifest, which is used to recover an interrupted rewrite. Concurrent writers are not supported.
"""

import secrets
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.session import WIDE_ROW_SETTINGS, run_concurrently, sql_defaults
from waybill.sources import files, tables
from waybill.sources.scratch import Scratch

Day = date | None
Layout = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Enough for most days to get their own shuffle partition, so splitting a skewed day does not fragment
# others. Above this number, Spark stops tracking the exact size of each partition.
_DAY_PARTITIONS = 2000

# Per-file overhead dominates when writing many small partitions, so keep every core busy.
_WRITE_SETTINGS = WIDE_ROW_SETTINGS | {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# On mounted file systems, Hadoop writes a checksum file for every file. Parquet pages already have checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class RowCountError(RuntimeError):
    """Raised when replacement partitions do not have the expected row counts."""


@dataclass(frozen=True)
class DayTable:
    """A table at ``path``, partitioned by the date in ``day_column``. Null dates get their own partition."""

    spark: SparkSession
    path: str
    day_column: str = "order_date"

    def exists(self) -> bool:
        return tables.is_committed(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, using the staged copy of any partitions whose rewrite was interrupted."""
        tables.require_committed(self.spark, self.path)
        schema = files.read_json(self.spark, self._schema_file)
        reader = (
            self.spark.read.schema(StructType.fromJson(schema))
            if schema
            else self.spark.read
        )
        with self._listing():
            existing_df = reader.parquet(self.path)
        pending = self._pending_rewrite()
        if pending is None:
            return existing_df
        days, staged_df = pending
        return existing_df.where(~self.on_days(days)).unionByName(
            staged_df, allowMissingColumns=True
        )

    def data_files(self) -> DataFrame:
        """List the partition date, ``bytes`` and ``path`` of every data file without reading its contents."""
        with self._listing():
            files_df = self.spark.read.format("binaryFile").load(self.path)
        day = F.regexp_extract(
            "path", f"/{self.day_column}=([^/]+)/[^/]+$", 1
        ).try_cast("date")
        return files_df.select(
            day.alias(self.day_column), F.col("length").alias("bytes"), "path"
        )

    def on_days(self, days: Collection[Day]) -> Column:
        """Build a partition filter for ``days`` that never evaluates to null."""
        date_literals = ", ".join(f"DATE '{day}'" for day in days if day is not None)
        is_selected = (
            F.expr(f"{self.day_column} IN ({date_literals})")
            if date_literals
            else F.lit(False)
        )
        return F.when(F.isnull(self.day_column), None in days).otherwise(is_selected)

    def count_by_day(self, rows: DataFrame) -> dict[Day, int]:
        """Count ``rows`` per day. Only one row per day is collected, regardless of data volume."""
        return dict(rows.groupBy(self.day_column).count().collect())

    def overwrite(self, rows: DataFrame) -> int:
        """Replace the whole table and return the number of rows written."""
        return self._write(
            self._spread(rows), "overwrite", partitionOverwriteMode="static"
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if the path has no data. Raise if it contains uncommitted data."""
        if not files.exists(self.spark, self._schema_file) and not files.glob(
            self.spark, f"{self.path}/[^_.]*"
        ):
            self.append(tables.create_empty_df(self.spark, schema))
        tables.require_committed(self.spark, self.path)

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` as new files and return the number of rows written.

        Each append uses its own temporary directory. By default all appends share one, so a commit
        would also publish any files left there by a killed job.
        """
        self.recover()
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))
        }
        return self._write(self._spread(rows), "append", **attempt_options)

    def replace_days(
        self,
        days: Collection[Day],
        rows: DataFrame,
        expected_rows: Mapping[Day, int] | None = None,
        layout: Layout | None = None,
    ) -> int:
        """Overwrite the partitions for ``days`` with ``rows``, leaving other partitions untouched.

        Before any existing file is deleted, the rows are staged in the shared directory, counted, and
        validated against ``expected_rows`` if given. They may therefore be derived from this table; in
        that case, call ``recover`` before reading it. ``layout`` distributes the rows across write tasks.
        Returns the number of rows written.
        """
        self.recover()
        if not days:
            return 0
        with Scratch(self.spark, "rewrite") as scratch:
            staged_path = f"{scratch.path}/rows"
            staged_df = tables.write_table(rows, staged_path)
            row_counts = self.count_by_day(staged_df)
            _validate_row_counts(days, row_counts, expected_rows)
            manifest = {
                "days": [day and day.isoformat() for day in days],
                "path": staged_path,
                "schema": staged_df.schema.jsonValue(),
            }
            files.write_json(self.spark, self._rewrite_file, manifest)
            self._publish(days, staged_df, row_counts, layout or self._spread)
        return sum(row_counts.values())

    def recover(self) -> None:
        """Complete an interrupted rewrite, if there is one."""
        pending = self._pending_rewrite()
        if pending is not None:
            days, staged_df = pending
            self._publish(days, staged_df, self.count_by_day(staged_df), self._spread)

    def _pending_rewrite(self) -> tuple[list[Day], DataFrame] | None:
        manifest = files.read_json(self.spark, self._rewrite_file)
        if manifest is None:
            return None
        staged_df = self.spark.read.schema(
            StructType.fromJson(manifest["schema"])
        ).parquet(manifest["path"])
        return [day and date.fromisoformat(day) for day in manifest["days"]], staged_df

    def _publish(
        self,
        days: Collection[Day],
        staged_df: DataFrame,
        nonempty_days: Collection[Day],
        layout: Layout,
    ):
        self._write(layout(staged_df), "overwrite", partitionOverwriteMode="dynamic")
        run_concurrently(
            self.spark, self._overwrite_with_nothing, set(days) - set(nonempty_days)
        )
        files.write_json(self.spark, self._rewrite_file, None)

    def _overwrite_with_nothing(self, day: Day) -> None:
        """Truncate one partition. Dynamic overwrite cannot do this because it skips partitions with no new rows."""
        partition_dir = f"{self.path}/{self.day_column}={day or _NULL_PARTITION}"
        if files.exists(self.spark, partition_dir):
            empty_df = self.spark.range(0).withColumn(
                self.day_column, F.lit(day).cast("date")
            )
            writer = empty_df.write.options(
                partitionOverwriteMode="static", **{tables.SUCCESS_MARKER_OPTION: False}
            )
            writer.mode("overwrite").partitionBy(self.day_column).parquet(partition_dir)

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Rebalance by day, keeping each small day in one task and splitting large days across tasks."""
        return rows.hint("rebalance", _DAY_PARTITIONS, self.day_column)

    def _write(self, rows: DataFrame, mode: str, **options: str) -> int:
        rows, observation = tables.counted(rows)
        writer = (
            tables.writer_with_success_marker(rows)
            .options(**_NO_CHECKSUM_FILES, **options)
            .mode(mode)
        )
        with sql_defaults(rows.sparkSession, _WRITE_SETTINGS):
            writer.partitionBy(self.day_column).parquet(self.path)
        self._record_columns(rows.schema)
        return observation.get["rows"]

    def _record_columns(self, schema: StructType) -> None:
        existing = files.read_json(self.spark, self._schema_file) or {
            "type": "struct",
            "fields": [],
        }
        existing_names = {field["name"] for field in existing["fields"]}
        new_fields = [
            field.jsonValue()
            for field in schema.toNullable()
            if field.name not in existing_names
        ]
        if new_fields:
            files.write_json(
                self.spark,
                self._schema_file,
                {**existing, "fields": existing["fields"] + new_fields},
            )

    def _listing(self):
        """Limit partition discovery to one task per core, instead of Spark's one task per directory."""
        cores = self.spark.sparkContext.defaultParallelism
        return sql_defaults(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores},
        )

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_schema.json"

    @property
    def _rewrite_file(self) -> str:
        return f"{self.path}/_rewrite.json"


def _validate_row_counts(
    days: Collection[Day], actual: Mapping[Day, int], expected: Mapping[Day, int] | None
):
    unexpected_days = set(actual) - set(days)
    if unexpected_days:
        raise RowCountError(
            f"rows lie outside the days to replace: {sorted(map(str, unexpected_days))}"
        )
    mismatched_days = [
        str(day) for day in expected or () if actual.get(day, 0) != expected[day]
    ]
    if mismatched_days:
        raise RowCountError(
            f"unexpected row counts on {sorted(mismatched_days)}; the table was not changed"
        )
