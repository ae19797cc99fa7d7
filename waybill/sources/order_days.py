"""An index from each order to the days that contain its lines, used for partition pruning.

The index is stored in a hidden directory inside the table, with a digest of each partition's file paths.
A partition changed by another job or an interrupted run no longer matches its digest and is reindexed.
Entries are never deleted; at worst, a stale entry causes an unnecessary partition scan.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import filter_to_batch_orders
from waybill.sources import files
from waybill.sources.day_table import Day, DayTable
from waybill.sources.scratch import Scratch
from waybill.sources.state import OrderState, get_order_ranges


@dataclass(frozen=True)
class OrderDays:
    table: DayTable

    def days_of(self, existing_df: DataFrame, incoming_df: DataFrame) -> list[Day]:
        """Return the days in ``existing_df``, the current table, that may contain orders from ``incoming_df``.

        Also indexes the incoming rows. Call ``mark_current`` after writing them to the table.
        """
        spark = self.table.spark
        saved_digests = files.read_json(spark, self._digests_file) or {}
        changed_days = [
            day
            for day, digest in self._digests()
            if saved_digests.get(str(day)) != digest
        ]
        index = OrderState(spark, self._folder)
        version = index.next_version()
        incoming_df = incoming_df.select("order_id", self.table.day_column)
        with Scratch(spark, "order-days") as scratch:
            reindexed_df = (
                existing_df.where(self.table.on_days(changed_days))
                .select(incoming_df.columns)
                .distinct()
            )
            reindexed_df = (
                scratch.stage(reindexed_df) if changed_days else incoming_df.limit(0)
            )
            ranges = get_order_ranges(reindexed_df.union(incoming_df))
            entries = index.before(version, ranges, incoming_df.schema).union(
                reindexed_df
            )
            days = list(
                self.table.count_by_day(filter_to_batch_orders(entries, incoming_df))
            )
            index.write(version, ranges, entries.union(incoming_df).dropna().distinct())
        return days

    def mark_current(self) -> None:
        """Save the current partition digests to mark the index as up to date."""
        files.write_json(
            self.table.spark,
            self._digests_file,
            {str(day): digest for day, digest in self._digests()},
        )

    def _digests(self) -> list[tuple[Day, int]]:
        return (
            self.table.data_files()
            .groupBy(self.table.day_column)
            .agg(F.bit_xor(F.xxhash64("path")))
            .collect()
        )

    @property
    def _folder(self) -> str:
        return f"{self.table.path}/_index/order_days"

    @property
    def _digests_file(self) -> str:
        return f"{self._folder}/_days.json"
