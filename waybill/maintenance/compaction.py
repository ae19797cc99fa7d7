"""Small-file compaction for day-partitioned tables."""

import logging
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.day_table import Day, DayTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(
    spark: SparkSession, table_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> set[Day]:
    """Compact day partitions that have too many files, leaving rows unchanged, and return the rewritten days.

    A partition may have one file if it fits in ``target_bytes``, otherwise up to twice as many files as its
    size requires. Merging small files reduces their total size, so a partition may need fewer files than
    estimated and take another pass. Each pass at least halves its file count.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    table = DayTable(spark, table_path)
    table.recover()
    rewritten_days: set[Day] = set()
    while files_wanted := _find_days_to_compact(table, target_bytes):
        df = table.read().where(table.on_days(files_wanted))
        layout = partial(_repartition_for_compaction, table, files_wanted)
        table.replace_days(
            files_wanted, df, expected_rows=table.count_by_day(df), layout=layout
        )
        rewritten_days.update(files_wanted)
        if max(files_wanted.values()) == 1:
            break
    log.info("compaction: %d days rewritten", len(rewritten_days))
    return rewritten_days


def get_file_stats_by_day(table: DayTable) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) of each day partition."""
    return (
        table.data_files()
        .groupBy(table.day_column)
        .agg(F.count("*").cast("int").alias("files"), F.sum("bytes").alias("bytes"))
    )


def _find_days_to_compact(table: DayTable, target_bytes: int) -> dict[Day, int]:
    """Return the target file count for each day partition that has too many files."""
    target_counts = {}
    for day, file_count, total_bytes in get_file_stats_by_day(table).collect():
        target_count = math.ceil(total_bytes / target_bytes)
        if file_count > (1 if target_count == 1 else 2 * target_count):
            target_counts[day] = target_count
    return target_counts


def _repartition_for_compaction(
    table: DayTable, files_wanted: dict[Day, int], staged: DataFrame
) -> DataFrame:
    """Repartition each day's rows evenly into one bucket per target file.

    Rows are hashed by staged file name and row index, which is deterministic across task retries and
    unaffected by key skew.
    """
    map_entries = ", ".join(
        f"'{day}', {file_count}" for day, file_count in files_wanted.items()
    )
    day_key = F.coalesce(F.col(table.day_column).cast("string"), F.lit(str(None)))
    bucket = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"),
        F.expr(f"map({map_entries})")[day_key],
    )
    large_day_files = sum(
        file_count for file_count in files_wanted.values() if file_count > 1
    )
    num_partitions = max(
        2 * large_day_files, staged.sparkSession.sparkContext.defaultParallelism
    )
    return (
        staged.withColumn("_slot", bucket)
        .repartition(num_partitions, table.day_column, "_slot")
        .drop("_slot")
    )
