"""Read and restore CSV exports of order lines, as files or as the line archive (one row per file line).

Ingestion and validation share the same parsing logic. Lines end with LF or CRLF and are split into fields
by ``functions.csv_text``. Spark's built-in CSV reader would drop tab-only lines, end a record at a carriage
return inside quotes, and fail on records with too many fields.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.csv_text import is_blank, split_record, parse_fields
from waybill.schema import HEADERS
from waybill.sources.scratch import stage

CSV_DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
LINES_PER_PART = 100_000
# By default a file stream skips files that are a week older than the newest it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at or below ``path`` as typed records, using the original headers as column names.

    The first line of each file and blank lines are skipped. Fields are mapped by position; missing fields
    are null and extra fields are ignored. Files are scanned once, with large files split across tasks.
    """
    return _split_records(spark.read.options(**_TEXT_READ_OPTIONS).text(path)).select(
        *parse_fields("fields")
    )


def stream_exports(
    spark: SparkSession, landing_path: str, max_files: int | None = None
) -> DataFrame:
    """Stream records from a landing directory, parsing them like ``read_exports`` and adding ``source_file_name``.

    An export is either a single file or a ``file_name=<name>`` directory of part files, each with a header.
    """
    reader = spark.readStream.schema("value string").options(
        **_TEXT_READ_OPTIONS, **MAX_FILE_AGE_OPTIONS
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _split_records(reader.text(landing_path)).select(
        *parse_fields("fields"), "source_file_name"
    )


def _split_records(lines: DataFrame) -> DataFrame:
    lines = lines.select(
        _is_header().alias("is_header"),
        _line_text(),
        _export_name().alias("source_file_name"),
    )
    records = lines.where(~F.col("is_header") & ~is_blank(F.col("line_text")))
    return records.withColumn("fields", split_record(F.col("line_text")))


def _is_header() -> Column:
    """Flag the first line that a task reads from the first block of each file.

    Spark does not number the lines of a text file, and a window function would require a full shuffle.
    Instead, an Arrow UDF compares each row with the previous one. It receives one hash per line, not the text.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = [0]
        for batch in batches:
            hashes = np.concatenate([hashes[-1:], batch])
            yield pa.array(hashes[1:] != hashes[:-1])

    block_start = F.col("_metadata.file_block_start")
    is_first_in_block = differs_from_previous.asNondeterministic()(
        F.xxhash64("_metadata.file_path", block_start)
    )
    return is_first_in_block & (block_start == 0)


def _line_text() -> Column:
    line = F.make_valid_utf8("value")
    return (
        F.when(F.endswith("value", F.lit("\r")), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text")
    )


def _export_name() -> Column:
    path = _percent_decode(F.col("_metadata.file_path"))
    partition = F.regexp_extract(path, "/file_name=([^/]+)/", 1)
    return F.when(partition != "", _percent_decode(partition)).otherwise(
        F.substring_index(path, "/", -1)
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the small files at ``path``, such as branch exports, as one row per file."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        _export_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("file_text"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as line archive rows.

    A file may be split across tasks. Each task numbers the lines in its own block, and those numbers
    are then offset by the line counts of the preceding blocks.
    """
    block_key = ["file_path", "file_block_start"]
    lines = (
        spark.read.options(**_TEXT_READ_OPTIONS)
        .text(path)
        .select(
            _export_name().alias("file_name"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
            _line_text(),
        )
    )
    lines = stage(lines, "export-lines")
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = lines.groupBy(block_key).agg(
        (last_line_no - F.max("serial")).alias("offset")
    )
    line_no = F.col("serial") + F.col("offset")
    return lines.join(offsets, block_key).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def filter_export_records(export_lines: DataFrame) -> DataFrame:
    """Filter headers and blank lines out of the line archive."""
    return export_lines.where((F.col("line_no") != 1) & ~is_blank(F.col("line_text")))


def restore_records(export_lines: DataFrame, path: str) -> None:
    """Write the archived records as CSV files with a header, one per task and without a shuffle.

    The low 33 bits of ``monotonically_increasing_id`` are the row index within a task, so 0 marks its first row.
    """
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0
    lines = filter_export_records(export_lines).select(_prepend_header(is_first_row))
    lines.write.option("maxRecordsPerFile", 0).text(path)


def restore_files(
    export_lines: DataFrame, landing_path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append the archived exports to a landing directory under their original names.

    Each export is written as a directory of part files, so large exports can be written in parallel.
    """
    part_window = Window.partitionBy("file_name", "part").orderBy("line_no")
    lines = (
        filter_export_records(export_lines)
        .withColumn("part", F.floor(F.col("line_no") / lines_per_part))
        .withColumn("value", _prepend_header(F.row_number().over(part_window) == 1))
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "value")
    )
    writer = lines.write.option("maxRecordsPerFile", 0).mode("append")
    writer.partitionBy("file_name", "part").text(landing_path)


def _prepend_header(is_first_row: Column) -> Column:
    header = F.when(is_first_row, ",".join(HEADERS) + "\n").otherwise("")
    return F.concat(header, F.col("line_text"))
