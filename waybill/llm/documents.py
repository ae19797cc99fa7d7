"""Helpers for keying and sampling documents, and joining results back while preserving input columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.lines import unused_column_name

# ``version`` is a hash of the text. It distinguishes results for rows with the same ID but different text.
DOCUMENT_KEY = ("doc_id", "version")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``."""
    return docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns."""
    temp_name = unused_column_name(df, "_fields")
    struct_df = df.withColumn(temp_name, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` onto ``docs`` and add the columns that ``build_fields`` derives from each result.

    ``results`` must have at most one row per ``DOCUMENT_KEY``. ``build_fields`` receives that row as a
    struct (null for unmatched documents) and returns a struct of output columns.
    """
    temp_name = unused_column_name(docs, "_finding")
    result = F.col(temp_name)
    join_condition = [
        F.col("doc_id") == result["doc_id"],
        F.hash("text") == result["version"],
    ]
    joined = docs.join(
        results.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )
    return with_struct_fields(joined, build_fields(result)).drop(temp_name)


def draw_sample(
    docs: DataFrame,
    fraction: Column | float,
    max_rows: int,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Deterministically sample ``fraction`` of the rows and return ``columns`` for up to ``max_rows``, in hash order."""
    sample_hash = F.xxhash64("doc_id", "text")
    sampled = docs.where(F.pmod(sample_hash, 1 << 40) / (1 << 40) < fraction)
    output_columns = [column.alias(name) for name, column in columns.items()]
    return (
        sampled.select(sample_hash.alias("_draw"), *output_columns)
        .orderBy("_draw")
        .limit(max_rows)
        .drop("_draw")
    )
