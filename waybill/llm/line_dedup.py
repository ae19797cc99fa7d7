"""Dropping lines that many documents share, such as menus, footers and licences. Built-in functions only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.documents import DOCUMENT_KEY, join_results, select_texts
from waybill.llm.text import WHITESPACE
from waybill.operators.joins import null_safe_join
from waybill.sources.scratch import Scratch, stage


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Every row with the repeated lines dropped from its ``text``, and with ``n_lines`` and ``n_dropped``.

    Lines end at a line feed, and are compared without outer white space and with A-Z in lower case. A line
    of at least ``min_length`` characters that occurs in at least ``min_documents`` documents stays only in
    the one with the least id, as often as it occurs there.

    A null or empty text is one empty line and stays as it is; a text that loses all lines becomes empty.
    Rows with the same id count as one document, and each is returned. Rows without an id take no part and
    are returned unchanged. An empty table gives an empty one.

    Only 128-bit hashes of lines are counted and joined. The texts are shuffled once, and the work on each
    is linear in its length.
    """
    with Scratch(docs.sparkSession, "lines") as scratch:
        lines = scratch.stage(_hash_lines(docs, min_length))
        repeated = (
            lines.groupBy("line_hash")
            .agg(
                F.count_distinct("doc_id").alias("documents"),
                F.min("doc_id").alias("owner"),
            )
            .where(F.col("documents") >= min_documents)
        )
        dropped = (
            null_safe_join(
                lines, repeated, ["line_hash"], where=F.col("doc_id") != F.col("owner")
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_set("position")).alias("positions"))
        )
        return join_results(
            docs,
            stage(dropped, "dropped-lines"),
            lambda found: _reassemble_text(found["positions"]),
        )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    line = F.col("line")
    is_ascii = F.length(line) == F.octet_length(line)
    folded = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        select_texts(docs)
        .where(F.isnotnull("doc_id"))
        .select(*DOCUMENT_KEY, F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", F.btrim(line, F.lit(WHITESPACE)))
        .where(F.length(line) >= min_length)
        .select(*DOCUMENT_KEY, "position", F.unhex(F.md5(folded)).alias("line_hash"))
    )


def _reassemble_text(positions: Column) -> Column:
    """The text without the lines at the ascending ``positions``, and the counts of its lines."""

    def flags_through(position: Column, index: Column) -> Column:
        kept_before = position - F.coalesce(F.get(positions, index - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(False), kept_before), F.array(F.lit(True)))

    is_dropped = F.flatten(F.transform(positions, flags_through))
    kept = F.zip_with(
        _split_lines(),
        is_dropped,
        lambda line, drop: F.when(~drop.eqNullSafe(True), line),
    )
    return F.struct(
        F.when(positions.isNull(), F.col("text"))
        .otherwise(F.array_join(kept, "\n"))
        .alias("text"),
        F.array_size(_split_lines()).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(positions), F.lit(0)).cast("long").alias("n_dropped"),
    )
