"""Five-stage pipeline that turns a raw corpus into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. All stages except the
last preserve their input columns. See each operator's docstring for how it handles edge cases.
"""

import argparse
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.lines import named
from waybill.llm.jaccard_join import drop_near_duplicates
from waybill.llm.line_dedup import drop_repeated_lines
from waybill.llm.mixing import mix_sources
from waybill.llm.pieces import PieceModel, tokenize
from waybill.llm.queries import read_documents, read_labels, train_toxicity_from_labels
from waybill.llm.toxicity import toxicity_score
from waybill.session import build_session
from waybill.sources import files
from waybill.sources.scratch import Scratch, stage
from waybill.sources.tables import (
    SUCCESS_MARKER,
    writer_with_success_marker,
    read_table,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the dataset's labels and drop documents that score 0.5 or higher."""
    return docs.where(
        toxicity_score(train_toxicity_from_labels(docs, read_labels(spark, sf_dir)))
        < 0.5
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each repeated line only in the first document that contains it, and recompute ``n_chars``."""
    deduped_df = drop_repeated_lines(_pack_rows(docs))
    return _unpack_rows(
        deduped_df.withColumn("row", F.col("row").withField("text", F.col("text")))
    ).withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row each time a document is sampled."""
    return _unpack_rows(mix_sources(_pack_rows(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, its token count, and whether the ids decode to the original text."""
    return tokenize(docs, PieceModel()).select(
        "doc_id",
        "lang",
        "source",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    *preprocessing_stages, (_, final_transform) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for _, transform in preprocessing_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir), "tokens")


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output_path: str) -> str:
    """Like ``run``, but checkpoint each stage under ``output_path`` and return the final checkpoint directory.

    Stages with a completed checkpoint are skipped, so use a separate path for each corpus. Every attempt at a
    stage writes to a new directory; partial output from an interrupted attempt is neither read nor removed.
    """
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        markers = files.glob(spark, f"{output_path}/{name}/*/{SUCCESS_MARKER}")
        checkpoint_dir = (
            posixpath.dirname(min(markers))
            if markers
            else f"{output_path}/{name}/{uuid.uuid4().hex}"
        )
        if not markers:
            writer_with_success_marker(transform(spark, docs, sf_dir)).parquet(
                checkpoint_dir
            )
        docs = read_table(spark, checkpoint_dir)
    return checkpoint_dir


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into token ids, and print where they are."
    )
    parser.add_argument("folder", help="holds the Parquet tables documents and labels")
    parser.add_argument(
        "output",
        help="gets the result of each stage; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    print(
        run_with_checkpoints(build_session("waybill-corpus"), args.folder, args.output)
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns and pack the full row into a ``row`` struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", "source", F.struct(*map(named, docs.columns)).alias("row")
    )


def _unpack_rows(docs: DataFrame) -> DataFrame:
    return docs.select("row.*")


if __name__ == "__main__":
    main()
