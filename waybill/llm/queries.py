"""Queries that run each operator on a dataset directory, replacing long outputs with SHA-256 digests.

The directory contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. Classifiers are trained
on 80% of the documents, and the rest are flagged as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.jaccard_join import near_duplicate_components
from waybill.llm.language_id import identify_languages, train_language_model
from waybill.llm.line_dedup import drop_repeated_lines
from waybill.llm.mixing import mix_sources
from waybill.llm.neighbours import build_bit_index, nearest_neighbours
from waybill.llm.pieces import PieceModel, tokenize
from waybill.llm.substring_dedup import remove_repeated_words
from waybill.llm.suffix_dedup import remove_repeated_bytes
from waybill.llm.top_k import exact_top_k
from waybill.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity_model


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read toxicity labels for a random sample of the corpus: ``doc_id`` and ``toxic`` (0, 1 or null)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def train_toxicity_from_labels(
    docs_df: DataFrame, labels_df: DataFrame
) -> ToxicityModel:
    """Train a toxicity model from positive labels. Negative labels are only used to estimate the class prior."""
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic") == 1).cast("int").alias("toxic")
    )
    prior = doc_labels_df.agg(F.avg("toxic")).first()[0] or 0.0
    return train_toxicity_model(docs_df, labels_df.where(F.col("toxic") == 1), prior)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by temperature sampling, returning each sample's document, source weight and stream position."""
    return mix_sources(read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, returning per-document line counts and a digest of the remaining text."""
    deduped_df = drop_repeated_lines(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        _digest(F.coalesce("text", F.lit("")), "kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and calibrated confidence score."""
    docs_df = read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df.where(_fold_id() != 0))
    )
    return predictions_df.select(
        "doc_id", _is_held_out(), "lang_pred", F.col("lang_score").alias("score")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of each vector whose id is divisible by 20."""
    embeddings_df = read_embeddings(spark, data_dir)
    return nearest_neighbours(
        build_bit_index(embeddings_df),
        embeddings_df.where(F.col("vec_id") % 20 == 0),
        k=20,
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize(read_documents(spark, data_dir), PieceModel()).select(
        "doc_id",
        F.array_size("piece_ids").cast("long").alias("n_tokens"),
        _digest(
            F.array_join(F.col("piece_ids").cast("array<string>"), ","), "ids_sha256"
        ),
        _digest("decoded_text", "decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 100 bytes, returning per-document counts and a digest of the remainder."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.length("kept_bytes") + _removed_length()).alias("n_bytes"),
        _removed_length().alias("n_removed"),
        F.array_size("removed_spans").cast("long").alias("n_spans"),
        _digest("kept_bytes", "kept_sha256"),
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by integer inner product for each vector whose id is divisible by 100."""
    embeddings_df = read_embeddings(spark, data_dir)
    return exact_top_k(
        embeddings_df, embeddings_df.where(F.col("vec_id") % 100 == 0), k=10
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents, returning per-document counts and a digest of the remainder."""
    deduped_df = remove_repeated_words(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        _removed_length().alias("n_removed"),
        _digest("kept_text", "kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate component."""
    return near_duplicate_components(read_documents(spark, data_dir))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label at a threshold of 0.5."""
    docs_df = read_documents(spark, data_dir)
    model = train_toxicity_from_labels(
        docs_df.where(_fold_id() != 0),
        read_labels(spark, data_dir).where(_fold_id() != 0),
    )
    scored_df = docs_df.select(
        "doc_id", _is_held_out(), toxicity_score(model).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _fold_id() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5


def _is_held_out() -> Column:
    return _fold_id().eqNullSafe(0).alias("held_out")


def _removed_length() -> Column:
    return F.aggregate(
        "removed_spans", F.lit(0).cast("long"), lambda acc, span: acc + span["length"]
    )


def _digest(column: Column | str, alias: str) -> Column:
    return F.sha2(column, 256).alias(alias)
