"""Small synthetic test corpora with frequent edge cases."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"

# Column names that collide with the operators' internal helper columns.
CLASHING_NAMES = (
    "version",
    "_finding",
    "_fields",
    "_identity",
    "_draw",
    "sort_position",
    "node",
    "tile",
    "a.b",
)

_SYLLABLES = ("ka", "Lo", "mi", "nü", "É", "ra", "su", "東", "ti", "VE")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return edited


def generate_messy_corpus(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate documents with exact and near duplicates, shared boilerplate, repetition, nulls and one very long text."""
    rng = random.Random(seed)
    boilerplate = " ".join(generate_words(rng, 30))
    line = "All Rights Reserved, É"
    texts = [
        None,
        "",
        " \t\n",
        "\n\n",
        None,
        "one",
        "ONE ",
        "ha " * 400,
        "ha " * 13,
        "x" * 99,
        "x" * 100,
        "ab" * 900,
    ]
    texts += [
        f"{line}\n{line}",
        f"\t{line.upper()} \r\nshort\n",
        f"short\n{line.lower()}",
        line,
        "a b c\x0bd\x1ce",
    ]
    for _ in range(12):
        base_words = generate_words(rng, rng.randint(10, 120))
        texts += [
            " ".join(apply_random_edits(rng, base_words, rng.choice([0, 0, 1, 2, 6])))
            for _ in range(5)
        ]
        texts.append(
            "".join(
                word + rng.choice([" ", " ", "  ", "\n", "\t"]) for word in base_words
            )
        )
    for _ in range(90):
        texts.append(
            rng.choice(" \n").join(
                [
                    " ".join(generate_words(rng, 16)),
                    boilerplate,
                    " ".join(generate_words(rng, 16)),
                ]
            )
        )
    texts.append(
        "\n".join(" ".join(generate_words(rng, 9)) for _ in range(12_000))
        + "\n"
        + texts[20]
    )
    rng.shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    return [*rows, *rows[:25], (None, boilerplate), (None, boilerplate), (None, None)]


def generate_clustered_vectors(
    count: int, dim: int = 48, seed: int = 0
) -> list[tuple[int, list[float]]]:
    """Generate vectors of varying norm around a few centroids. About 20% are duplicates of a single vector."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0.2, 0.5, (6, dim))
    vectors = centroids[rng.integers(6, size=count)] + rng.normal(size=(count, dim))
    vectors *= rng.uniform(0.05, 0.2, (count, 1))
    vectors[rng.random(count) < 0.2] = vectors[1]
    return list(enumerate(vectors.astype(np.float32).tolist()))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def create_documents_df(
    spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names clash with the operators' helper columns."""
    return with_clashing_columns(create_df(spark, schema, rows).repartition(3))


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect the rows and assert that the clashing columns passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CLASHING_NAMES)
    return rows
