"""Tests for the language identification and toxicity classifiers. All texts and insults are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_passthrough,
    generate_words,
)
from tests.support import create_df
from waybill.llm.language_id import (
    FtrlConfig,
    fit_temperature,
    identify_languages,
    train_language_model,
)
from waybill.llm.sparse import SparseRows
from waybill.llm.toxicity import (
    fit_non_negative_pu,
    toxicity_score,
    train_toxicity_model,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["sch", "über", "ein"],
    "cc": ["при", "вет", "ми"],
}


def generate_sentence(rng, lang):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randint(2, 12))
    )


def to_sparse_rows(matrix):
    return SparseRows.counting(*np.nonzero(matrix), *matrix.shape)


def test_language_model_learns_rare_languages_from_bounded_sample(spark):
    rng = random.Random(0)
    langs = ["aa"] * 900 + ["bb"] * 90 + ["cc"] * 8
    rows = [
        (doc_id, generate_sentence(rng, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        (None, "kalo", "aa"),
        (2000, None, "dd"),
        (2001, "12 !", "dd"),
        (2002, "kalomi", None),
        rows[0],
    ]
    model = train_language_model(
        create_documents_df(spark, rows, SCHEMA), max_examples=120
    )
    assert model.languages == ("aa", "bb", "cc")

    cases = [
        (generate_sentence(rng, lang).upper(), lang)
        for lang in SYLLABLES
        for _ in range(10)
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 + 3 ́", "und"),
        ("kalomi " * 50 + "einsch über " * 99_999, "bb"),
    ]
    holdout_df = create_documents_df(
        spark, [(1, text, lang) for text, lang in cases * 2], SCHEMA
    )
    predictions = collect_and_check_passthrough(identify_languages(holdout_df, model))
    assert len(predictions) == 2 * len(cases) and all(
        row["lang_pred"] == row["lang"] for row in predictions
    )
    assert all(
        row["lang_score"] == 0 if row["lang"] == "und" else 0.5 < row["lang_score"] <= 1
        for row in predictions
    )
    assert len({(row["text"], row["lang_score"]) for row in predictions}) == len(
        set(cases)
    )


def test_language_model_without_training_data_predicts_undetermined(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)
    model = train_language_model(empty_df)
    assert collect_and_check_passthrough(identify_languages(empty_df, model)) == []
    [row] = collect_and_check_passthrough(
        identify_languages(create_documents_df(spark, [(1, "kalo")]), model)
    )
    assert (row["lang_pred"], row["lang_score"]) == ("und", 0)


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=400)
    examples = to_sparse_rows(
        np.column_stack([labels == 0, labels == 1, rng.random((400, 200)) < 0.02])
    )
    assert np.count_nonzero(FtrlConfig(l1=0).fit(examples, labels, 2)) > 300
    assert np.flatnonzero(
        FtrlConfig(l1=3).fit(examples, labels, 2).any(axis=0)
    ).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(3, 5000))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=0)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_flags_unlabelled_toxic_documents_without_false_positives(spark):
    rng = random.Random(0)
    toxic_ids = set(range(0, 1500, 10))
    rows = [
        (
            n,
            " ".join(
                generate_words(rng, 30)
                + [rng.choice(["Dolt,", "nitwit"])] * (n in toxic_ids)
            ),
        )
        for n in range(1500)
    ]
    rows += [
        (None, "ka"),
        (2001, None),
        (2002, ""),
        rows[1],
        (2003, " ".join(generate_words(rng, 100_000))),
    ]
    rows += [(2010, " ".join(generate_words(rng, 100_000)) + " NITWIT!")]
    positives_df = create_df(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in [*range(0, 600, 10), 0, None, 9999]],
    )
    docs = create_documents_df(spark, rows)
    model = train_toxicity_model(docs, positives_df, prior=0.1)
    predictions = collect_and_check_passthrough(
        docs.withColumn("score", toxicity_score(model))
    )
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert {
        row["doc_id"] for row in predictions if row["score"] >= 0.5
    } == toxic_ids | {2010}


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    rng = random.Random(1)
    toxic_text = " ".join(generate_words(rng, 80)) + " nitwit"
    texts = [
        " ".join(generate_words(rng, 200) + ["nitwit"] * (n % 10 == 0))
        for n in range(1000)
    ]
    texts += [f"{toxic_text} {' '.join(generate_words(rng, 2))}" for _ in range(500)]
    toxic_ids = [doc_id for doc_id, text in enumerate(texts) if "nitwit" in text]
    docs = create_documents_df(spark, list(enumerate(texts)))
    model = train_toxicity_model(
        docs,
        create_df(spark, "doc_id long", [(doc_id,) for doc_id in toxic_ids[::2]]),
        prior=0.4,
    )
    predictions = collect_and_check_passthrough(
        docs.withColumn("score", toxicity_score(model))
    )
    flagged_ids = {row["doc_id"] for row in predictions if row["score"] >= 0.5}
    assert flagged_ids >= set(toxic_ids) and len(flagged_ids) <= len(toxic_ids) + 5


@pytest.mark.parametrize("rows", [[], [(1, "dolt"), (2, None)]])
def test_toxicity_model_without_positive_labels_flags_nothing(spark, rows):
    docs = create_documents_df(spark, rows)
    model = train_toxicity_model(docs, create_df(spark, "doc_id long", []), prior=0.9)
    scores = [
        row["score"]
        for row in collect_and_check_passthrough(
            docs.withColumn("score", toxicity_score(model))
        )
    ]
    assert len(scores) == len(rows) and all(score < 0.5 for score in scores)


def test_class_prior_determines_prediction_for_feature_shared_with_unlabelled_data():
    positive = to_sparse_rows(np.ones((20, 1)))
    unlabelled = to_sparse_rows(np.arange(1000)[:, None] < 300)
    for prior, is_toxic in ((0.3, True), (0.05, False)):
        [weight], bias = fit_non_negative_pu(positive, unlabelled, prior, 1)
        assert bias < 0 and (weight + bias > 0) == is_toxic
