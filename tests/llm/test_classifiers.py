"""Test the quality, toxicity and language classifiers on synthetic held-out texts."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfgap.llm.arrays import sigmoid
from shelfgap.llm.language import fit_language_filters, identify_language
from shelfgap.llm.quality import (
    fit_quality_rules,
    quality_score,
    compute_text_statistics,
)
from shelfgap.llm.rules import fit_rule_ensemble, evaluate_rule, fit_lasso_logistic
from shelfgap.llm.toxicity import SparseFeatures, fit_nnpu, fit_toxicity, toxicity_score
from shelfgap.sources.tables import create_small_table
from tests.llm.corpus import documents, random_text, words
from tests.support.tables import physical_plan

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ei ber keit ö ne ta".split(),
    "cc": "жа ко ми ну пре ст ов ый".split(),
}


def values(spark, texts, column) -> list:
    rows = documents(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


def test_text_statistics_for_short_empty_and_null_text(spark):
    short, empty, null = values(
        spark, ["Éa éa éa,\nx1 x1 #", "", None], compute_text_statistics("text")
    )

    char_ratios = (8 / 12, 1 / 8, 2 / 12, 1 / 12, 1 / 12)
    word_ratios = (5 / 6, 5 / 6, 1 / 6, 0)
    assert short == pytest.approx((6, 2, 3, *char_ratios, *word_ratios))
    assert set(empty) == set(null) == {0}


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(6)
    features = rng.random((2000, 12)) < 0.4
    labels = rng.random(2000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])

    intercept, weights = fit_lasso_logistic(features, labels, penalty=0.02)

    gradient = (sigmoid(intercept + features @ weights) - labels) @ features / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-5)
    assert np.abs(gradient[2:]).max() <= 0.02


def test_rule_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    points = np.random.default_rng(7).random((3, 3000))
    features = dict(zip("xyz", points))
    labels = (points[0] > 0.3) & (points[1] <= 0.6)

    model = fit_rule_ensemble(
        {n: v[:2000] for n, v in features.items()}, labels[:2000] * 1
    )

    log_odds = model.intercept + sum(
        w * evaluate_rule(r, features) for r, w in model.weights.items()
    )
    df = create_small_table(spark, points.T.tolist(), "x double, y double, z double")
    scores = [
        score for (score,) in df.select(model.probability(F.struct(*"xyz"))).collect()
    ]
    assert scores == pytest.approx(sigmoid(log_odds))
    assert ((log_odds > 0) == labels)[2000:].mean() > 0.99
    assert len(model.weights) < 20 and " and " in str(model)


def test_quality_rules_reject_held_out_low_quality_text(spark):
    rng = Random(8)
    corruptions = [
        str.upper,
        lambda t: t.replace(" ", "### "),
        lambda t: f"{t.split()[0]} " * 80,
    ]
    texts = [random_text(rng, rng.randint(20, 200)) for _ in range(400)]
    texts = [
        text if n % 4 else corruptions[n % 3](text) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    labels = create_small_table(spark, labels, "doc_id long, quality int")

    model = fit_quality_rules(
        documents(spark, enumerate(texts)), labels, max_examples=250
    )

    scores = values(
        spark, [*texts[300:], random_text(rng, 200_000), "", None], quality_score(model)
    )
    assert [score >= 0.3 for score in scores[:100]] == [n % 4 > 0 for n in range(100)]
    assert scores[100] > 0.5 and scores[101:] == [0, 0]
    filtered_df = documents(spark, [(1, "")]).filter(quality_score(model) >= 0.3)
    assert physical_plan(filtered_df).count("apply(") == 1


def test_toxicity_is_learned_when_most_toxic_texts_are_unlabelled(spark):
    rng = Random(9)
    insults = ["zorbnik", "zorbnak", "zorbnuk", "quux", "wibbler"]

    def make_text(toxic: bool) -> str:
        tokens = words(rng, rng.randint(20, 300)) + rng.choices(insults, k=3 * toxic)
        return " ".join(rng.sample(tokens, len(tokens)))

    texts = [make_text(n % 5 == 0) for n in range(1200)]
    train_df = documents(
        spark, [*enumerate(texts[:1000]), (None, "x"), (0, texts[0]), (1000, None)]
    )
    positive_ids = create_small_table(
        spark, [(n,) for n in [*range(0, 1000, 15), 0, None]], "doc_id long"
    )

    model = fit_toxicity(train_df, positive_ids, prior=0.2)

    eval_texts = [
        *texts[1000:],
        "Zorbnyk, ZORBNOK! Zorbnek.",
        random_text(rng, 100_000),
        "",
        None,
    ]
    scores = values(spark, eval_texts, toxicity_score(model))
    assert [score >= 0.3 for score in scores[:200]] == [n % 5 == 0 for n in range(200)]
    assert [score >= 0.3 for score in scores[200:]] == [True, False, False, False]
    assert scores[-1] == scores[-2] == min(scores)


def test_toxicity_learns_shared_stem_from_few_positives_without_overfitting(spark):
    rng = Random(11)

    def make_text(n_words: int, toxic: bool) -> str:
        insults = [
            f"zorb{suffix}" for suffix in words(rng, toxic * (3 + n_words // 100))
        ]
        return " ".join(words(rng, n_words) + insults)

    # The labelled positives are long, so that they share many rare words by chance.
    texts = [make_text(1500 if n < 5 else 100, n < 40) for n in range(400)]
    positive_ids = create_small_table(spark, [(n,) for n in range(5)], "doc_id long")

    model = fit_toxicity(documents(spark, enumerate(texts)), positive_ids, prior=0.1)

    without_insults = [re.sub(r" zorb\w+", "", text) for text in texts[:5]]
    eval_texts = [*[make_text(400, n < 20) for n in range(60)], *without_insults]
    scores = values(spark, eval_texts, toxicity_score(model))
    assert [score >= 0.3 for score in scores] == [
        n < 20 for n in range(len(eval_texts))
    ]


def test_nnpu_negative_class_risk_stays_non_negative():
    # Each labelled positive has a unique term, which an uncorrected PU risk would overfit to.
    is_labelled = np.arange(500) < 100
    features = SparseFeatures(500, np.arange(100), np.arange(100), np.ones(100))

    weights, intercept = fit_nnpu(features, is_labelled, 100, prior=0.3)

    scores = sigmoid(intercept + features.times(weights))
    assert scores[~is_labelled].mean() - 0.3 * scores[is_labelled].mean() > -0.02


@pytest.mark.parametrize("slot_bits", [20, 10])
def test_identifies_languages_despite_high_filter_false_positive_rate(spark, slot_bits):
    rng = Random(10)
    train_langs = ["aa"] * 60 + ["bb", "cc"] * 8
    rows = [(random_text(rng, 200, SYLLABLES[lang]), lang) for lang in train_langs]
    rows += [
        (random_text(rng, 200, SYLLABLES["cc"]), "aa"),
        ("abc", None),
        (None, "dd"),
        ("12", "dd"),
    ]

    filters = fit_language_filters(
        create_small_table(spark, rows, "text string, lang string"), slot_bits
    )

    expected_langs = list(SYLLABLES) * 10
    texts = [random_text(rng, 15, SYLLABLES[lang]).title() for lang in expected_langs]
    mixed_text = random_text(rng, 30_000, SYLLABLES["aa"]) + random_text(
        rng, 90_000, SYLLABLES["cc"]
    )
    unseen_script_text = "".join(chr(0x4E00 + rng.randrange(9000)) for _ in range(3000))
    edge_cases = [mixed_text, unseen_script_text, None, "", "12 ?! \u0301"]
    predictions = values(spark, texts + edge_cases, identify_language(spark, filters))
    assert filters.languages == list(SYLLABLES)
    assert [prediction.lang for prediction in predictions[:31]] == [
        *expected_langs,
        "cc",
    ]
    assert predictions[31].lang in SYLLABLES and predictions[31].score < 0.1
    assert predictions[32:] == [("und", 0)] * 3
    assert (filters.false_positive_rates.max() > 0.3) == (slot_bits == 10)


def test_supports_more_than_eight_languages(spark):
    rows = [(chr(0x3B1 + n) * 3, f"l{n:02}") for n in range(12)]

    filters = fit_language_filters(
        create_small_table(spark, rows, "text string, lang string")
    )

    predictions = values(
        spark, [text for text, _ in rows], identify_language(spark, filters)
    )
    assert predictions == [(lang, 1) for _, lang in rows]
