"""Tests for model quality on held-out data, data leakage and model persistence."""

import math
from datetime import datetime
from statistics import mean, median

import pandas as pd
import pytest

from shelfgap.columns import AD_KEY, CATEGORY_KEY, MACHINE_KEY
from shelfgap.learning.labels import learn_categories, learn_machines
from shelfgap.learning.prices import PriceModel, train_price_model
from shelfgap.learning.themes import assign_unclassified_themes
from shelfgap.learning.title_votes import TitleVotes
from shelfgap.plans import models
from shelfgap.plans.models import HELD_OUT_FROM
from shelfgap.sources.tables import read_table
from tests.support import brute_force
from tests.support.brute_force import parse_amount, key_of
from tests.support.tables import to_multiset, read_json_output, key, load_rows, table

HELD_OUT_DATE = datetime(2025, 4, 2)


@pytest.mark.parametrize(
    ("learn", "labels", "broad_goal", "goal"),
    [
        (learn_categories, CATEGORY_KEY, 0.85, 0.7),
        (learn_machines, MACHINE_KEY, 0.9, 0.85),
    ],
)
def test_held_out_accuracy(spark, sample_dir, out_dir, learn, labels, broad_goal, goal):
    answers = brute_force.latest_answers(load_rows(sample_dir, "title_labels"))
    true_labels = {
        title: key_of(answer, labels)
        for title, answer in answers.items()
        if answer[labels[0]] and answer["answered_at"] >= HELD_OUT_FROM
    }

    actual = learn(
        read_table(spark, sample_dir, "title_labels"), HELD_OUT_FROM, out_dir
    ).collect()

    assert sorted(row.title for row in actual) == sorted(true_labels)
    assert (
        mean(row[1:-1] == true_labels[row.title][:-1] for row in actual) >= broad_goal
    )
    accuracy = mean(row[1:] == true_labels[row.title] for row in actual)
    assert accuracy >= goal
    assert read_json_output(f"{out_dir}/accuracy")[0]["accuracy"] == pytest.approx(
        accuracy
    )


def test_held_out_labels_do_not_leak_into_saved_model(spark, as_if_huge, out_dir):
    train_rows = [
        key("a", "pump", None, title=f"Насос топливный {n}") for n in range(30)
    ]
    train_rows.append(key("b", "gear", "!", title="Шестерня левая"))
    titles = ["ШЕСТЕ. новая", "Втулка", "Втулка стрелы", "🚜", ""]
    held_out_rows = [
        key("secret", title=title, answered_at=HELD_OUT_DATE) for title in titles
    ]
    answers = table(spark, "title_labels", train_rows + held_out_rows)

    predictions = learn_categories(answers, HELD_OUT_FROM, out_dir)

    expected = [
        (titles[0], "b", "gear", "!"),
        *[(title, "a", "pump", "") for title in titles[1:]],
    ]
    assert to_multiset(predictions) == to_multiset(expected)
    assert to_multiset(
        TitleVotes.load(spark, f"{out_dir}/model").predict(predictions)
    ) == to_multiset(expected)


def test_predicts_brand_in_latin_or_cyrillic_and_model_only_if_in_title(spark, out_dir):
    examples = {
        "Насос Месолтек MSL 604": ("mesoltek", "MSL 604"),
        "Фара Mesoltek msl604": ("mesoltek", "MSL 604"),
        "Насос Kavongor KVN-7": ("kavongor", "KVN-7"),
        "Фара Кавонгор": ("kavongor", None),
    }
    rows = [
        {"title": title} | dict(zip(MACHINE_KEY, machine))
        for title, machine in examples.items()
    ]
    expected = [("Болт МЕСОЛТЕК", "mesoltek", ""), ("Болт kvn 7", "kavongor", "KVN-7")]
    rows += [
        {"title": title, "marka": "?", "answered_at": HELD_OUT_DATE}
        for title, _, _ in expected
    ]

    predictions = learn_machines(
        table(spark, "title_labels", rows), HELD_OUT_FROM, out_dir
    )

    assert to_multiset(predictions) == to_multiset(expected)


def test_no_predictions_without_training_data(spark, tmp_path):
    answers = table(
        spark, "title_labels", [key("a", title="t", answered_at=HELD_OUT_DATE)]
    )
    sightings = table(
        spark, "enriched_ads", [{"price": "5₽", "seen_at": HELD_OUT_DATE}]
    )

    assert (
        learn_categories(answers, HELD_OUT_FROM, str(tmp_path / "labels")).count() == 0
    )
    assert (
        train_price_model(sightings, HELD_OUT_FROM, str(tmp_path / "prices")).count()
        == 0
    )


def test_price_model_outperforms_median_baseline(spark, sample_dir):
    ads = brute_force.latest(
        load_rows(sample_dir, "enriched_ads"), AD_KEY, ["seen_at", "sighting_id"]
    )
    prices = {
        ad: parse_amount(row["price"])
        for ad, row in ads.items()
        if parse_amount(row["price"])
    }
    held_out = {
        ad: amount
        for ad, amount in prices.items()
        if ads[ad]["seen_at"] >= HELD_OUT_FROM
    }
    baseline = median(amount for ad, amount in prices.items() if ad not in held_out)

    predictions = models.learn_listing_price(spark, sample_dir).collect()

    assert sorted((row[:2], row.amount) for row in predictions) == sorted(
        held_out.items()
    )
    error = median(
        abs(math.log(row.predicted_amount / row.amount)) for row in predictions
    )
    assert error <= 0.4 * median(
        abs(math.log(baseline / amount)) for amount in held_out.values()
    )


def test_saved_price_model_ignores_outliers_and_held_out_prices(
    spark, as_if_huge, out_dir
):
    prices = ["1000₽"] * 30 + ["1₽", "999999999999₽", "Даром"]
    rows = [key("pump", ad_id=str(n), price=price) for n, price in enumerate(prices)]
    rows += [
        key("pump", ad_id=f"new {n}", price="7₽", seen_at=HELD_OUT_DATE)
        for n in range(50)
    ]

    train_price_model(table(spark, "enriched_ads", rows), HELD_OUT_FROM, out_dir)

    catalog = table(spark, "target_catalog", [key("pump"), key(None, marka="unknown")])
    predictions = PriceModel.load(spark, f"{out_dir}/model").predict(catalog)
    assert to_multiset(predictions.select("group0", "predicted_amount")) == to_multiset(
        [("pump", 1e3), (None, 1e3)]
    )


def test_mislabel_score_is_in_unit_interval_and_depends_only_on_title_and_key(
    spark, data_dir
):
    labeled = {
        row["sighting_id"]: (row["title"], key_of(row))
        for row in load_rows(data_dir, "enriched_ads")
        if row["title"] and row["group0"]
    }

    scored = models.flag_wrong_labels(spark, data_dir).collect()

    assert sorted(row.sighting_id for row in scored) == sorted(labeled)
    assert all(0 <= row.doubt <= 1 for row in scored)
    assert len({(labeled[row.sighting_id], row.doubt) for row in scored}) == len(
        set(labeled.values())
    )


def test_mislabel_score_ranks_mismatched_labels_highest(spark, sample_dir):
    sightings = pd.DataFrame(load_rows(sample_dir, "enriched_ads")).drop_duplicates(
        "sighting_id"
    )
    with_raw_item = sightings[sightings.raw_item.fillna("") != ""]
    scored = with_raw_item.merge(models.flag_wrong_labels(spark, sample_dir).toPandas())
    mislabeled, correct = (
        scored.doubt[(scored.raw_item != scored.title) == flag]
        for flag in (True, False)
    )

    roc_auc = mean(
        (correct < score).mean() + (correct == score).mean() / 2 for score in mislabeled
    )

    assert roc_auc >= 0.95


def test_themes_keep_offer_keywords_and_ignore_boilerplate(spark):
    offers = [
        f"{theme} {n}"
        for theme in ("Аренда крана", "Ремонт и сервис")
        for n in range(3)
    ]
    titles = [
        f"{offer} Mesoltek в наличии"
        for offer in [*offers, offers[0], "Насос 99", "Нечто"]
    ]
    rows = [{"title": title} for title in [*titles, "!!!", " ", None]]
    rows += [
        key("parts", part, title=f"{part} крана {n} Mesoltek в наличии")
        for part in ("насос", "стрела")
        for n in range(9)
    ]

    themes = assign_unclassified_themes(table(spark, "enriched_ads", rows))

    assert to_multiset(themes.drop("title", "usual_group0")) == to_multiset(
        [(2, "аренда крана", 3, True, None)]
        + [(1, "аренда крана", 3, True, None)] * 2
        + [(1, "ремонт сервис", 3, True, None)] * 3
        + [(1, "насос", 1, False, "насос")]
        + [(1, None, None, False, None)] * 2
    )


def test_clustering_returns_each_unclassified_title_once(spark, data_dir):
    titles = {
        row["title"]
        for row in load_rows(data_dir, "enriched_ads")
        if not any(key_of(row)) and (row["title"] or "").strip(" ")
    }

    actual = models.cluster_unclassified_titles(spark, data_dir).collect()

    assert sorted(row.title for row in actual) == sorted(titles)
