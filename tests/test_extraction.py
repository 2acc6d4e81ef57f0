"""Tests for the extraction job, from table and file sources to CSV output."""

import pytest
from pyspark.errors import PySparkException

from shelfgap.columns import LISTING_FIELDS
from shelfgap.jobs.extraction import run_extraction
from shelfgap.operators.extraction import extract_listings, extract_site_listings
from shelfgap.sources.html_files import open_pages, read_html_files, read_html_folder
from tests.support.tables import (
    to_multiset,
    read_csv_output,
    page,
    physical_plan,
    table,
)


def test_csv_output_preserves_text(spark, out_dir):
    title = 'Pipe 1/2", left\r\nside \\ #1'
    html = page(title).replace('id="1"', 'id=" 007 "')

    run_extraction(table(spark, "page_snapshots", [{"html": html}]), out_dir)

    assert read_csv_output(f"{out_dir}/listings") == [
        LISTING_FIELDS,
        [" 007 ", title, "/1", "", ""],
    ]


def test_rerun_overwrites_previous_output(spark, out_dir):
    run_extraction(
        table(spark, "page_snapshots", [{"html": page("old", "older")}]), out_dir
    )
    run_extraction(table(spark, "page_snapshots", [{"html": page("new")}]), out_dir)

    assert [record[1] for record in read_csv_output(f"{out_dir}/listings")] == [
        "title",
        "new",
    ]


def test_new_site_needs_only_a_markup_row(spark):
    html = '<p lot="9"><b role="name">Pump</b></p>' + page("standard")
    pages = table(
        spark, "page_snapshots", [{"site": s, "html": html} for s in ("new", "other")]
    )
    field_markers = {
        "title_value": "name",
        "region_value": "town",
        "price_value": "cost",
    }
    markup = {"site": "new", "id_attr": "lot", "field_attr": "role"} | field_markers

    listings = extract_site_listings(pages, table(spark, "site_markups", [markup]))

    assert to_multiset(listings.select("site", "title")) == to_multiset(
        [("new", "Pump"), ("other", "standard")]
    )


def test_pages_are_parsed_once_without_shuffle(spark):
    plan = physical_plan(
        extract_listings(table(spark, "page_snapshots", [{"html": page("a")}]))
    )

    assert plan.count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan


@pytest.fixture
def saved_pages(tmp_path):
    for name in ("one.html", "copy 100%.html"):
        (tmp_path / name).write_bytes(page("Щётка\r\nновая", "Pump").encode())
    (tmp_path / "empty.html").touch()
    (tmp_path / "folder.html").mkdir()
    return tmp_path


SAVED_LISTINGS = to_multiset(
    (name, position, title)
    for name in ("one.html", "copy 100%.html")
    for position, title in enumerate(["Щётка\r\nновая", "Pump"])
)


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_skips_missing_empty_and_unreadable_files(spark, saved_pages, prefix):
    paths = [
        f"{prefix}{path}"
        for path in [*saved_pages.iterdir(), saved_pages / "absent.html"]
    ]

    listings = extract_listings(read_html_files(spark, paths))

    assert (
        to_multiset(listings.select("file_name", "card_pos", "title")) == SAVED_LISTINGS
    )


def test_directory_input_matches_file_list_input(spark, saved_pages):
    listings = extract_listings(read_html_folder(spark, str(saved_pages)))

    assert (
        to_multiset(listings.select("file_name", "card_pos", "title")) == SAVED_LISTINGS
    )


def test_empty_path_list_returns_empty_dataframe(spark):
    listings = extract_listings(read_html_files(spark, []))

    assert listings.columns == ["path", "file_name", "card_pos", *LISTING_FIELDS]
    assert listings.count() == 0


def test_non_utf8_file_raises(spark, tmp_path):
    path = tmp_path / "legacy.html"
    path.write_bytes(page("Щётка").encode("cp1251"))

    for pages in (
        read_html_files(spark, [path]),
        read_html_folder(spark, str(tmp_path)),
    ):
        with pytest.raises(PySparkException, match="legacy.html is not valid UTF-8"):
            extract_listings(pages).collect()


def test_pages_are_keyed_by_path_and_skipped_files_are_counted(
    spark, tmp_path, out_dir
):
    names = [
        "a/index.html",
        "b/index.html",
        "c.HTML",
        "d.htm",
        "_p.html",
        "_x/e.html",
        "notes.txt",
    ]
    paths = [tmp_path / "saved" / name for name in names]
    for path in paths:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(page("Pump"))

    for source, n_read in [
        (str(tmp_path / "saved"), 4),
        ([*paths[:6], tmp_path / "absent"], 6),
    ]:
        pages, n_files = open_pages(spark, source)
        listings, metrics = run_extraction(pages, out_dir, n_files=n_files)

        assert listings.select("path", "card_pos").distinct().count() == n_read
        assert metrics == {
            "n_listings": n_read,
            "n_files": 7,
            "n_files_skipped": 7 - n_read,
        }
