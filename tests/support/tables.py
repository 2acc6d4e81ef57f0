"""Helpers to build, save, load and compare small test tables."""

import csv
import io
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfgap.sources.tables import SCHEMAS

START = datetime(2025, 3, 3)

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ROW_IDS = ["snapshot_id", "row_id", "label_id", "sighting_id", "entry_id", "file_id"]
_NON_NULL_DEFAULTS = {
    **dict.fromkeys(
        ["fetched_at", "seen_at", "loaded_at", "sent_at", "answered_at"], START
    ),
    **dict.fromkeys(["batch_no", "attempt"], 0),
    "uploaded_at": START,
    "run_id": 1,
    "n_titles": 1,
    "site": "a.example",
    "ad_id": "1",
    "file_name": "wanted.csv",
}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a table from ``SCHEMAS[name]`` with 1-based IDs and defaults for non-null columns."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _TYPES[dtype]) for column, dtype in columns])
    records = [
        _NON_NULL_DEFAULTS | dict.fromkeys(_ROW_IDS, n) | row
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def save_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)


def load_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def key(*levels: str | None, **columns) -> dict:
    """Build a row from the given category levels and any additional columns."""
    return {f"group{depth}": level for depth, level in enumerate(levels)} | columns


def page(*titles: str) -> str:
    """Build an HTML page in the default markup, with one card per title and IDs starting at 1."""
    return "".join(
        f'<div data-item-id="{n}"><a data-marker="item-title" href="/{n}">{escape(title)}</a></div>'
        for n, title in enumerate(titles, 1)
    )


def reply(*items: dict) -> str:
    """Build a valid JSON response body containing the given items."""
    return json.dumps({"processed_data": list(items)})


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in collected_rows)


def read_csv_output(output_dir: str | Path) -> list[list[str]]:
    """Return the header followed by all records in order. Part files must have the same header."""
    parts = []
    for path in sorted(Path(output_dir).glob("part-*")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    assert parts and all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *[record for part in parts for record in part[1:]]]


def read_json_output(output_dir: str | Path) -> list[dict]:
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
