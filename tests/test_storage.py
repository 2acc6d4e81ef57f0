"""Test failure recovery and overwrite protection for stored tables, outputs and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfgap.sources.exports import write_csv, write_table
from shelfgap.sources.workspace import new_scratch_path
from tests.support.tables import read_csv_output


def one(spark, name="a"):
    return spark.range(1).selectExpr("1L AS n", f"'{name}' AS name")


def make_bulk_rows(spark):
    return spark.range(500).selectExpr("string(id) AS name", "1L AS n")


def test_existing_output_survives_failed_write_and_is_backed_up(
    spark, tmp_path, out_dir
):
    write_csv(one(spark, "first"), out_dir)

    with pytest.raises(Exception, match="stop"):
        write_csv(
            spark.range(1).selectExpr("string(raise_error('stop')) AS name"), out_dir
        )
    assert read_csv_output(out_dir)[1:] == [["1", "first"]]

    write_csv(one(spark, "second"), out_dir)
    assert read_csv_output(out_dir)[1:] == [["1", "second"]]
    (backup_dir,) = tmp_path.glob("out.replaced-*")
    assert read_csv_output(backup_dir)[1:] == [["1", "first"]]


def test_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")

    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_csv(one(spark), str(path))

    assert notes.read_text() == "keep"


def fake_cluster_session(conf: dict):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_is_under_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs://shared/"})

    assert new_scratch_path(session, "edges").startswith(
        "hdfs://shared/shelfgap/app-1/edges-"
    )


def test_cluster_session_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "edges")


def test_local_session_without_checkpoint_dir_creates_temp_dir_once():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        applicationId="app-1",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)

    scratch_paths = [new_scratch_path(session, "edges") for _ in range(2)]

    assert len(checkpoint_dirs) == 2 and Path(checkpoint_dirs[1]).is_dir()
    assert all(path.startswith(checkpoint_dirs[1]) for path in scratch_paths)
