"""Load, analyse and store the CSV catalogs that buying teams upload."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.operators.coverage import priority_order
from shelfgap.operators.uploads import (
    RECORDS_TYPE,
    get_accepted_records,
    gaps_per_upload,
    get_latest_uploads,
    parse_uploads,
    get_rejections,
    diff_uploads,
)
from shelfgap.sources.exports import write_csv
from shelfgap.sources.stored import KeyedTable
from shelfgap.sources.workspace import materialise


def load_uploads(files: DataFrame, out_dir: str) -> DataFrame:
    """Return the accepted records of all files and write rejections to ``<out_dir>/rejects``."""
    return get_accepted_records(_parse_and_write_rejects(files, out_dir), "file_id")


def analyse_uploads(files: DataFrame, listings: DataFrame, out_dir: str) -> DataFrame:
    """Write each file's ``gaps``, in priority order, and its ``rejects`` under ``out_dir``."""
    uploads = _parse_and_write_rejects(files, out_dir)
    gaps = materialise(gaps_per_upload(uploads, listings), "upload-gaps")
    write_csv(
        gaps.orderBy("file_id", *priority_order(gaps)).drop("frequency"),
        f"{out_dir}/gaps",
    )
    return gaps


def _parse_and_write_rejects(files: DataFrame, out_dir: str) -> DataFrame:
    uploads = materialise(parse_uploads(files), "uploads")
    write_csv(get_rejections(uploads), f"{out_dir}/rejects")
    return uploads


class UploadedCatalog:
    """Persistent store of the current and previous upload for each file name."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = KeyedTable(
            spark,
            path,
            f"file_name string, file_id bigint, uploaded_at timestamp_ntz, records {RECORDS_TYPE}",
            key=["file_name"],
            merge=lambda df: get_latest_uploads(df, 2).dropDuplicates(
                ["file_name", "file_id"]
            ),
        )

    def merge(self, files: DataFrame) -> None:
        """Upsert uploads in any order. Rejected, duplicate or stale uploads overwrite nothing."""
        self._versions.add(parse_uploads(files).filter("rejection IS NULL"))

    def records(self) -> DataFrame:
        """Return the records of the latest upload for each file name."""
        return get_accepted_records(
            get_latest_uploads(self._versions.read(), 1), "file_name", "file_id"
        )

    def changes(self) -> DataFrame:
        """Return the records added, removed or reweighted by each file name's latest upload."""
        return diff_uploads(self._versions.read())
