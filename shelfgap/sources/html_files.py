"""Read saved HTML files into a DataFrame with the columns ``path``, ``file_name`` and ``html``."""

import os
import re
import time
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shelfgap.session import register_pickle_by_value
from shelfgap.sources.filesystem import count_files

# Matches the .html and .htm extensions, case-insensitively.
HTML_GLOB = "*.{[hH][tT][mM],[hH][tT][mM][lL]}"

# Concurrent reads per task: high enough to hide object store latency, and low enough that a
# batch of large pages fits in memory.
_MAX_CONCURRENT_READS = 32
_RETRY_WAITS_SECONDS = (0.2, 1)

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.S
)


def open_pages(
    spark: SparkSession,
    source: str | DataFrame | Iterable[str],
    pattern: str = HTML_GLOB,
) -> tuple[DataFrame, int]:
    """Read pages from a directory or a list of paths, and return them with the input file count.

    A missing page makes covered keys look like gaps. Pass the count to the job as ``n_files`` so
    that it can report how many files did not produce a page, for any reason.
    """
    if isinstance(source, str):
        return read_html_folder(spark, source, pattern), count_files(spark, source)
    paths = _path_table(spark, source)
    return read_html_files(spark, paths), paths.count()


def read_html_folder(
    spark: SparkSession, folder: str, pattern: str = HTML_GLOB
) -> DataFrame:
    """Recursively read the files under ``folder`` whose names match ``pattern``.

    Empty, missing and unreadable files are skipped. Invalid UTF-8 fails the job. Spark ignores
    file names that start with ``_`` or ``.``; use :func:`read_html_files` for those.
    """
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
        ignoreMissingFiles=True,
        ignoreCorruptFiles=True,
    )
    return files.selectExpr(
        "path",
        "substring_index(path, '/', -1) AS file_name",
        """if(is_valid_utf8(string(content)), string(content),
              raise_error(path || ' is not valid UTF-8')) AS html""",
    )


def read_html_files(spark: SparkSession, paths: DataFrame | Iterable[str]) -> DataFrame:
    """Read the files listed in a DataFrame's ``path`` column or in an iterable of paths.

    Missing and unreadable files are skipped. Invalid UTF-8 fails the job, since the extracted
    titles would be corrupt. Files are opened on the executors, so the path list stays distributed
    at any size; Spark's built-in file source would first check every path on the driver.
    """
    # The path list is tiny compared with the files, so its own partition count would be far too low.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    register_pickle_by_value()
    repartitioned_paths = _path_table(spark, paths).repartition(num_partitions)
    return repartitioned_paths.mapInArrow(
        _read_pages, "path string, file_name string, html string"
    )


def _path_table(spark: SparkSession, paths: DataFrame | Iterable[str]) -> DataFrame:
    if not isinstance(paths, DataFrame):
        paths = spark.createDataFrame(
            [(os.fspath(path),) for path in paths], "path string"
        )
    return paths.select("path").filter("path IS NOT NULL")


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opener = FileOpener()
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, _MAX_CONCURRENT_READS):
                paths = batch["path"][start : start + _MAX_CONCURRENT_READS].to_pylist()
                names = pa.array(
                    [path.rsplit("/", 1)[-1] for path in paths], pa.string()
                )
                texts = pa.array(list(pool.map(opener.read_text, paths)), pa.string())
                page_batch = pa.record_batch(
                    {"path": paths, "file_name": names, "html": texts}
                )
                yield page_batch.drop_null()


class FileOpener:
    """Opens local paths and URIs within a task, caching one connection per host or bucket."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``path`` to a filesystem and a path within that filesystem."""
        uri_match = _URI_PATTERN.fullmatch(path)
        if uri_match is None or uri_match["scheme"] == "file":
            return fs.LocalFileSystem(), (
                uri_match["path"] if uri_match else os.path.abspath(path)
            )
        scheme = "s3" if uri_match["scheme"] == "s3a" else uri_match["scheme"]
        root = f"{scheme}://{uri_match['host'] or ''}/"
        if root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(root)
        filesystem, prefix = self._roots[root]
        return filesystem, prefix.rstrip("/") + uri_match["path"]

    def read_text(self, path: str) -> str | None:
        """Return the file's contents, or ``None`` if it is missing or unreadable after retries."""
        filesystem, fs_path = self.locate(path)
        for retry_delay in (*_RETRY_WAITS_SECONDS, 0):
            try:
                with filesystem.open_input_stream(fs_path) as stream:
                    return stream.read().decode("utf-8")
            except (FileNotFoundError, PermissionError):
                break
            except OSError:
                time.sleep(retry_delay)
            except UnicodeDecodeError as error:
                raise ValueError(f"{path} is not valid UTF-8") from error
        return None
