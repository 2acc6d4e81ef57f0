"""Tests that CSV input is either read losslessly or rejected. The malformed files are synthetic."""

import pytest
from pyspark.errors import PySparkException

from shelfgap.operators.coverage import coverage_report
from shelfgap.sources.csv_files import read_csv
from tests.support.tables import to_multiset, key, settings, table

PARAMETRIZE_READ_MODES = pytest.mark.parametrize("one_line_records", [False, True])


@pytest.fixture
def saved(tmp_path):
    def write_csv_files(*contents: bytes) -> str:
        for index, content in enumerate(contents):
            (tmp_path / f"{index}.csv").write_bytes(content)
        return str(tmp_path)

    return write_csv_files


def test_preserves_quoted_line_breaks_in_crlf_file(spark, saved):
    catalog = read_csv(spark, saved(b'group0,group1,group2\r\n"x\r\ny",,"z\r"\r\n'))
    listings = table(spark, "enriched_ads", [key("x\r\ny", None, "z\r")])

    assert tuple(coverage_report(listings, catalog).first()) == (1, 1, 0, 100)


@PARAMETRIZE_READ_MODES
def test_preserves_values_and_renames_duplicate_or_empty_headers(
    spark, saved, one_line_records
):
    first_file = '\ufeffa.b,"A.B",\r\n\r\n007, 1/2" ,"x,""y"""\r\nNA\r\n'.encode()

    df = read_csv(spark, saved(first_file, b"", b'\na.b,A.B,\n,"",z'), one_line_records)

    assert df.columns == ["a.b", "A.B_1", "_2"]
    assert to_multiset(df) == to_multiset(
        [("007", ' 1/2" ', 'x,"y"'), ("NA", None, None), (None, None, "z")]
    )


@PARAMETRIZE_READ_MODES
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (b'Gear,d,e,"f', "0.csv has an unclosed quote: Gear"),
        (b"Pump, big,a,b,c", "0.csv has surplus fields: Pump, big"),
        ("Щётка,a,b,c".encode("cp1251"), "0.csv has text that is not UTF-8"),
    ],
)
def test_malformed_record_raises(spark, saved, one_line_records, record, complaint):
    input_dir = saved(
        b"title,group0,group1,group2\nHose,a,b,c\n%s\nSeal,g,h,i\n" % record
    )

    with pytest.raises(PySparkException, match=complaint):
        read_csv(spark, input_dir, one_line_records).select("group0").collect()


@PARAMETRIZE_READ_MODES
def test_mismatched_headers_raise(spark, saved, one_line_records):
    with pytest.raises(ValueError, match="differing headers"):
        read_csv(spark, saved(b"a,b\n1,2\n", b"b,a\n2,1\n"), one_line_records)


def test_single_line_mode_splits_large_file_across_partitions(spark, saved):
    input_dir = saved(b"n,text\n" + b"".join(b'%d,"a,b"\n' % n for n in range(5000)))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv(spark, input_dir, one_line_records=True)
        actual = df.selectExpr("int(n)", "text", "spark_partition_id()").collect()

    assert sorted(row[:2] for row in actual) == [(n, "a,b") for n in range(5000)]
    assert len({row[2] for row in actual}) >= 5
