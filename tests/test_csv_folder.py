"""CSV folders whose files differ; all records and damage in them are made up for the test."""

from collections import Counter

import pytest
from pyspark.sql import types as T

from batchlens.sources.csv_folder import merge_csv_folder, read_csv_inferred

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("litres", T.DoubleType())])


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in" / "north [1]").mkdir(parents=True)
    (tmp_path / "in" / "north [1]" / "a b.csv").write_bytes(
        'id,name,litres\n9007199254740993,"two\r\nlines, ""quoted"" \\",0.30000000000000004\n2,,NaN\n3,"",\ninterrupted\n4,x,many\n'.encode()
    )
    (tmp_path / "in" / "south.csv").write_bytes("\ufeffLITRES,Colour,ID\r\n1.5,7,5\r\n,8, 6\r\n-0.5,9,7\r\n".encode())
    (tmp_path / "in" / "headless.csv").write_bytes(b"1;2\n3;4\n")
    (tmp_path / "in" / "empty.csv").write_bytes(b"")
    return tmp_path


def test_differing_files_make_one_table(spark, folder):
    merged = merge_csv_folder(spark, str(folder / "in"), str(folder / "out"), SCHEMA)
    rows = Counter((r.id, r.name, repr(r.litres), r.file_name.rsplit("/", 1)[1]) for r in merged.collect())
    assert rows == Counter(
        [
            (9007199254740993, 'two\r\nlines, "quoted" \\', "0.30000000000000004", "a%20b.csv"),
            (2, None, "nan", "a%20b.csv"),
            (3, "", "None", "a%20b.csv"),
            (5, None, "1.5", "south.csv"),
            (7, None, "-0.5", "south.csv"),
        ]
    )
    damaged = spark.read.parquet(str(folder / "out" / "quarantine")).collect()
    assert Counter((r.file_name.rsplit("/", 1)[1], r.record.strip()) for r in damaged) == Counter(
        [("a%20b.csv", "interrupted"), ("a%20b.csv", "4,x,many"), ("south.csv", ",8, 6"), ("headless.csv", "1;2"), ("headless.csv", "3;4")]
    )


def test_types_are_inferred_over_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,at,share\n1,x,2021-01-02,1\n")
    (tmp_path / "b.csv").write_text("Share,ID,at,extra\n0.5,5000000000,soon,1\n2,3,2021-01-02,\n")
    table = read_csv_inferred(spark, str(tmp_path))
    assert dict(table.dtypes) == {"id": "bigint", "name": "string", "at": "string", "share": "double", "extra": "int"}
    assert Counter(map(tuple, table.select("id", "name", "at", "share", "extra").collect())) == Counter(
        [(1, "x", "2021-01-02", 1.0, None), (5000000000, None, "soon", 0.5, 1), (3, None, "2021-01-02", 2.0, None)]
    )


def test_a_folder_without_records_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,litres\n")
    assert merge_csv_folder(spark, str(tmp_path), str(tmp_path / "out"), SCHEMA).count() == 0
