"""CSV files matched by header name, and records with unreadable cells."""

import os

import pytest
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from rivulet.sources.files import read_csv_by_header, read_csv_positional, split_unreadable

SCHEMA = StructType([StructField("id", LongType()), StructField("price", DoubleType()), StructField("day", DateType())])


def _file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_a_declared_column_may_stand_behind_any_number_of_others(spark, scratch):
    extra = ",".join(f"x{i}" for i in range(30))
    _file(scratch, "a.csv", f"{extra},Day,PRICE,id\n{'-,' * 30}2021-01-02,5,1\n")
    _file(scratch, "b.csv", "id,price,day\n2,,\n")
    _file(scratch, "empty.csv", "")
    got = sorted((r.id, r.price, str(r.day)) for r in read_csv_by_header(spark, scratch, SCHEMA).collect())
    assert got == [(1, 5.0, "2021-01-02"), (2, None, "None")]


@pytest.mark.parametrize("header", ["id,price", "id,price,day,id"])
def test_a_missing_or_doubled_column_is_an_error_that_names_the_file(spark, scratch, header):
    _file(scratch, "good.csv", "id,price,day\n1,2,2021-01-01\n")
    _file(scratch, "wrong.csv", f"{header}\n1,2,3,4\n")
    with pytest.raises(ValueError, match="wrong.csv"):
        read_csv_by_header(spark, scratch, SCHEMA)


def test_records_with_unreadable_cells_stay_whole(spark, scratch):
    # made-up cells: a word for a number, an impossible date, and values that are fine
    _file(scratch, "a.csv", "id,price,day\n1,n/a,2021-02-30\n2,NaN,2021-01-01\n3,,\n,7,2021-01-01\n")
    good, bad = split_unreadable(read_csv_positional(spark, scratch, SCHEMA.names, with_path=None), SCHEMA)
    assert sorted(map(repr, (r.id for r in good.collect()))) == ["2", "3", "None"]
    (record,) = bad.collect()
    assert (record.id, record.price) == ("1", "n/a")
    assert [tuple(c) for c in record.unreadable] == [("price", "n/a"), ("day", "2021-02-30")]
