import csv
import glob
import gzip
import os

from rivulet.functions import trending_country
from rivulet.plans.reviews import land_reviews
from rivulet.sources.files import read_csv_by_header, read_csv_positional


def test_positional_csv_short_long_and_quoted(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as fh:
        fh.write('a,b,c\n1\n2,x,y,extra\n3,"x ""y"", z",w\n4,"line\nbreak",v\n')
    rows = read_csv_positional(spark, path, ["a", "b", "c"], with_path=None).collect()
    assert [tuple(r) for r in rows] == [("1", None, None), ("2", "x", "y"), ("3", 'x "y", z', "w"),
                                        ("4", "line\nbreak", "v")]


def test_country_from_path(spark):
    df = spark.createDataFrame([("youtube-trending/CA_x/y.csv",), ("youtube-trending/archive/y.csv",),
                                ("other/youtube-trending/GBx",)], "p string")
    assert [r[0] for r in df.select(trending_country("p")).collect()] == ["CA", None, "GB"]


def test_csv_by_header_aligns_columns_and_skips_header_only_files(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    folder = os.path.join(scratch, "folder")
    os.makedirs(folder)
    open(os.path.join(folder, "a.csv"), "w").write("ID,Name\n1,x\n2,y\n")
    open(os.path.join(folder, "b.csv"), "w").write("name,id\nz,3\n")
    open(os.path.join(folder, "c.csv"), "w").write("id,name\n")
    open(os.path.join(folder, "d.csv"), "w").write("note,name,id\nhello,w,4\n")
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    got = sorted(tuple(r) for r in read_csv_by_header(spark, folder, schema).collect())
    assert got == [(1, "x"), (2, "y"), (3, "z"), (4, "w")]


def test_review_chunks_gzip_and_rerun_replaces(spark, scratch):
    # made-up reviews for the test
    rows = [(i, i % 3, None if i == 5 else f'  text "{i}", with\nbreak  ') for i in range(230)]
    reviews = spark.createDataFrame(rows, "id_review bigint, cid bigint, review_str string")
    land_reviews(spark, reviews, scratch)
    back = land_reviews(spark, reviews, scratch)
    assert back.count() == 230
    got = {r.id_review: r.review_str for r in back.collect()}
    assert got[5] is None and got[7] == '  text "7", with\nbreak  '
    files = glob.glob(os.path.join(scratch, "2024/3/5/7/movie_review/*.csv.gz"))
    assert files
    total = 0
    for f in files:
        records = list(csv.reader(gzip.open(f, "rt", newline="")))
        assert records[0] == ["id_review", "cid", "review_str"]
        assert len(records) - 1 <= 100
        total += len(records) - 1
    assert total == 230
