import datetime as dt
import os

from pyspark.sql import functions as F

from rivulet.plans.listings.warehouse import look_back_dates
from rivulet.plans.videos.model import attach_category
from rivulet.sinks.tables import delete_insert_partitions, insert_overwrite_partitions

SCHEMA = "v string, d date"


def table(spark, path):
    return sorted((r.v, r.d.isoformat()) for r in spark.read.parquet(path).collect())


def seed(spark, path):
    old = [("old-a", dt.date(2021, 4, 12)), ("old-b", dt.date(2021, 4, 13)), ("keep", dt.date(2021, 3, 1))]
    spark.createDataFrame(old, SCHEMA).write.partitionBy("d").parquet(path)


def test_look_back_dates_cover_both_ends():
    assert look_back_dates("2021-04-15 20:30:00", 3) == ["2021-04-12", "2021-04-13", "2021-04-14", "2021-04-15"]


def test_insert_overwrite_empties_listed_dates_without_new_rows(spark, scratch):
    path = os.path.join(scratch, "t")
    seed(spark, path)
    batch = spark.createDataFrame([("new-b", dt.date(2021, 4, 13)), ("new-c", dt.date(2021, 4, 14))], SCHEMA)
    dates = look_back_dates("2021-04-15 20:30:00", 3)
    for _ in range(2):
        insert_overwrite_partitions(spark, batch, path, "d", dates)
        assert table(spark, path) == [("keep", "2021-03-01"), ("new-b", "2021-04-13"), ("new-c", "2021-04-14")]


def test_delete_insert_keeps_dates_absent_from_the_batch(spark, scratch):
    path = os.path.join(scratch, "t")
    seed(spark, path)
    batch = spark.createDataFrame([("new-b", dt.date(2021, 4, 13)), ("new-c", dt.date(2021, 4, 14))], SCHEMA)
    for _ in range(2):
        delete_insert_partitions(spark, batch, path, "d")
        assert table(spark, path) == [("keep", "2021-03-01"), ("new-b", "2021-04-13"),
                                      ("new-c", "2021-04-14"), ("old-a", "2021-04-12")]


def test_batch_reading_its_own_target_is_isolated(spark, scratch):
    path = os.path.join(scratch, "t")
    seed(spark, path)
    current = spark.read.parquet(path).withColumn("v", F.concat("v", F.lit("+")))
    insert_overwrite_partitions(spark, current, path, "d", ["2021-04-12"])
    assert ("old-a+", "2021-04-12") in table(spark, path)


def test_null_category_matches_empty_text(spark):
    records = spark.createDataFrame([("v1", None, "CA"), ("v2", "1", None), ("v3", "9", "CA")],
                                    "video_id string, categoryid string, country string")
    cats = spark.createDataFrame([("CA", "", "Blank"), ("", "1", "NoCountry"), ("CA", "1", "Film")],
                                 "country string, categoryid string, category_title string")
    got = {r.video_id: r.category_title for r in attach_category(records, cats).collect()}
    assert got == {"v1": "Blank", "v2": "NoCountry", "v3": None}
