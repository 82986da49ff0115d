"""Refreshes of a built warehouse, on small tables made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rivulet.operators.history import merge_equal_versions
from rivulet.plans.listings.warehouse import ListingsWarehouse, look_back_days
from rivulet.sinks.partitions import delete_insert_keys
from rivulet.sources.schemas import DECLARED
from test_warehouse import inputs, listing, rows


def test_only_runs_in_the_evening_hour_look_far_back():
    assert look_back_days("2021-09-10 20:30:00") == 40
    assert look_back_days("2021-09-10 21:00:00") == look_back_days("2021-09-11 08:30:00") == 3


def test_keys_are_replaced_in_every_partition_and_a_rerun_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "t")
    schema = "k int, v string, d string"
    old = [(1, "old", "a"), (1, "old", "b"), (2, "stays", "b"), (None, "old", "c"), (3, "stays", "e")]
    new = [(1, "new", "a"), (1, "new", "a"), (None, "new", "d")]
    spark.createDataFrame(old, schema).write.partitionBy("d").parquet(path)
    for _ in range(2):
        delete_insert_keys(spark, spark.createDataFrame(new, schema), path, "k", "d")
        got = sorted(map(tuple, spark.read.parquet(path).select("k", "v", "d").collect()), key=repr)
        assert got == sorted([*new, (2, "stays", "b"), (3, "stays", "e")], key=repr)


def test_a_second_suburb_delivery_adds_versions_and_past_facts_keep_their_area(spark, scratch):
    data = inputs(spark, rows())
    wh = ListingsWarehouse(spark, os.path.join(scratch, "wh"))
    wh.run({**data, "nsw_lga_suburb": data["nsw_lga_suburb"].where("lga_name = 'ALPHA'")}, "2021-04-14 20:30:00")
    moved = spark.createDataFrame([("GAMMA", "NORTH SIDE", dt.datetime(2021, 4, 10))], DECLARED["nsw_lga_suburb"])
    delivery = {"listings": data["listings"], "nsw_lga_suburb": moved}
    for _ in range(2):
        wh.run_daily(delivery, "2021-04-15 20:30:00")
        assert [r.lga_name for r in wh.read("snapshots", "suburb_snapshot").orderBy("valid_from").collect()] == ["ALPHA", "GAMMA"]
        areas = {r.scraped_date.day: r.host_neighbourhood_lga for r in wh.fact().where("host_id = 10").collect()}
        assert areas == {1: "ALPHA", 15: "GAMMA"}


def test_daily_run_lists_late_rows_and_a_repair_adds_them(spark, scratch):
    late = listing(1, 10, 1, 90.0, ingested=dt.datetime(2021, 4, 15, 9))
    wh = ListingsWarehouse(spark, os.path.join(scratch, "wh"))
    data = inputs(spark, [*rows(), late])
    wh.run(data, "2021-04-14 20:30:00")
    wh.run_daily({"listings": data["listings"]}, "2021-04-15 20:30:00")
    left_out = wh.read("warehouse", "late_listings")
    assert [(r.listing_id, r.price) for r in left_out.collect()] == [(1, 90.0)]
    before = wh.fact().where("listing_id = 1").count()
    assert wh.repair_late_facts(left_out).where("listing_id = 1").count() == before + 1


def test_versions_merge_until_an_attribute_changes(spark):
    days = [dt.datetime(2021, 1, d) for d in range(1, 7)]
    values = ["x", "x", None, None, "x", "X"]
    versions = [(1, v, a, b) for v, a, b in zip(values, days, [*days[1:], None])]
    history = spark.createDataFrame(versions, "k int, v string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = merge_equal_versions(history, ["k"], ["v"]).orderBy(F.col("valid_from")).collect()
    assert [(r.v, r.valid_from.day, r.valid_to and r.valid_to.day, r.version_count) for r in got] == [
        ("x", 1, 3, 2), (None, 3, 5, 2), ("x", 5, 6, 1), ("X", 6, None, 1)]
