"""A small warehouse built end to end from hand-made inputs (all values made up for the test)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rivulet.plans.listings.warehouse import ListingsWarehouse
from rivulet.sources.schemas import DECLARED

RUN = "2021-05-20 20:30:00"


def listing(lid, host, day, price, avail="t", hood="  north Side ", area="Alpha", ingested=None):
    d = dt.date(2021, 4, day) if isinstance(day, int) else day
    return (lid, "20210401000000", d, host, f"host{host}", "3/9/2015", "f", hood, area, "House",
            "Entire home/apt", 2.0, price, avail, 10.0, 3.0, 90.0, 9.0, 9.0, 9.0, 9.0, 9.0,
            ingested or dt.datetime.combine(d, dt.time(6)))


def inputs(spark, rows):
    ts = dt.datetime(2021, 1, 1, 9)
    g01_cols = [c.split()[0] for c in DECLARED["census_lga_g01"].split(", ")]
    g01 = [tuple(["LGA10001"] + [1] * (len(g01_cols) - 2) + [ts])]
    return {
        "listings": spark.createDataFrame(rows, DECLARED["listings"]),
        "census_lga_g01": spark.createDataFrame(g01, DECLARED["census_lga_g01"]),
        "census_lga_g02": spark.createDataFrame(
            [("LGA10001", 35.0, 2000.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.5, ts)], DECLARED["census_lga_g02"]),
        "nsw_lga_code": spark.createDataFrame([("10001", "Alpha", ts)], DECLARED["nsw_lga_code"]),
        "nsw_lga_suburb": spark.createDataFrame(
            [("ALPHA", "NORTH SIDE", ts), ("BETA", "NORTH SIDE", ts + dt.timedelta(days=100))],
            DECLARED["nsw_lga_suburb"]),
    }


def rows():
    return [listing(1, 10, 1, 100.0), listing(1, 10, 1, 100.0), listing(2, 10, 1, 50.0, avail="f"),
            listing(3, 11, 2, -80.0, hood=None), listing(1, 10, 15, 120.0),
            listing(4, 12, 15, 70.0, ingested=dt.datetime(2021, 6, 1))]


def test_run_builds_every_layer_and_tests_pass(spark, scratch):
    wh = ListingsWarehouse(spark, os.path.join(scratch, "wh"))
    mart = wh.run(inputs(spark, rows()), RUN)
    assert mart.count() == 1
    fact = wh.fact()
    assert fact.count() == 5  # the row ingested after the run time is not there yet
    by_id = {(r.listing_id, r.scraped_date.day): r for r in fact.collect()}
    assert by_id[(1, 1)].host_neighbourhood == "NORTH SIDE"
    assert by_id[(1, 1)].host_neighbourhood_lga == "ALPHA"
    assert by_id[(3, 2)].host_neighbourhood_lga is None
    tests = {r.test_name: (r.violations, r.passed) for r in wh.read("datamart", "data_tests").collect()}
    assert tests.pop("price_non_negative") == (1, False)
    assert all(v == (0, True) for v in tests.values()), tests
    assert sorted(os.listdir(os.path.join(scratch, "wh"))) == ["datamart", "raw", "snapshots", "warehouse"]


def test_seeded_violations_are_reported(spark, scratch):
    wh = ListingsWarehouse(spark, os.path.join(scratch, "wh"))
    wh.run(inputs(spark, rows()), RUN)
    for name in ("dim_host", "dim_suburb", "dim_lga"):
        current = wh.read("warehouse", name).where(F.col("valid_to").isNull()).limit(1)
        current.write.mode("append").parquet(wh.path("warehouse", name))
    extra = wh.fact().limit(1).withColumn("price", F.lit(1.0))
    extra.write.mode("append").partitionBy("scraped_date").parquet(wh.path("warehouse", "facts_listings"))
    tests = {r.test_name: r.violations for r in wh.data_tests(RUN).collect()}
    assert tests == {"host_unique": 1, "property_unique": 0, "suburb_unique": 1, "lga_unique": 1,
                     "fact_rowcount": 1, "fact_price_sum": 1, "price_non_negative": 1}


def test_rerun_after_a_stop_gives_the_same_tables(spark, scratch):
    root = os.path.join(scratch, "wh")
    clean = ListingsWarehouse(spark, os.path.join(scratch, "clean"))
    clean.run(inputs(spark, rows()), RUN)
    wh = ListingsWarehouse(spark, root)
    wh.load_raw(inputs(spark, rows()))
    wh.build_dimensions(RUN)
    partial = wh.facts_of(wh.listings(RUN)).limit(2)
    partial.write.mode("append").partitionBy("scraped_date").parquet(wh.path("warehouse", "facts_listings"))
    wh.run(inputs(spark, rows()), RUN)
    def rows_of(df):
        return sorted(map(repr, df.collect()))

    assert rows_of(wh.fact()) == rows_of(clean.fact())
    assert wh.read("snapshots", "host_snapshot").count() == clean.read("snapshots", "host_snapshot").count()


def test_daily_run_after_a_full_build_equals_a_full_build(spark, scratch):
    data = inputs(spark, rows())
    daily = ListingsWarehouse(spark, os.path.join(scratch, "daily"))
    daily.run(data, "2021-04-14 20:30:00")
    assert {r.scraped_date.day for r in daily.fact().collect()} == {1, 2}
    daily.run_daily(data, RUN_DAY)
    before = {n: _rows(daily.read(layer, n)) for layer, n in TABLES}
    daily.run_daily(data, RUN_DAY)
    assert {n: _rows(daily.read(layer, n)) for layer, n in TABLES} == before
    full = ListingsWarehouse(spark, os.path.join(scratch, "full"))
    full.run(data, RUN_DAY)
    for layer, name in TABLES:
        assert _rows(daily.read(layer, name)) == _rows(full.read(layer, name)), name


RUN_DAY = "2021-04-15 20:30:00"
TABLES = [("snapshots", "host_snapshot"), ("warehouse", "dim_property"), ("warehouse", "facts_listings"),
          ("datamart", "dm_listing_neighbourhood"), ("datamart", "data_tests")]


def _rows(df):
    return sorted(repr(r) for r in df.select(*sorted(df.columns)).collect())
