import datetime as dt

from rivulet.plans.trips.cleaning import clean
from rivulet.plans.trips.jobs import filter_trip_order, filter_trip_year, trip_metrics
from rivulet.plans.trips.reports import rule_rejections

SCHEMA = ("VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
          "passenger_count double, trip_distance double")


def trip(i, pickup, seconds, miles=5.0, passengers=1.0):
    return (i, pickup, pickup + dt.timedelta(seconds=seconds), passengers, miles)


def kept(spark, rows, year=2021):
    return sorted(r.VendorID for r in clean(spark.createDataFrame(rows, SCHEMA), "green", [year]).collect())


def test_duration_bounds(spark):
    p = dt.datetime(2021, 6, 1, 12)
    rows = [trip(1, p, 119, 1.0), trip(2, p, 120, 1.0), trip(3, p, 10800, 30.0), trip(4, p, 10801, 30.0)]
    assert kept(spark, rows) == [2, 3]


def test_year_end_trips(spark):
    p = dt.datetime(2021, 12, 31, 23, 0)
    rows = [trip(1, p, 3600 + 600, 5.0), trip(2, p, 86400 + 3600 + 600, 5.0)]
    # made-up trips: the second ends on 2 January, past the allowed date
    assert kept(spark, rows) == [1]


def test_passenger_rule(spark):
    p = dt.datetime(2021, 6, 1, 12)
    rows = [trip(i, p, 900, 3.0, n) for i, n in enumerate([None, 0.0, 6.0, 7.0, -1.0])]
    assert kept(spark, rows) == [0, 1, 2]


def test_whole_seconds_of_each_end(spark):
    p = dt.datetime(2021, 6, 1, 12, 0, 0, 900000)
    d = dt.datetime(2021, 6, 1, 12, 2, 0, 100000)
    got = clean(spark.createDataFrame([(1, p, d, 1.0, 0.5)], SCHEMA), "green", [2021]).collect()
    assert got[0].duration_minute == 2.0


def test_rejections_grid_has_zero_rows(spark):
    p = dt.datetime(2021, 6, 1, 12)
    df = spark.createDataFrame([trip(1, p, 900, 3.0), trip(2, p, 0, 3.0)], SCHEMA)
    out = {(r.year, r.rule): r.rejected_rows for r in rule_rejections(spark, {"green": df}).collect()}
    assert out[(2021, "order")] == 1 and out[(2021, "speed")] == 1 and out[(2021, "all")] == 1
    assert out[(2022, "all")] == 0 and len(out) == 14


def test_duration_is_wall_clock_in_any_session_zone(spark):
    p = dt.datetime(2021, 3, 14, 1, 30, 0, 900000)
    d = dt.datetime(2021, 3, 14, 3, 30, 0, 100000)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = clean(spark.createDataFrame([(1, p, d, 1.0, 10.0)], SCHEMA), "green", [2021]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got[0].duration_minute == 120.0


def test_measures_and_rules_cover_both_colours_and_all_years(spark, scratch):
    rows = [trip(i, dt.datetime(year, 6, 1, 12), 900) for i, year in enumerate([2009, 2021, 2022, 2023])]
    green = spark.createDataFrame(rows, SCHEMA)
    green.write.parquet(f"{scratch}/green_trips.parquet")
    green.toDF(*[c.replace("lpep", "tpep") for c in green.columns]).write.parquet(f"{scratch}/yellow_trips.parquet")

    def found(df):
        return sorted((r.colour, r.year) for r in df.collect())

    every = [(c, y) for c in ("green", "yellow") for y in (2009, 2021, 2022, 2023)]
    assert found(trip_metrics(spark, scratch)) == found(filter_trip_order(spark, scratch)) == every
    assert found(filter_trip_year(spark, scratch)) == [(c, y) for c, y in every if y in (2021, 2022)]
    assert found(filter_trip_year(spark, scratch, [2023])) == [("green", 2023), ("yellow", 2023)]
