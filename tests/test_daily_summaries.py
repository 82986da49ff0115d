"""Marts from daily summaries against marts from the whole fact (all facts made up for the tests)."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import normalise
from rivulet.operators.distinct import bitmaps, count_distinct, number_ids
from rivulet.plans.listings import marts
from rivulet.plans.listings.daily_summaries import DailySummaries
from rivulet.sinks.tables import insert_overwrite_partitions, write_table

SCHEMA = """scraped_date date, listing_id long, host_id long, has_availability string, price double, availability_30 double,
    review_scores_rating double, host_is_superhost string, listing_neighbourhood_lga string, host_neighbourhood_lga string,
    property_type string, room_type string, accommodates double"""
FULL = {"dm_listing_neighbourhood": marts.mart_listing_neighbourhood, "dm_property_type": marts.mart_property_type,
        "dm_host_neighbourhood": marts.mart_host_neighbourhood}


def facts(rnd, day, n):
    def pick(*values):
        return rnd.choice(values)

    return [(dt.date(2021, *day), pick(None, -5, 10 ** 15, *range(40)), pick(None, *range(9)), pick("t", "t", "f", None),
             pick(None, 50.0, 80.5, 120.0), pick(None, 3.0, 10.0), pick(None, 90.0, 71.0), pick("t", "f", None),
             pick("A", "B", None), pick("A", None), pick("House", "Unit"), "Room", pick(1.0, 2.0, None)) for _ in range(n)]


def assert_equal_to_full_build(spark, path, summaries):
    fact = spark.read.parquet(path)
    for name, build in FULL.items():
        full = build(fact)
        assert normalise(summaries.mart(name).select(*full.columns).collect()) == normalise(full.collect()), name


def test_only_changed_dates_are_read(spark, scratch, monkeypatch):
    rnd, path = random.Random(5), os.path.join(scratch, "fact")
    days = [(3, 8), (3, 31), (4, 1), (5, 2), (5, 3)]
    write_table(spark.createDataFrame([r for d in days for r in facts(rnd, d, 60)], SCHEMA), path, ["scraped_date"])
    summaries = DailySummaries(spark, path, os.path.join(scratch, "summaries"))
    assert summaries.refresh() == [dt.date(2021, *d).isoformat() for d in days]
    assert_equal_to_full_build(spark, path, summaries)
    assert summaries.refresh() == []

    # One date gets other rows, one loses all of them, one is new.
    rows = spark.createDataFrame(facts(rnd, (4, 1), 30) + facts(rnd, (6, 9), 30), SCHEMA)
    insert_overwrite_partitions(spark, rows, path, "scraped_date", ["2021-04-01", "2021-05-02", "2021-06-09"])
    read = []

    def watched(a, g, work=marts.price_counts):
        read.append({r[0].isoformat() for r in a.select("scraped_date").distinct().collect()})
        return work(a, g)

    monkeypatch.setattr(marts, "price_counts", watched)
    assert summaries.refresh() == ["2021-04-01", "2021-05-02", "2021-06-09"]
    assert read == [{"2021-04-01", "2021-06-09"}] * 3
    monkeypatch.undo()
    assert_equal_to_full_build(spark, path, summaries)


def test_a_stopped_refresh_is_made_up_for(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "fact")
    write_table(spark.createDataFrame(facts(random.Random(6), (3, 8), 60), SCHEMA), path, ["scraped_date"])
    summaries = DailySummaries(spark, path, os.path.join(scratch, "summaries"))

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(summaries, "_figures", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        summaries.refresh()
    monkeypatch.undo()
    assert summaries.refresh() == ["2021-03-08"]
    assert_equal_to_full_build(spark, path, summaries)


def test_bitmaps_count_exactly(spark, scratch):
    rnd, path = random.Random(7), os.path.join(scratch, "numbers")
    seen = [(rnd.choice([None, "x", "y"]), d, rnd.choice([None, -(2 ** 63), *range(0, 10 ** 12, 10 ** 9)])) for d in range(5) for _ in range(900)]
    df = spark.createDataFrame(seen, "g string, day int, id long")
    first = number_ids(df.where("day < 2"), path, ["g"])
    old = {r.id: r.number for r in first.collect()}
    numbers = number_ids(df, path, ["g"]).collect()
    assert len(numbers) == len({r.number for r in numbers}) == len({i for *_, i in seen if i is not None})
    assert old.items() <= {r.id: r.number for r in numbers}.items()
    days = bitmaps(df.join(spark.read.parquet(path), "id"), ["g", "day"], {"all": "true", "odd": "day % 2 = 1"})
    got = {r.g: (r["all"], r.odd) for r in count_distinct(days, ["g"], ["all", "odd"]).collect()}
    sets = {(g, d % 2, i) for g, d, i in seen if i is not None}
    assert got == {g: (len({i for h, _, i in sets if h == g}), Counter((h, o) for h, o, _ in sets)[g, 1]) for g in (None, "x", "y")}
    assert days.select(F.max(F.length("all"))).first()[0] == 4096
