"""Streams over landed files: restarts neither lose nor repeat rows (all records made up for the test)."""

import datetime as dt
import os

from pyspark.sql.streaming import DataStreamWriter

from rivulet.plans.videos.model import TRENDING_FIELDS
from rivulet.streaming.files import (
    LOOKUP_TASKS,
    stream_chart_runs,
    stream_cleaned_trips,
    stream_host_history,
    stream_landed_trending,
)

TRIPS = ("VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
         "passenger_count double, trip_distance double")


def trip(i, month, minutes=15, miles=3.0):
    p = dt.datetime(2021, month, 10, 12)
    return (i, p, p + dt.timedelta(minutes=minutes), 1.0, miles)


def test_trip_stream_restarts_without_loss_or_repeats(spark, scratch):
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    waves = [[trip(1, 1), trip(2, 1, minutes=1)], [trip(3, 2), trip(3, 2)], [trip(4, 3, miles=500.0)]]
    for wave in waves:
        spark.createDataFrame(wave, TRIPS).coalesce(1).write.mode("append").parquet(src)
        stream_cleaned_trips(spark, src, TRIPS, "green", out, ck)
        stream_cleaned_trips(spark, src, TRIPS, "green", out, ck)
    got = sorted(r.VendorID for r in spark.read.parquet(out).collect())
    assert got == [1, 3, 3]  # 2 is too short, 4 too fast; the repeated trip 3 stays twice


def test_trending_stream_reads_new_objects_once(spark, scratch):
    landing, table, ck = (os.path.join(scratch, x) for x in ("landing", "table", "ck"))
    header = ",".join(TRENDING_FIELDS) + "\n"

    def land(rel, video):
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(header + f'{video},"a, ""b""",p,c,ct,1,2024-03-14T00:00:00Z,5,1,0,2,False\n')

    land("youtube-trending/CA_youtube_trending_data/year=2024/month=03/day=14/hour=09/CA.csv", "v1")
    stream_landed_trending(spark, landing, table, ck, TRENDING_FIELDS)
    land("youtube-trending/archive_youtube_trending_data/year=2024/month=03/day=14/hour=10/GB.csv", "v2")
    stream_landed_trending(spark, landing, table, ck, TRENDING_FIELDS)
    stream_landed_trending(spark, landing, table, ck, TRENDING_FIELDS)
    rows = {r.video_id: r for r in spark.read.parquet(table).collect()}
    assert sorted(rows) == ["v1", "v2"] and spark.read.parquet(table).count() == 2
    assert rows["v1"].country == "CA" and rows["v2"].country is None
    assert rows["v1"].file_path.startswith("youtube-trending/CA_youtube_trending_data/")
    assert rows["v1"].title == 'a, "b"'


def test_chart_runs_grow_and_join(spark, scratch):
    src, table, ck = (os.path.join(scratch, x) for x in ("src", "table", "ck"))
    schema = "file_path string, video_id string, trending_date string, view_count string"

    def land(*records):
        rows = [(f"youtube-trending/{country}_x", video, f"2024-03-{day:02d}T00:00:00Z", views) for country, video, day, views in records]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        return {(r.country, r.video_id, r.first_date.day, r.last_date.day, r.days, r.peak_views)
                for r in stream_chart_runs(spark, src, schema, table, ck).collect()}

    big = (1 << 53) + 1
    assert land(("CA", "a", 1, "5"), ("CA", "a", 2, None), ("CA", "a", 4, str(big)), ("GB", "a", 1, None), ("", "a", 1, "1")) == {
        ("CA", "a", 1, 2, 2, 5), ("CA", "a", 4, 4, 1, big), ("GB", "a", 1, 1, 1, None)}
    joined = {("CA", "a", 1, 4, 4, big), ("GB", "a", 1, 1, 1, None)}
    assert land(("CA", "a", 3, "7")) == joined
    assert land(("CA", "a", 3, "7"), ("CA", "a", 1, "5")) == joined


def test_host_history_opens_versions_on_later_days_only(spark, scratch):
    src, versions, ck = (os.path.join(scratch, x) for x in ("src", "versions", "ck"))
    schema = ("host_id bigint, host_name string, host_since string, host_is_superhost string, host_neighbourhood string, "
              "scraped_date date")

    def land(*rows):
        rows = [(host, name, None, "t", None, dt.date(2021, 1, day)) for host, name, day in rows]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        return sorted((r.host_id, r.host_name, r.valid_from.day, r.valid_to and r.valid_to.day)
                      for r in stream_host_history(spark, src, schema, versions, ck).collect())

    assert land((1, "b", 5), (1, "a", 5), (1, None, 5), (2, "x", 5)) == [(1, "a", 5, None), (2, "x", 5, None)]
    assert land((1, "z", 5), (1, "z", 4), (2, "x", 7)) == [(1, "a", 5, None), (2, "x", 5, 7), (2, "x", 7, None)]


def test_host_history_keeps_no_state_per_host(spark, scratch):
    src, versions, ck = (os.path.join(scratch, x) for x in ("src", "versions", "ck"))
    schema = ("host_id bigint, host_name string, host_since string, host_is_superhost string, host_neighbourhood string, "
              "scraped_date date")
    for day in (1, 2):
        spark.createDataFrame([(1, "a", None, "t", None, dt.date(2021, 1, day))], schema).write.mode("append").parquet(src)
        history = stream_host_history(spark, src, schema, versions, ck)
    assert history.count() == 2 and not os.path.exists(os.path.join(ck, "state"))
    assert sorted(n for n in os.listdir(versions) if "=" in n) == ["batch=0", "batch=1"]


def test_a_stream_looks_up_many_files_in_few_tasks(spark, scratch, monkeypatch):
    started, start = [], DataStreamWriter.start

    def noted(writer, *args):
        started.append(start(writer, *args))
        return started[-1]

    monkeypatch.setattr(DataStreamWriter, "start", noted)
    before = spark.conf.get(LOOKUP_TASKS)
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    spark.createDataFrame([trip(i, 1) for i in range(60)], TRIPS).repartition(60).write.parquet(src)
    stream_cleaned_trips(spark, src, TRIPS, "green", out, ck)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(str(started[0].runId)) for s in status.getJobInfo(job).stageIds]
    assert max(status.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(out).count() == 60 and spark.conf.get(LOOKUP_TASKS) == before
