"""Audit of the landing job: trending records that landed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

#: Object path of a landed file: source folder, then year, month, day and hour.
LANDED_PATH = r"^youtube-trending/([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/hour=(\d{2})/[^/]+$"

RELANDED_COPIES_SQL = rf"""
WITH parts AS (SELECT *, regexp_extract(file_path, '{LANDED_PATH}', ['source', 'y', 'm', 'd', 'h']) AS p FROM trending_videos),
landed AS (SELECT DISTINCT * EXCLUDE (file_path, p), p.source AS source,
    try_cast(concat(p.y, '-', p.m, '-', p.d, ' ', p.h, ':00:00') AS TIMESTAMP) AS landed_at FROM parts WHERE p.source <> ''),
ranked AS (SELECT source, video_id, landed_at, row_number() OVER (PARTITION BY source, video_id, title, publishedat, channelid, channeltitle,
    categoryid, trending_date, view_count, likes, dislikes, comment_count, comments_disabled ORDER BY landed_at) > 1 AS again
    FROM landed WHERE landed_at IS NOT NULL)
SELECT source, landed_at::DATE AS landing_date, count(*) AS landings, count(*) FILTER (again) AS relanded_copies,
    count(DISTINCT video_id) FILTER (again) AS relanded_videos
FROM ranked GROUP BY 1, 2 HAVING count(*) FILTER (again) > 0
"""


def trending_relanded_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and day, how many landings repeat a record that had landed under an earlier hour."""
    records = read_table(spark, data_dir, "trending_videos")
    part = [F.regexp_extract("file_path", LANDED_PATH, i) for i in range(1, 6)]
    at = F.try_to_timestamp(F.concat_ws("-", *part[1:]), F.lit("yyyy-MM-dd-HH"))
    same = ["source", *(c for c in records.columns if c != "file_path")]
    landed = (records.withColumn("source", part[0]).withColumn("landed_at", at)
              .where("source <> '' AND landed_at IS NOT NULL").select(*same, "landed_at").distinct())
    earliest = landed.groupBy(*same).agg(F.collect_set("landed_at").alias("times")).withColumn("first", F.array_min("times"))
    times = earliest.select("source", "video_id", "first", F.explode("times").alias("landed_at"))
    again = F.col("landed_at") > F.col("first")
    return (times.groupBy("source", F.to_date("landed_at").alias("landing_date"))
            .agg(F.count("*").alias("landings"), F.count_if(again).alias("relanded_copies"),
                 F.countDistinct(F.when(again, F.col("video_id"))).alias("relanded_videos"))
            .where("relanded_copies > 0"))
