"""Reports over trending records and category documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import category_country
from rivulet.plans.videos.model import with_trending_keys
from rivulet.sources import read_table

#: A run of letters, marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def trending_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos that each pair of countries shares, and where they trended first."""
    return country_spread(read_table(spark, data_dir, "trending_videos"))


def trending_rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words per country and week whose share of titles grows most."""
    return rising_words(read_table(spark, data_dir, "trending_videos"))


def category_item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category items with their title, whether uploads may use them, and the channel they belong to."""
    return document_items(read_table(spark, data_dir, "video_categories"), {
        "categoryid": ("$.id", "string"), "category_title": ("$.snippet.title", "string"),
        "assignable": ("$.snippet.assignable", "boolean"), "channel_id": ("$.snippet.channelId", "string")})


def document_items(documents: DataFrame, fields: Mapping[str, tuple[str, str]], items: str = "$.items",
                   strict: bool = False) -> DataFrame:
    """One row per element of the array at ``items`` in each JSON document, with any of its fields.

    ``fields`` maps column names to a path and a type; no schema needs to name them.  A path that is absent
    gives NULL.  So does a value that can't be read as the type, a body that is no JSON, and ``items`` that
    is no array, unless ``strict`` is set: then they raise an error.
    """
    parse, get = (F.parse_json, F.variant_get) if strict else (F.try_parse_json, F.try_variant_get)
    elements = documents.select(category_country("file_path").alias("country"),
                                F.explode(get(parse("body"), items, "array<variant>")).alias("item"))
    return elements.select("country", *[get("item", path, kind).alias(name) for name, (path, kind) in fields.items()])


def country_spread(records: DataFrame) -> DataFrame:
    """Per pair of countries: shared videos, their share of all, and in which country they trended first.

    Each video is reduced to its first day per country before the countries meet, so a video gives
    at most as many pairs as there are pairs of countries.
    """
    first = (_dated(records).groupBy("country", "video_id").agg(F.min("tdate").alias("day")))
    totals = first.groupBy("country").agg(F.count(F.lit(1)).alias("videos"))
    pairs = (totals.toDF("country_a", "videos_a").join(totals.toDF("country_b", "videos_b"), F.col("country_a") < F.col("country_b")))
    days = first.groupBy("video_id").agg(F.sort_array(F.collect_list(F.struct("country", "day"))).alias("seen"))
    met = (days.select("seen", F.posexplode("seen").alias("place", "a"))
           .select("a", F.explode(F.slice("seen", F.col("place") + 2, F.size("seen"))).alias("b"))
           .select(F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"),
                   F.date_diff("b.day", "a.day").alias("lead")))
    shared = met.groupBy("country_a", "country_b").agg(
        F.count(F.lit(1)).alias("shared_videos"), F.count_if(F.col("lead") > 0).alias("a_first"),
        F.count_if(F.col("lead") < 0).alias("b_first"), F.count_if(F.col("lead") == 0).alias("same_day"),
        F.median("lead").alias("median_lead_days"))

    def count(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("bigint")

    either = F.col("videos_a") + F.col("videos_b") - count("shared_videos")
    return pairs.join(shared, ["country_a", "country_b"], "left").select(
        "country_a", "country_b", count("shared_videos").alias("shared_videos"),
        (count("shared_videos") * 100.0 / either).cast("double").alias("shared_percent"),
        *[count(c).alias(c) for c in ("a_first", "b_first", "same_day")], "median_lead_days")


def rising_words(records: DataFrame, k: int = 10) -> DataFrame:
    """Words whose share of a country's trending videos grew since the week before, the ``k`` fastest each week.

    A video counts once per week and word, whichever of its titles holds the word.  Weeks without any
    record in the week before are left out.  Shares are compared as fractions, so equal rises tie exactly.
    """
    dated = _dated(records).withColumn("week", F.trunc("tdate", "week"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(WORD), F.lit(0)), F.lower))
    used = (dated.select("country", "week", "video_id", F.explode(words).alias("word")).where(F.col("word").rlike(r"[\p{L}\p{Nd}]"))
            .distinct().groupBy("country", "week", "word").agg(F.count(F.lit(1)).alias("videos")))
    totals = dated.select("country", "week", "video_id").distinct().groupBy("country", "week").agg(F.count(F.lit(1)).alias("total"))

    def as_week_before(df: DataFrame, count: str) -> DataFrame:
        return df.withColumn("week", F.date_add("week", 7)).withColumnRenamed(count, f"{count}_before")

    compared = (used.join(totals.join(as_week_before(totals, "total"), ["country", "week"]), ["country", "week"])
                .join(as_week_before(used, "videos"), ["country", "week", "word"], "left"))
    growth = F.col("videos") * F.col("total_before") - F.coalesce("videos_before", F.lit(0)) * F.col("total")
    fastest = Window.partitionBy("country", "week").orderBy(F.col("growth").desc())
    return (compared.withColumn("growth", growth).where("growth > 0").withColumn("rise_rank", F.rank().over(fastest))
            .where(F.col("rise_rank") <= k)
            .select("country", "week", "word", "videos", (F.col("videos") * 100.0 / F.col("total")).cast("double").alias("share_percent"),
                    (F.col("growth") * 100.0 / (F.col("total") * F.col("total_before"))).cast("double").alias("rise"), "rise_rank"))


def _dated(records: DataFrame) -> DataFrame:
    return with_trending_keys(records).where(F.col("country").isNotNull() & F.col("tdate").isNotNull())
