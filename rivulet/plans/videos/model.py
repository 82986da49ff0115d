"""Trending records and category documents as DataFrames.

A trending record is the twelve text fields of a landed CSV row plus the
path of the object it came from; the country is read from that path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rivulet.functions import category_country, day_window, trending_country

TRENDING_FIELDS = (
    "video_id", "title", "publishedat", "channelid", "channeltitle", "categoryid", "trending_date",
    "view_count", "likes", "dislikes", "comment_count", "comments_disabled",
)
COUNTERS = ("view_count", "likes", "dislikes", "comment_count")
FINAL_COLUMNS = (
    "id", "video_id", "title", "publishedat", "channelid", "channeltitle", "categoryid", "category_title",
    "trending_date", "view_count", "likes", "dislikes", "comment_count", "comments_disabled", "country",
)

# The part of a category document the lookup needs.
CATEGORY_DOCUMENT = StructType([
    StructField("items", ArrayType(StructType([
        StructField("id", StringType()),
        StructField("snippet", StructType([StructField("title", StringType())])),
    ]))),
])


def trending_date(c: str | Column = "trending_date") -> Column:
    """Calendar date of the first ten characters (``yyyy-MM-dd``); NULL when unparsable."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def as_bigint(c: str) -> Column:
    """Counter text as a 64-bit integer; NULL stays NULL (and text that is no integer gives NULL)."""
    return F.col(c).try_cast("bigint")


def with_trending_keys(records: DataFrame) -> DataFrame:
    """Records with ``country``, ``tdate`` and integer ``views``."""
    return records.withColumns({
        "country": trending_country("file_path"),
        "tdate": trending_date(),
        "views": as_bigint("view_count"),
    })


def ingest_window(records: DataFrame, run_date: str, days_back: int) -> DataFrame:
    """Records trending from ``run_date - days_back`` to ``run_date``; repeats kept."""
    kept = records.filter(day_window(trending_date(), run_date, days_back))
    return kept.select(*TRENDING_FIELDS, trending_country("file_path").alias("country"))


def flatten_categories(documents: DataFrame) -> DataFrame:
    """One row per item of each country's category document: country, id, title."""
    doc = F.from_json("body", CATEGORY_DOCUMENT)
    items = documents.select(category_country("file_path").alias("country"),
                             F.explode_outer(doc["items"]).alias("item"))
    return (items.where(F.col("item").isNotNull())
            .select("country", F.col("item.id").alias("categoryid"),
                    F.col("item.snippet.title").alias("category_title")))


def attach_category(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join on country and category id where NULL matches NULL and ''."""
    cats = categories.select(F.coalesce("country", F.lit("")).alias("_cc"),
                             F.coalesce("categoryid", F.lit("")).alias("_ci"), "category_title")
    keyed = records.withColumns({"_cc": F.coalesce("country", F.lit("")),
                                 "_ci": F.coalesce("categoryid", F.lit(""))})
    return keyed.join(cats, ["_cc", "_ci"], "left").drop("_cc", "_ci")


def final_table(ingested: DataFrame, categories: DataFrame) -> DataFrame:
    """Typed trending rows with category title and a random version-4 UUID per row."""
    joined = attach_category(ingested, categories)
    return joined.select(
        F.expr("uuid()").alias("id"), "video_id", "title", "publishedat", "channelid", "channeltitle",
        "categoryid", "category_title", "trending_date",
        *[as_bigint(c).alias(c) for c in COUNTERS],
        F.col("comments_disabled").try_cast("boolean").alias("comments_disabled"),
        "country")


def latest_per_video(records: DataFrame) -> DataFrame:
    """Latest record per (country, video): latest date, then most views (NULL lowest), then path.

    A ``max`` over a struct is a partial aggregate, so re-landed copies and a
    video trending every day collapse before the shuffle.
    """
    r = with_trending_keys(records)
    best = F.max(F.struct("tdate", "views", "file_path", "title", "channeltitle")).alias("b")
    return (r.groupBy("country", "video_id").agg(best)
            .select("country", "video_id", F.col("b.tdate").alias("trending_date"), F.col("b.title"),
                    F.col("b.channeltitle"), F.col("b.views").alias("view_count"), F.col("b.file_path")))


def top_videos_per_day(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed videos per country and day, ties at the cut kept."""
    r = with_trending_keys(records).where(F.col("country").isNotNull() & F.col("tdate").isNotNull())
    per_video = (r.groupBy("country", "tdate", "video_id").agg(F.max("views").alias("views"))
                 .where(F.col("views").isNotNull()))
    ranked = per_video.withColumn("view_rank", F.rank().over(
        Window.partitionBy("country", "tdate").orderBy(F.col("views").desc())))
    return (ranked.where(F.col("view_rank") <= k)
            .select("country", F.col("tdate").alias("trending_date"), "video_id", "views",
                    F.col("view_rank").cast("int")))


def category_share(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of each category among the distinct videos trending in each country."""
    r = attach_category(with_trending_keys(records).select("country", "categoryid", "video_id"), categories)
    per_cat = (r.select("country", "categoryid", "category_title", "video_id").distinct()
               .groupBy("country", "categoryid", "category_title").agg(F.count("video_id").alias("videos")))
    per_country = (r.select("country", "video_id").distinct()
                   .groupBy("country").agg(F.count("video_id").alias("_total")))
    joined = per_cat.join(per_country, per_cat["country"].eqNullSafe(per_country["country"]), "left")
    return joined.select(per_cat["country"], "categoryid", "category_title", F.col("videos").cast("bigint"),
                         (F.col("videos") * 100.0 / F.col("_total")).cast("double").alias("share_percent"))


def video_days(records: DataFrame) -> DataFrame:
    """Per video: countries, trending days, first and last date, peak views and records."""
    r = with_trending_keys(records)
    per_day = (r.groupBy("video_id", "country", "tdate")
               .agg(F.max("views").alias("_peak"), F.count(F.lit(1)).alias("_records")))
    return per_day.groupBy("video_id").agg(
        F.count_distinct("country").alias("countries"),
        F.count_distinct("tdate").alias("trending_days"),
        F.min("tdate").alias("first_trending_date"),
        F.max("tdate").alias("last_trending_date"),
        F.max("_peak").alias("peak_views"),
        F.sum("_records").cast("bigint").alias("records"))


def distinct_videos_approx(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per country and day: exact record count and HyperLogLog distinct videos and channels.

    The sketches are mergeable (partial aggregation) and stay in exact
    coupon mode for small groups, so counts below a few hundred are exact.
    """
    r = with_trending_keys(records)
    return (r.groupBy("country", "tdate")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("video_id", lg_config_k)).alias("approx_videos"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("channelid", lg_config_k)).alias("approx_channels"))
            .select("country", F.col("tdate").alias("trending_date"), "records",
                    F.col("approx_videos").cast("bigint"), F.col("approx_channels").cast("bigint")))


def category_documents(categories: DataFrame) -> DataFrame:
    """Category rows packed back into one JSON array of objects per country.

    The lookup holds a bounded number of categories per country, so each
    collected list is small.
    """
    items = F.sort_array(F.collect_list(F.struct("categoryid", "category_title")))
    return categories.groupBy("country").agg(F.to_json(items).alias("items"), F.count(F.lit(1)).alias("n_items"))
