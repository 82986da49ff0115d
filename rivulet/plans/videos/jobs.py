"""Trending-video jobs, each a function of ``(spark, data_dir)``.

Inputs are ``trending_videos`` (landed records with their object path) and
``video_categories`` (one raw JSON document per country).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans.videos import model
from rivulet.session import run_dir
from rivulet.sinks import files as sink_files
from rivulet.sinks.tables import write_table
from rivulet.sources import read_table
from rivulet.sources.files import text_schema

# Run date and trailing window of the windowed ingest.
INGEST_RUN_DATE = "2024-03-15"
INGEST_DAYS_BACK = 7


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trending_videos")


def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.flatten_categories(read_table(spark, data_dir, "video_categories"))


def _publish(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Replace the job's whole output table and read it back."""
    path = f"{run_dir(spark, label)}/{label}"
    write_table(df, path)
    return spark.read.parquet(path)


def trending_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of the trailing window as text, with the country from the path."""
    ingested = model.ingest_window(_records(spark, data_dir), INGEST_RUN_DATE, INGEST_DAYS_BACK)
    return _publish(spark, ingested, "youtube_trending")


def category_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat (country, category id, title) rows from the category documents."""
    return _publish(spark, _categories(spark, data_dir), "youtube_category")


def trending_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed windowed records with category titles and a random id per row."""
    ingested = model.ingest_window(_records(spark, data_dir), INGEST_RUN_DATE, INGEST_DAYS_BACK)
    final = model.final_table(ingested, _categories(spark, data_dir))
    return _publish(spark, final.select(*model.FINAL_COLUMNS), "youtube_final")


def trending_latest_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest trending record of each video in each country."""
    return model.latest_per_video(_records(spark, data_dir))


def trending_top_videos_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most viewed videos per country and day, ties kept."""
    return model.top_videos_per_day(_records(spark, data_dir))


def trending_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category among a country's distinct trending videos."""
    return model.category_share(_records(spark, data_dir), _categories(spark, data_dir))


def trending_video_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: countries, days, first and last date, peak views, records."""
    return model.video_days(_records(spark, data_dir))


def trending_distinct_videos_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct videos and channels per country and day."""
    return model.distinct_videos_approx(_records(spark, data_dir))


def category_json_chunks(spark: SparkSession, data_dir: str, max_rows: int = 5) -> DataFrame:
    """Category rows rewritten as JSON Lines files of at most ``max_rows`` records, read back."""
    path = f"{run_dir(spark, 'category_json_chunks')}/chunks"
    sink_files.write_json_chunks(_categories(spark, data_dir), path, max_rows)
    return spark.read.schema("country string, categoryid string, category_title string").json(path)


def trending_csv_chunks(spark: SparkSession, data_dir: str, max_rows: int = 100) -> DataFrame:
    """Trending records rewritten as CSV files of at most ``max_rows`` rows, read back."""
    records = _records(spark, data_dir)
    path = f"{run_dir(spark, 'trending_csv_chunks')}/chunks"
    sink_files.write_csv_chunks(records, path, max_rows)
    return (spark.read.options(**sink_files.CSV_READ_BACK_OPTIONS)
            .schema(text_schema(records.columns)).csv(path))


def category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: its flattened categories packed as a JSON array of objects."""
    return model.category_documents(_categories(spark, data_dir))
