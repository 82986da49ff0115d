"""Landing of the movie review file as small CSV chunks, and splitting it for loaders of bare rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_dir
from rivulet.sinks.files import CSV_READ_BACK_OPTIONS, dated_prefix, land_dated_chunks, write_csv_chunks
from rivulet.sources import read_table

# Run time, object key and chunk size of the review landing.
REVIEW_RUN_TIME = "2024-03-05 07:00:00"
REVIEW_KEY = "movie_review"
REVIEW_CHUNK_ROWS = 100


def land_reviews(spark: SparkSession, reviews: DataFrame, root: str, run_time: str = REVIEW_RUN_TIME,
                 key: str = REVIEW_KEY, max_rows: int = REVIEW_CHUNK_ROWS) -> DataFrame:
    """Gzip CSV chunks under ``Y/M/D/H/key/`` (unpadded); a rerun replaces the prefix. Read back."""
    target = land_dated_chunks(reviews, root, run_time, key, max_rows, gzip=True, replace=True)
    landed = (spark.read.options(**CSV_READ_BACK_OPTIONS)
              .schema("id_review bigint, cid bigint, review_str string").csv(target))
    return landed.select(F.lit(dated_prefix(run_time, key) + "/").alias("prefix"), "*")


def review_chunk_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review file landed as gzip CSV chunks of at most 100 rows, read back."""
    return land_reviews(spark, read_table(spark, data_dir, "movie_reviews"), run_dir(spark, "review_landing"))


# Every review landed under the unpadded prefix of 2024-03-05 07:00.
REVIEW_LANDING_SQL = "SELECT '2024/3/5/7/movie_review/' AS prefix, id_review, cid, review_str FROM movie_reviews"


def review_split_headerless(spark: SparkSession, data_dir: str, delimiter: str = ";", header: bool = False,
                            max_rows: int = REVIEW_CHUNK_ROWS) -> DataFrame:
    """The reviews split into small files of bare rows, for a loader that takes no header lines; read back."""
    reviews = read_table(spark, data_dir, "movie_reviews").select("id_review", "cid", "review_str")
    path = f"{run_dir(spark, 'review_split')}/chunks"
    write_csv_chunks(reviews, path, max_rows, delimiter=delimiter, header=header)
    options = {**CSV_READ_BACK_OPTIONS, "sep": delimiter, "header": str(header).lower()}
    return spark.read.options(**options).schema(reviews.schema).csv(path)


REVIEWS_SQL = "SELECT id_review, cid, review_str FROM movie_reviews"
