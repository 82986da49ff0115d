"""File-source streams.

Every stream keeps its progress in a checkpoint folder, so stopping and
starting it again resumes after the last committed micro-batch: the file
source remembers which files it has read, the Parquet sink commits each
batch atomically, and ``foreachBatch`` writes are idempotent
(replaying a batch changes nothing).  ``availableNow`` processes what has
landed and stops, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from rivulet.functions import as_midnight, relative_path, trending_country
from rivulet.operators.history import history_backfill, pick_version_rows
from rivulet.plans.listings import model as listings_model
from rivulet.plans.trips import cleaning
from rivulet.plans.videos.model import with_trending_keys
from rivulet.sources.files import CSV_READ_OPTIONS, text_schema
from rivulet.streaming.keyed import changed_chart_runs, latest_per_key


#: In how many tasks Spark looks up files when there are many.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _run(spark: SparkSession, writer: DataStreamWriter, *output: str) -> None:
    """Run a stream over all that has landed.

    Spark looks up every file of a batch, and those of the last batch again at a restart, each in a task of
    its own, which takes far longer than the look itself; here a task looks up many.
    """
    before = spark.conf.get(LOOKUP_TASKS)
    spark.conf.set(LOOKUP_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        query = writer.start(*output)
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    finally:
        spark.conf.set(LOOKUP_TASKS, before)


def stream_cleaned_trips(spark: SparkSession, source_dir: str, schema: StructType | str, colour: str,
                         output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Clean newly landed trip files and append them, partitioned by year, to ``output``.

    Rows outside the cleaned years drop out exactly as in the batch job.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = cleaning.clean(reader.parquet(source_dir), colour)
    writer = (cleaned.writeStream.format("parquet").partitionBy("year")
              .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True))
    _run(spark, writer, output)


def stream_landed_trending(spark: SparkSession, landing_root: str, table: str, checkpoint: str,
                           fields: tuple[str, ...]) -> None:
    """Append newly landed trending CSV files to ``table`` with their object path and country.

    ``file_path`` is the object's path relative to ``landing_root``.
    """
    records = (spark.readStream.options(**CSV_READ_OPTIONS).option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.csv").schema(text_schema(fields)).csv(landing_root))
    rel = relative_path(F.col("_metadata.file_path"), landing_root)
    out = records.select(rel.alias("file_path"), *fields).withColumn("country", trending_country("file_path"))
    writer = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(availableNow=True))
    _run(spark, writer, table)


def stream_host_history(spark: SparkSession, source_dir: str, schema: StructType | str,
                        versions_path: str, checkpoint: str) -> DataFrame:
    """Add newly landed listing files (in any sub-folder, e.g. one per scrape date) to the host history.

    Every micro-batch writes one row per host and scrape date to a partition of its own, which a repeated
    batch replaces, so nothing else stored is rewritten and ``versions_path`` belongs to this ``checkpoint``.
    A row opens a version if its date is later than all dates of the host in earlier batches; a version ends
    where the host's next one begins.  Returns the history once every landed file is processed.
    """
    rows = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source_dir)
    rows = rows.where("scraped_date IS NOT NULL").withColumn("updated_at", as_midnight("scraped_date"))
    attrs = listings_model.HOST_ATTRS

    def write(batch: DataFrame, batch_id: int) -> None:
        picked = pick_version_rows(batch, ["host_id"], "updated_at", attrs)
        picked.write.mode("overwrite").parquet(f"{versions_path}/batch={batch_id}")

    _run(spark, rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True))
    fields = rows.select("host_id", *attrs, "updated_at").schema.fields
    stored = spark.read.schema(StructType([*fields, StructField("batch", LongType())])).parquet(versions_path)
    earlier = Window.partitionBy("host_id").orderBy("batch").rangeBetween(Window.unboundedPreceding, -1)
    opened = stored.withColumn("_known", F.max("updated_at").over(earlier)).where("_known IS NULL OR updated_at > _known")
    return history_backfill(opened, ["host_id"], "updated_at", attrs)


def stream_chart_runs(spark: SparkSession, source_dir: str, schema: StructType | str, table: str,
                      checkpoint: str) -> DataFrame:
    """Keep the runs of consecutive days that each video spends on a country's trending chart.

    Every micro-batch writes the runs of the videos it changes to a partition of its own, which a repeated
    batch replaces, so ``table`` belongs to this ``checkpoint``.  Late records lengthen runs or join
    two.  Returns country, video_id, first_date, last_date, days and peak_views (NULL without any count).
    """
    records = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source_dir)
    changed = changed_chart_runs(with_trending_keys(records).withColumn("day", F.unix_date("tdate")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    _run(spark, changed.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True))
    stored = spark.read.schema(StructType([*changed.schema, StructField("batch", LongType())])).parquet(table)
    first, last = F.col("first_day").cast("int"), F.col("last_day").cast("int")
    return latest_per_key(stored, ["country", "video_id"]).select(
        "country", "video_id", F.date_from_unix_date(first).alias("first_date"), F.date_from_unix_date(last).alias("last_date"),
        (F.col("last_day") - F.col("first_day") + 1).alias("days"), "peak_views")
