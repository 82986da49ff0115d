"""Connected components of a link table, and other steps that pair operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import run_dir


#: Spark's setting that drops the shuffle files of a query when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Folders that :func:`stored` made, by the table that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str, last_use_of: Sequence[DataFrame] = ()) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back: later steps start from files
    that survive the loss of an executor, so the shuffle files that led to them are dropped.

    Tables made here earlier that nothing but ``df`` reads any more can be named in ``last_use_of``;
    their files are removed once ``df`` is written.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    for table in last_use_of:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def with_unique_ids(texts: DataFrame, work: Callable[[DataFrame], DataFrame],
                    id_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Apply ``work``, which needs unique ids, to rows (doc_id, text) whose ids may repeat or be missing.

    Where they do, every distinct row gets a number in the order of ids (missing ones last), ``work`` sees
    numbers for ids, and ``id_cols`` of its result, doc_id first, are turned back.  Repeated rows count
    once and each get the same result; different texts of one id are documents of their own.
    """
    odd = texts.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL")
    if odd.isEmpty():
        return work(texts)
    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    numbered = stored(texts.groupBy("doc_id", "text").agg(F.count("*").alias("n")).repartitionByRange(*order)
                      .sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()), "numbered-texts")
    result = work(numbered.select(F.col("number").alias("doc_id"), "text"))
    columns = result.columns
    copies = numbered.select(F.col("number").alias("doc_id"), F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))))
    result = result.join(copies.select("doc_id"), "doc_id")
    for column in reversed(id_cols):
        names = numbered.select(F.col("number").alias(column), F.col("doc_id").alias("_name"))
        result = result.join(names, column).drop(column).withColumnRenamed("_name", column)
    return result.select(*columns)


def components(links: DataFrame) -> DataFrame:
    """Map every id of ``links`` (columns a, b) that is not the smallest of its component to it.

    Returns (id, component_id).  Alternates between hanging larger neighbours and smaller neighbours
    on the smallest id in sight until only stars are left, which takes few rounds even for long
    chains.  A hub with very many links is reduced by partial aggregation, never gathered.
    """
    edges = _oriented(links.select("a", "b"))
    edges, before = _written(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = _oriented(larger)
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(lowest, "a")
        edges = _oriented(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                          .union(lowest.select("a", F.col("low").alias("b"))))
        edges, now = _written(edges)
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = now


def _oriented(edges: DataFrame) -> DataFrame:
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a written table, with a fingerprint that changes whenever an edge does."""
    edges = stored(edges, "links")
    mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return edges, tuple(mark)


def split_hot_groups(rows: DataFrame, key: str, id_col: str, chunk: int) -> DataFrame:
    """Add ``slot``, ``part_a`` and ``part_b`` so that groups of one ``key`` fit a task.

    Groups of up to ``chunk`` rows keep one part.  Larger ones are dealt into slots of about that
    size, and a row is repeated for every pair of slots it belongs to: any two rows of a group meet
    in exactly one (key, part_a, part_b) when pairs of one slot are compared only where
    part_a = part_b.
    """
    hot = (rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > chunk)
           .select(key, F.ceil(F.col("_n") / chunk).cast("int").alias("_parts")))
    slots = F.coalesce("_parts", F.lit(1))
    return (rows.join(hot, key, "left")
            .withColumn("slot", F.pmod(F.xxhash64(id_col), slots).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), slots - 1)))
            .withColumn("part_a", F.least("slot", "_other"))
            .withColumn("part_b", F.greatest("slot", "_other"))
            .drop("_parts", "_other"))
