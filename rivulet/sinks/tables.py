"""Parquet tables addressed by path: replace, refresh partitions, delete+insert.

Parquet has no ``MERGE`` or ``DELETE``.  Whole tables are replaced by a
finished new folder.  A job that rewrites partitions of a table it also
reads first cuts the lineage with a reliable ``checkpoint()`` (files in the
cluster's checkpoint folder, which survive the loss of any executor).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column present as folders (metadata only, no data read)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def partition_files(spark: SparkSession, path: str, column: str) -> dict[str, list[str]]:
    """Names of the data files per value of a partition column (metadata only, no data read)."""
    out = {}
    for value in partition_values(spark, path, column):
        fs, folder = _fs(spark, f"{path.rstrip('/')}/{column}={value}")
        names = [st.getPath().getName() for st in fs.listStatus(folder)]
        out[value] = sorted(n for n in names if not n.startswith(("_", ".")))
    return out


def empty_partitions(rows: DataFrame, path: str, column: str, values: Iterable[str]) -> None:
    """Overwrite the listed partitions of a table with no rows; ``rows`` gives the table's columns."""
    nothing = rows.sparkSession.createDataFrame([], rows.drop(column).schema)
    for v in values:
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={v}")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write a Parquet table; an overwrite replaces the whole table, or leaves it as it was.

    New contents go to a folder beside the table and take its place only once they are complete, so a
    write that fails partway leaves the old table readable, and ``df`` may read the table it replaces.
    The replaced folder is removed if this process wrote it; otherwise it stays beside the table under
    a name that Spark's readers skip.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    exists = path_exists(spark, path)
    replaces = mode == "overwrite" and exists
    target = _beside(path, "new") if replaces else path
    w = df.write.mode("errorifexists" if replaces else mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    if replaces:
        _take_place(spark, target, path)
    if replaces or not exists:
        _written_here.add(path)


_written_here: set[str] = set()


def _beside(path: str, label: str) -> str:
    parent, _, name = path.rpartition("/")
    return f"{parent}/_{label}-{name}-{uuid.uuid4().hex[:12]}"


def _take_place(spark: SparkSession, new: str, path: str) -> None:
    """Rename ``new`` to ``path``, with the old folder put back if that fails."""
    fs, current = _fs(spark, path)
    old, fresh = _fs(spark, _beside(path, "replaced"))[1], _fs(spark, new)[1]
    if not fs.rename(current, old):
        raise OSError(f"{path} can't be replaced; the new contents are in {new}")
    if not fs.rename(fresh, current):
        fs.rename(old, current)
        raise OSError(f"{path} was not replaced; the new contents are in {new}")
    if path in _written_here:
        fs.delete(old, True)


def replace_table(spark: SparkSession, df: DataFrame, path: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` even when ``df`` reads ``path`` itself.

    See :func:`write_table` for what happens when the write fails.
    """
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def insert_overwrite_partitions(spark: SparkSession, batch: DataFrame, path: str, column: str,
                                listed: Iterable[str], isolate: bool = True) -> None:
    """Replace the listed partitions with the batch rows of those values.

    Dynamic partition overwrite replaces exactly the partitions the batch
    writes; listed partitions without batch rows are then overwritten with
    none, so they end empty.  Other partitions are never touched.  With ``isolate`` the batch
    is checkpointed first, so it may read the table it replaces.
    """
    listed = sorted({str(v) for v in listed})
    rows = batch.filter(F.col(column).cast("string").isin(listed))
    if isolate and path_exists(spark, path):
        rows = rows.checkpoint(eager=True)
    present = {r[0] for r in rows.select(F.col(column).cast("string")).distinct().collect()}
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    stored = set(partition_values(spark, path, column))
    empty_partitions(rows, path, column, [v for v in listed if v in stored and v not in present])


def delete_insert_partitions(spark: SparkSession, batch: DataFrame, path: str, column: str) -> None:
    """Delete target rows whose ``column`` value occurs in the batch, then insert the batch.

    With ``column`` as the partition column this is a dynamic partition
    overwrite: values absent from the batch keep their rows.
    """
    rows = batch.checkpoint(eager=True) if path_exists(spark, path) else batch
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
