"""Partitions of stored tables: which have changed, which hold a key, and replacing them safely."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sinks import tables
from rivulet.sinks.tables import empty_partitions, insert_overwrite_partitions, partition_files, partition_values, path_exists


class PartitionLog:
    """Remembers under ``log`` the files that the partitions of a table had when they were last dealt with."""

    def __init__(self, spark: SparkSession, table: str, column: str, log: str):
        self.spark, self.table, self.column, self.log = spark, table, column, log

    def files(self) -> dict[str, str]:
        """A digest of the file names of every partition.  Spark never gives two files one name."""
        return {value: hashlib.sha256("\n".join(names).encode()).hexdigest()
                for value, names in partition_files(self.spark, self.table, self.column).items()}

    def changed(self, files: dict[str, str]) -> list[str]:
        """Values whose partitions were written, replaced or removed since; reads no rows of the table."""
        noted = {}
        if path_exists(self.spark, self.log):
            noted = {r.value: r.files for r in self.spark.read.parquet(self.log).collect()}
        return sorted(v for v in files.keys() | noted.keys() if files.get(v) != noted.get(v))

    def note(self, files: dict[str, str]) -> None:
        rows = self.spark.createDataFrame(sorted(files.items()), "value string, files string")
        tables.write_table(rows.coalesce(1), self.log)


class KeyPartitions:
    """The partitions in which each key of a table occurs, kept under ``path`` beside the table.

    Finding the rows of some keys then takes a look at this narrow table instead of a scan of the whole one.
    """

    def __init__(self, spark: SparkSession, table: str, key: str, column: str, path: str):
        self.spark, self.table, self.key, self.column, self.path = spark, table, key, column, path.rstrip("/")
        self.log = PartitionLog(spark, table, column, f"{self.path}/seen")

    def refresh(self) -> list[str]:
        """Take in the partitions that have changed since the last refresh; returns their values."""
        files = self.log.files()
        changed = self.log.changed(files)
        if changed:
            rows = self.spark.read.parquet(self.table).where(F.col(self.column).cast("string").isin(changed))
            keys = rows.select(self.key, self.column).distinct().sortWithinPartitions(self.column, self.key)
            insert_overwrite_partitions(self.spark, keys.checkpoint(), f"{self.path}/keys", self.column, changed, isolate=False)
            self.log.note(files)
        return changed

    def holding(self, keys: DataFrame) -> list:
        """Partition values that hold a key of ``keys``, a table with the one column ``_key``.  NULL counts as a key."""
        self.refresh()
        known = self.spark.read.parquet(f"{self.path}/keys")
        found = known.join(keys, F.col(self.key).eqNullSafe(F.col("_key")), "left_semi")
        return [r[0] for r in found.select(self.column).distinct().collect()]


def delete_insert_keys(spark: SparkSession, batch: DataFrame, path: str, key: str, partition: str,
                       keys: DataFrame | None = None, index: KeyPartitions | None = None) -> None:
    """Delete target rows whose ``key`` occurs in ``keys`` (default: in the batch), then insert the batch.

    ``key`` need not be the partition column.  Only partitions that hold such rows, or get new ones, are
    read and replaced; ``index`` finds them without a scan of the whole target.  NULL counts as a key, so
    running the same batch again changes nothing.  See :func:`replace_partitions` for runs that stop.
    """
    finish_replacement(spark, path)
    batch = batch.checkpoint(eager=True)
    target = spark.read.parquet(path).select(*batch.columns)
    gone = (batch if keys is None else keys).select(F.col(key).alias("_key")).distinct()
    same = F.col(key).eqNullSafe(F.col("_key"))
    held = index.holding(gone) if index else [r[0] for r in target.join(gone, same, "left_semi").select(partition).distinct().collect()]
    touched = {*held, *(r[0] for r in batch.select(partition).distinct().collect())}
    if touched:
        kept = target.where(F.col(partition).isin(list(touched))).join(gone, same, "left_anti")
        replace_partitions(spark, kept.unionByName(batch).hint("rebalance", F.col(partition)), path, partition, touched)


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Replace the given partitions of a table by ``rows``, which may read the table itself.

    The new partitions are written beside the table and moved into place only when all are complete.  A
    replacement that stops before that changes nothing; one that stops while moving has lost no row, and
    :func:`finish_replacement` completes it.  Replaced partitions are removed if this process wrote the
    table; otherwise they stay beside it under a name that Spark's readers skip.
    """
    finish_replacement(spark, path)
    values, path = [str(v) for v in values], path.rstrip("/")
    parent, _, name = path.rpartition("/")
    staged = f"{parent}/_replacing-{name}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(column).parquet(staged)
    filled = set(partition_values(spark, staged, column))
    empty_partitions(rows, staged, column, [v for v in values if v not in filled])
    fs, ready = tables._fs(spark, f"{staged}/_ready")
    fs.mkdirs(ready)
    _move_into_place(spark, staged, path, column)
    if path in tables._written_here:
        fs.delete(ready.getParent(), True)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete replacements of partitions that stopped while the new ones were moved into place."""
    parent, _, name = path.rstrip("/").rpartition("/")
    fs, folder = tables._fs(spark, parent)
    if not fs.exists(folder):
        return
    for status in fs.listStatus(folder):
        staged = status.getPath()
        if staged.getName().startswith(f"_replacing-{name}-") and path_exists(spark, f"{staged}/_ready"):
            # None is left if the replacement stopped after its last move.
            left = [st.getPath().getName() for st in fs.listStatus(staged) if "=" in st.getPath().getName()]
            _move_into_place(spark, str(staged), path.rstrip("/"), left[0].partition("=")[0] if left else "")


def _move_into_place(spark: SparkSession, staged: str, path: str, column: str) -> None:
    """Swap every staged partition with that of the table; a partition already moved is no longer staged."""
    for value in partition_values(spark, staged, column):
        fs, new = tables._fs(spark, f"{staged}/{column}={value}")
        current, old = (tables._fs(spark, f"{p}/{column}={value}")[1] for p in (path, f"{staged}/_replaced"))
        fs.mkdirs(old.getParent())
        if fs.exists(current) and not fs.rename(current, old) or not fs.rename(new, current):
            raise OSError(f"{current} can't be replaced; the new partitions are in {staged}")
    fs, ready = tables._fs(spark, f"{staged}/_ready")
    fs.rename(ready, tables._fs(spark, f"{staged}/_done")[1])
