"""A stored type-2 history whose daily fold costs the number of keys, not the history size.

Closed versions never change again, so they are kept apart from the open
ones:

- ``<path>/open``: one open version per key, rewritten by every fold;
- ``<path>/closed``: closed versions partitioned by ``closed_on`` (the date
  of their ``valid_to``), each fold merging its newly closed versions into
  the partitions of that date only.

A fold first merges the versions it closes into their ``closed_on``
partitions (existing rows kept, repeats collapsed on key and
``updated_at``), then rewrites the open part.  If a fold stops between the
two writes, running it again computes the same closes from the unchanged
open part and the merge absorbs them, so nothing is doubled or lost.

A version's ``scd_id`` is a digest of its key and time.  It is derived when
the history is read rather than stored, since it would be most of the bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from rivulet.operators.history import HISTORY_COLUMNS, history_step, scd_id
from rivulet.sinks.tables import path_exists, replace_table, write_table


class HistoryStore:
    """Type-2 history of ``keys`` with ``attrs`` (and ``carry`` columns) stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], attrs: Sequence[str],
                 carry: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys, self.attrs, self.carry = list(keys), list(attrs), list(carry)
        self.columns = [*self.keys, *self.attrs, *self.carry, *HISTORY_COLUMNS]
        self.stored = [c for c in self.columns if c != "scd_id"]

    @property
    def open_path(self) -> str:
        return f"{self.path}/open"

    @property
    def closed_path(self) -> str:
        return f"{self.path}/closed"

    def _with_ids(self, versions: DataFrame) -> DataFrame:
        return versions.withColumn("scd_id", scd_id(self.keys)).select(*self.columns)

    def open_versions(self) -> DataFrame | None:
        if not path_exists(self.spark, self.open_path):
            return None
        return self._with_ids(self.spark.read.parquet(self.open_path).select(*self.stored))

    def read(self) -> DataFrame:
        """The whole history: open and closed versions."""
        opened = self.open_versions()
        if opened is None:
            raise FileNotFoundError(self.path)
        closed = self._closed_versions(opened)
        return opened if closed is None else opened.unionByName(self._with_ids(closed))

    def _closed_versions(self, opened: DataFrame) -> DataFrame | None:
        if not path_exists(self.spark, self.closed_path):
            return None
        schema = StructType([*opened.select(*self.stored).schema.fields, StructField("closed_on", DateType())])
        return self.spark.read.schema(schema).parquet(self.closed_path)

    def replace(self, history: DataFrame) -> None:
        """Store a whole history in place of the present one; a stopped replacement is repaired by a rerun."""
        rows = history.select(*self.stored).persist(StorageLevel.DISK_ONLY)
        closed = rows.where(F.col("valid_to").isNotNull()).withColumn("closed_on", F.to_date("valid_to"))
        write_table(closed.hint("rebalance", F.col("closed_on")), self.closed_path, ["closed_on"])
        write_table(rows.where(F.col("valid_to").isNull()), self.open_path)
        rows.unpersist()

    def fold(self, batch: DataFrame, updated_at: Column | str) -> None:
        """Fold one batch (see :func:`rivulet.operators.history.history_step`)."""
        current = self.open_versions()
        stepped = history_step(current, batch, self.keys, updated_at, self.attrs, self.carry).select(*self.stored)
        if current is None:
            replace_table(self.spark, stepped, self.open_path)
            return
        stepped = stepped.checkpoint(eager=True)
        newly_closed = stepped.where(F.col("valid_to").isNotNull())
        days = [r[0] for r in newly_closed.select(F.to_date("valid_to").alias("d")).distinct().collect()]
        if days:
            self._merge_closed(newly_closed, days)
        # ``stepped`` no longer reads the open part (checkpointed above), so it can be overwritten.
        write_table(stepped.where(F.col("valid_to").isNull()), self.open_path)

    def _merge_closed(self, newly_closed: DataFrame, days: list) -> None:
        rows = newly_closed.select(*self.stored)
        stored = self._closed_versions(self.open_versions())
        reads_target = stored is not None
        if reads_target:
            rows = stored.where(F.col("closed_on").isin(days)).select(*self.stored).unionByName(rows)
        payload = F.struct(*[F.col(c) for c in self.stored if c not in (*self.keys, "updated_at")])
        merged = (rows.groupBy(*self.keys, "updated_at").agg(F.max(payload).alias("_p"))
                  .select(*self.keys, "updated_at", "_p.*").select(*self.stored)
                  .withColumn("closed_on", F.to_date("valid_to")))
        if reads_target:
            merged = merged.checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("closed_on").parquet(self.closed_path))
