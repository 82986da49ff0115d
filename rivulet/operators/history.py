"""Type-2 history (slowly changing dimension) on DataFrames.

The rules are those of a timestamp-strategy snapshot:

1. a new key opens a version with ``valid_from = updated_at`` and an open end;
2. a strictly later ``updated_at`` closes the open version at that time and
   opens a new one, even when no attribute changed;
3. an equal or earlier ``updated_at`` changes nothing (reruns and
   out-of-order batches are no-ops);
4. keys missing from a batch stay open.

Replaying batches in ascending order is the same as one pass that keeps one
row per ``(key, updated_at)`` and sets ``valid_to`` to the key's next
``updated_at``; :func:`history_backfill` is that pass and :func:`history_step`
folds one batch into a stored history.

Choosing the row per ``(key, updated_at)`` is a ``min`` over a struct, which
is an aggregate with map-side partial aggregation, so a key holding a
large share of the rows (a management company owning thousands of
listings) collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import ts_far_past

HISTORY_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def _nulls_last_key(cols: Sequence[str]) -> Column:
    """Struct whose natural order is the columns ascending with NULLs last.

    Spark orders NULL before values inside a struct, so each column is
    preceded by its NULL flag (false sorts first).  Strings compare by UTF-8
    bytes, which is code-point order.
    """
    parts = []
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"_n{i}"))
        parts.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*parts)


def scd_id(keys: Sequence[str], updated_at: str = "updated_at") -> Column:
    """Stable text id of a version: MD5 of the key values and the update time."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]
    parts.append(F.date_format(F.col(updated_at), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return F.md5(F.concat_ws("|", *parts))


def pick_version_rows(df: DataFrame, keys: Sequence[str], updated_at: str,
                      attrs: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``(keys, updated_at)``: the smallest ``attrs`` (ascending, NULLs last).

    Identical rows collapse.  ``carry`` columns ride along with the chosen row.
    """
    # The values are read back from the ordering struct, so that the shuffle carries each of them once.
    smallest = F.min(F.struct(_nulls_last_key(attrs).alias("_k"), *carry)).alias("_m")
    return df.groupBy(*keys, updated_at).agg(smallest).select(
        *keys, *[F.col(f"_m._k._v{i}").alias(c) for i, c in enumerate(attrs)], *[F.col(f"_m.{c}").alias(c) for c in carry],
        updated_at)


def history_backfill(df: DataFrame, keys: Sequence[str], updated_at: Column | str,
                     attrs: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Full history in one pass: one version per key and distinct ``updated_at``.

    ``updated_at`` may be an expression (for instance the scrape date at
    midnight).  Output columns: keys, attrs, carry, scd_id, updated_at,
    valid_from, valid_to.
    """
    src = df.withColumn("updated_at", F.col(updated_at) if isinstance(updated_at, str) else updated_at)
    versions = pick_version_rows(src, keys, "updated_at", attrs, carry)
    w = Window.partitionBy(*keys).orderBy("updated_at")
    # The ids come after the window: a digest can't be compressed and would double what is shuffled.
    return versions.withColumn("valid_to", F.lead("updated_at").over(w)).select(
        *keys, *attrs, *carry, scd_id(keys).alias("scd_id"), "updated_at", F.col("updated_at").alias("valid_from"), "valid_to")


def history_step(history: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 updated_at: Column | str, attrs: Sequence[str],
                 carry: Sequence[str] = ()) -> DataFrame:
    """Fold one batch into a stored history and return the new history.

    The batch may hold several rows per key; one is picked per
    ``(key, updated_at)`` as in :func:`pick_version_rows`.  When the batch
    spans several update times, only the latest per key is folded, as a
    snapshot run does.
    """
    src = batch.withColumn("updated_at", F.col(updated_at) if isinstance(updated_at, str) else updated_at)
    picked = pick_version_rows(src, keys, "updated_at", attrs, carry)
    latest = Window.partitionBy(*keys).orderBy(F.col("updated_at").desc())
    incoming = (picked.withColumn("_r", F.row_number().over(latest))
                .filter("_r = 1").drop("_r"))
    out_cols = [*keys, *attrs, *carry, *HISTORY_COLUMNS]
    if history is None:
        return incoming.select(*keys, *attrs, *carry, scd_id(keys).alias("scd_id"), "updated_at",
                               F.col("updated_at").alias("valid_from"),
                               F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    # One sort-merge join meets every open version with its key's incoming row.  Both sides have a row per
    # key, so neither is broadcast: run day by day, that would pass the whole table through the driver.
    # The ids are derived again afterwards rather than shuffled.
    fields = [c for c in out_cols if c != "scd_id"]
    stored = history.select(F.struct(*fields).alias("_old"))
    arriving = incoming.select(F.struct(*incoming.columns).alias("_new"))
    same = F.col("_old.valid_to").isNull()
    for k in keys:
        same = same & (F.col(f"_old.{k}") == F.col(f"_new.{k}"))
    met = stored.join(arriving.hint("merge"), same, "full")
    later = F.col("_new.updated_at") > F.col("_old.updated_at")
    kept = F.when(F.col("_old").isNotNull(), F.struct(
        *[F.when(later, F.col("_new.updated_at")).otherwise(F.col("_old.valid_to")).alias(c) if c == "valid_to"
          else F.col(f"_old.{c}").alias(c) for c in fields]))
    opened = F.when(F.col("_new").isNotNull() & (F.col("_old.updated_at").isNull() | later), F.struct(
        *[F.col(f"_new.{c}").alias(c) for c in (*keys, *attrs, *carry, "updated_at")],
        F.col("_new.updated_at").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    stepped = met.select(F.inline(F.array_compact(F.array(kept, opened))))
    return stepped.withColumn("scd_id", scd_id(keys)).select(*out_cols)


def backdate_first_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Let the first versions reach back in time so that older facts find one.

    Take the earliest calendar date of ``valid_from`` over the whole table;
    each key's earliest version starting on that date gets
    ``valid_from = 1111-01-01``.  Other versions keep ``valid_from =
    updated_at`` and ``valid_to`` is untouched, so versions never overlap.
    The table minimum is a one-row aggregate attached by broadcast.  No key
    has a version before that date, so only the versions of that one day are
    gathered by key; all others stay where they are.
    """
    first_day = history.agg(F.min(F.to_date("valid_from")).alias("_first_day"))
    on_first = F.coalesce(F.to_date("valid_from") == F.col("_first_day"), F.lit(False))
    marked = history.crossJoin(F.broadcast(first_day)).withColumn("_on_first", on_first).drop("_first_day")
    earliest = F.min("valid_from").over(Window.partitionBy(*keys))
    first = marked.where("_on_first").withColumn("_key_first", earliest).withColumn(
        "valid_from", F.when(F.col("valid_from") == F.col("_key_first"), ts_far_past()).otherwise(F.col("updated_at")))
    later = marked.where("NOT _on_first").withColumn("valid_from", F.col("updated_at"))
    return later.drop("_on_first").unionByName(first.drop("_on_first", "_key_first"))


def merge_equal_versions(history: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Merge each key's consecutive versions with equal ``attrs`` (NULL equals NULL) into one.

    A merged version runs from its first member's start to its last one's
    end; ``version_count`` is the number of members.  A value that returns
    after a change starts a version of its own.
    """
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    values = F.struct(*attrs)
    changed = F.row_number().over(in_order).eqNullSafe(1) | ~values.eqNullSafe(F.lag(values).over(in_order))
    marked = history.withColumn("_changed", changed.cast("int"))
    numbered = marked.withColumn("_stretch", F.sum("_changed").over(in_order))
    return (numbered.groupBy(*keys, *attrs, "_stretch")
            .agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"),
                 F.count(F.lit(1)).alias("version_count"))
            .drop("_stretch"))
