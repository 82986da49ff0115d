"""Mix sources to target weights, in DataFrame operations only.

Targets are shared out by weight, no source giving more than a few passes over its documents.  Each
target is cut into equal blocks of words, and Sainte-Lague apportionment (the highest quotients of
target / 1, 3, 5, ...) turns them into whole blocks per source and then per shard, a random part of a
source that fits one task.  Within its shard a seeded order decides which documents give an extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.components import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
BLOCK_WORDS = 16
SHARD_DOCS = 2_000


def _size(text_col: str) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to one row per source (source_size, weight): all sizes together, shared by weight.

    A source's target stops at ``max_passes`` times its size and the others share the excess by
    weight.  Raising a common level until it is used up does this in one pass over the sources in the
    order in which they reach their limit.
    """
    limit = F.col("source_size") * max_passes
    order = Window.orderBy(limit / F.col("weight"), "source_key")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    leveled = sources.withColumn("_level", level).withColumn("_full", limit <= F.col("weight") * F.col("_level"))
    # The first source below its limit saw exactly the full ones before it: its level is everyone's.
    shared = F.min(F.when(~F.col("_full"), F.struct(limit / F.col("weight"), "source_key", "_level"))).over(everything)
    return (leveled.withColumn("target", F.when(F.col("_full"), limit).otherwise(F.col("weight") * shared["_level"])
                               .cast("double")).drop("_level", "_full"))


def apportion(rows: DataFrame, group: list[str], key: str, votes: str, seats: str, name: str) -> DataFrame:
    """Add ``name``: how many of the group's ``seats`` each row gets by the Sainte-Lague method.

    Rounding votes / divisor with a divisor slightly above the fair one hands out all but a few seats
    per row; only the next few quotients of each row then compete for what is left.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count("*").over(whole), F.sum(votes).over(whole)
    base = F.greatest(F.lit(0), F.floor(F.col(votes) * (F.col(seats) - n / 2) / total + 0.5))
    based = (rows.withColumn("_base", F.when(F.col(votes) > 0, base).otherwise(0).cast("long"))
             .withColumn("_next", F.when(F.col(votes) > 0, F.ceil(n * F.col(votes) / total) + 2).otherwise(0).cast("int"))
             .withColumn("_left", F.col(seats) - F.sum("_base").over(whole)))
    tries = (based.where("_left > 0 AND _next > 0").withColumn("_try", F.explode(F.sequence(F.lit(1), "_next")))
             .withColumn("_quotient", F.col(votes) / (2 * (F.col("_base") + F.col("_try")) - 1)))
    best = Window.partitionBy(*group).orderBy(F.desc("_quotient"), key)
    won = (tries.withColumn("_rank", F.row_number().over(best)).where("_rank <= _left")
           .groupBy(*group, key).agg(F.count("*").alias("_won")))
    return (based.join(won, [*group, key], "left").withColumn(name, F.col("_base") + F.coalesce("_won", F.lit(0)))
            .drop("_base", "_next", "_left", "_won"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7, weight: Column | None = None) -> DataFrame:
    """How many words a mix of all sources takes from each document.

    ``weight`` is an expression over ``source_rank``, the source's place in code point order (NULL
    last, from 1); by default weights run 1, 2, 3 and repeat.  The mix is as large as the input.
    Returns id, size (words of the text, NULL has none), source_size, target and taken: words taken,
    repeats counted, at most three times the size.  The same rows and seed give the same result.
    An empty table, or one without words, gives zeros.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.concat(F.lit("="), source_col), F.lit("")).alias("source_key"),
        _size(text_col).alias("size")), "sizes")
    weight = (F.col("source_rank") - 1) % 3 + 1 if weight is None else weight
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    sources = (sized.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
               .withColumn("source_rank", F.row_number().over(by_name)).withColumn("weight", weight))
    sources = (source_targets(sources).withColumn("_all", F.lit(0))
               .withColumn("_seats", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")))
    sources = stored(apportion(sources, ["_all"], "source_key", "target", "_seats", "blocks").select(
        "source_key", "source_size", "target", "blocks", F.ceil(F.col("n_docs") / SHARD_DOCS).alias("n_shards")),
        "source-quotas")

    placed = (sized.join(sources, "source_key")
              .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("n_shards"))))
    shards = placed.groupBy("source_key", "blocks", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = (apportion(shards, ["source_key"], "shard", "shard_size", "blocks", "shard_blocks")
              .select("source_key", "shard", "shard_size",
                      F.least(F.col("shard_blocks") * BLOCK_WORDS, F.col("shard_size") * MAX_PASSES).alias("quota")))

    order = (Window.partitionBy("source_key", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, -1))
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    extra = F.col("quota") - F.col("passes") * F.col("shard_size") - F.coalesce("before", F.lit(0))
    return (placed.join(quotas, ["source_key", "shard"]).withColumn("passes", passes.cast("long"))
            .withColumn("before", F.sum("size").over(order))
            .select(F.col("doc_id").alias(id_col), "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least("size", extra)))
                    .cast("long").alias("taken")))


def apply_mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: documents repeated, cut after a word or left out as the mix takes them.

    Keeps the columns of ``docs``; a document without words appears once.  Rows with the same doc_id
    and number of words share equally, rounded down, what the mix takes from them.
    """
    taken = (mix_sources(docs, seed=seed).groupBy(F.col("doc_id").alias("_id"), "size")
             .agg(F.floor(F.avg("taken")).alias("_taken")).withColumnRenamed("size", "_words"))
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    part = F.when(F.col("_taken") % F.col("_size") > 0,
                  F.array(F.array_join(F.slice(pieces, F.lit(1), (F.col("_taken") % F.col("_size")).cast("int")), "")))
    copies = F.when(F.col("_size") == 0, F.array("text")).otherwise(
        F.concat(F.array_repeat("text", (F.col("_taken") / F.col("_size")).cast("int")),
                 F.coalesce(part, F.array().cast("array<string>"))))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_size") == F.col("_words"))
    mixed = docs.withColumn("_size", _size("text")).join(taken, same).withColumn("text", F.explode(copies))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
