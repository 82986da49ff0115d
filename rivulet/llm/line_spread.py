"""Remove lines that many sites share, such as licence notes, menus and copied paragraphs.

How many distinct sites carry a line is estimated with HyperLogLog sketches, one per line hash, that
merge in map-side aggregation.  Where the estimate lies near the limit the sites are counted exactly.
A line hash of 64 bits suffices: a line is removed wrongly only if it collides with one of the few
widely spread ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import stored

MIN_SITES = 10
SKETCH_BITS = 9
#: Four standard errors of a sketch of that size.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def spread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that occur in documents of at least ``min_sites`` distinct sources.

    Returns (line, first_doc): the smallest doc_id that has the line.  Blank lines never count; all
    documents without a source count as one site.
    """
    lines = _lines(docs).select("line", "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("site"))
    sketched = (lines.groupBy("line").agg(F.min("doc_id").alias("first_doc"), F.hll_sketch_agg("site", SKETCH_BITS)
                                          .alias("sketch"))
                .select("line", "first_doc", F.hll_sketch_estimate("sketch").alias("sites"))
                .where(F.col("sites") >= min_sites * (1 - MARGIN)))
    sketched = stored(sketched, "line-spread")
    near = sketched.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = (lines.join(near, "line").select("line", "site").distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites).select("line"))
    sure = sketched.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line")
    return stored(sketched.select("line", "first_doc").join(sure.union(exact), "line"), "shared-lines")


def remove_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Take widely shared lines out of every document but the first that has them.

    ``docs`` needs doc_id, text and source; all columns are kept, ``text`` is what is left, and
    ``n_lines`` and ``n_removed`` count the document's lines and those removed.  Of a line that repeats
    within its first document one copy stays.  NULL and empty texts stay as they are, with 0 lines, and
    so do the lines of rows without a doc_id.  Repeated rows are treated alike, and different texts of one
    doc_id each on their own.
    """
    shared = spread_lines(docs, min_sites)
    hits = _lines(docs).join(shared, "line")
    owner = ["doc_id", "_text"]
    later = (hits.where("doc_id > first_doc").select(*owner, "position")
             .union(hits.where("doc_id = first_doc").groupBy("line", *owner)
                    .agg(F.array_sort(F.collect_set("position")).alias("all"))
                    .select(*owner, F.explode(F.slice("all", F.lit(2), F.size("all"))))))
    removed = later.groupBy(*owner).agg(F.collect_set("position").alias("_removed"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = (docs.select(*columns, F.xxhash64("text").alias("_text")).join(removed, owner, "left")
              .select(*columns, "_removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, drop in zip(batch["text"].to_pylist(), batch["_removed"].to_pylist()):
                lines = text.split("\n") if text else []
                if drop:
                    drop = set(drop)
                    text = "\n".join(line for i, line in enumerate(lines) if i not in drop)
                texts.append(text)
                counts.append(len(lines))
                gone.append(len(drop or ()))
            kept = [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in columns]
            yield pa.record_batch([*kept, pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                                  [*columns, "n_lines", "n_removed"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in columns]
    return joined.mapInArrow(cut, ", ".join([*fields, "n_lines long", "n_removed long"]))


def _lines(docs: DataFrame) -> DataFrame:
    """The hashes of all lines that aren't blank, with document, hash of its text, position and source."""
    return (docs.select("doc_id", "source", F.xxhash64("text").alias("_text"),
                        F.posexplode(F.split("text", "\n")).alias("position", "content"))
            .where(F.col("content").rlike(r"\S"))
            .select("doc_id", "source", "_text", "position", F.xxhash64("content").alias("line")))
