"""Remove text passages that occur earlier in the corpus, exact to the byte.

A byte goes when some 100-byte string that covers it also starts earlier: in a document with a smaller
id, or earlier in the same one.  Equal strings are found by prefix doubling, the way suffix arrays are
built: positions are sorted by the name of a short prefix, positions whose name is unique drop out, and
the others are named again over a longer stretch, as the pair of two shorter names, until they are
unique or 100 bytes long.

Not every position takes part from the start.  Each 100-byte string is represented by its *anchor*, the
25-byte string in it with the lowest hash, which equal strings share; neighbouring strings mostly have
the same anchor, so about one position in 38 enters the first sort.  Strings around one anchor are
first compared as a whole, and singly only at the ends of repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrays import as_bytes, mix, prefix_sums, signed, span_names
from rivulet.llm.components import stored, with_unique_ids

LENGTH = 100
ANCHOR = LENGTH // 4
SIDE = (LENGTH - ANCHOR) // 2
PIECE = 1 << 19


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every document without the passages of 100 bytes and more that came before.

    Returns id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining
    bytes, which may begin or end inside a character.  Matches never cross documents and are judged on
    the input.  NULL and empty texts have no bytes; other columns are ignored.  Repeated rows count as one
    document and get the same result, different texts of one id count as documents of their own, and
    those without an id come last.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return with_unique_ids(texts, _without_repeats).withColumnRenamed("doc_id", id_col)


def _without_repeats(texts: DataFrame) -> DataFrame:
    named = texts.mapInArrow(_anchored, "anchor long, stretch long, doc_id long, start int, n int, sides int")
    known = F.col("sides").isNull()
    # Most anchors occur once and drop out.  Stretches depend on their document alone, so making them twice,
    # to count and to filter, gives the same ones and takes less disk than keeping them.
    shared = stored(_with_shared(named, ["anchor"], "shared").where(known | F.col("shared")).drop("shared"), "shared-stretches")
    ranked = (_with_copies(shared, ["anchor", "stretch"]).withColumn("copy", known | F.col("copy"))
              .withColumn("lead", F.shiftright("n", 8)).withColumn("n", F.when(known, F.col("n")).otherwise(F.col("n") % 256))
              .withColumn("right_side", F.col("sides") % 65536).withColumn("left_side", F.shiftright("sides", 16)))
    ranked = stored(ranked.select("anchor", "doc_id", "start", "n", "lead", "copy", "right_side", "left_side"),
                    "ranked-stretches", last_use_of=[shared])
    # First of their kind: strings that reach right (or left) of the anchor matter only where another
    # stretch agrees with this one for 50 bytes on that side.
    firsts = ranked.where("NOT copy")
    for name in ("right", "left"):
        firsts = _with_shared(firsts, ["anchor", f"{name}_side"], name)
    firsts = firsts.where("right OR left")

    # Strings that start more than SIDE bytes before the anchor reach left, the others right.
    middle = F.greatest(F.lit(0), F.least("n", F.col("lead") - SIDE))
    begin, end = F.when(F.col("left"), 0).otherwise(middle), F.when(F.col("right"), F.col("n")).otherwise(middle)
    open_ends = (firsts.select("doc_id", (F.col("start") + begin).alias("start"), (end - begin).alias("n"))
                 .where("n > 0").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("stretches")))
    single = stored(texts.join(open_ends, "doc_id", "left").select("doc_id", "text", "stretches")
                    .mapInArrow(_positions, "name long, doc_id long, start int"), "single-strings")
    later = _with_copies(single, ["name"]).where("copy").select("doc_id", "start", F.lit(1).alias("n"))
    # Written before the texts are shuffled once more, so that the tables above are gone by then.
    repeated = stored(ranked.where("copy").select("doc_id", "start", "n").union(later)
                      .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("stretches")),
                      "repeated-stretches", last_use_of=[ranked, single])
    return (texts.join(repeated, "doc_id", "left").select("doc_id", "text", "stretches")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def _with_shared(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    """Add the column ``name``: whether another row has the same key.

    Rows are counted before the shuffle.  The counts are written before they meet the rows again, so that
    the join can be split where a passage occurs in many documents.
    """
    often = stored(rows.groupBy(*key).agg(F.count("*").alias("_rows")).where("_rows > 1")
                   .select(*key, F.lit(True).alias("_shared")), "shared-keys")
    return rows.join(often, key, "left").withColumn(name, F.coalesce("_shared", F.lit(False))).drop("_shared")


def _with_copies(rows: DataFrame, key: list[str]) -> DataFrame:
    """Add ``copy``: whether a row of the same key comes earlier, by document and start; joined as above."""
    places = stored(rows.groupBy(*key).agg(F.min(F.struct("doc_id", "start")).alias("_first"), F.count("*").alias("_rows"))
                    .where("_rows > 1").select(*key, F.col("_first.doc_id").alias("_doc"), F.col("_first.start").alias("_start")),
                    "first-places")
    later = (F.col("doc_id") != F.col("_doc")) | (F.col("start") != F.col("_start"))
    return rows.join(places, key, "left").withColumn("copy", F.coalesce(later, F.lit(False))).drop("_doc", "_start")


def _pieces(batch: pa.RecordBatch) -> Iterator[list[tuple[int, int, bytes]]]:
    """Documents in groups of about half a megabyte; longer ones are cut so that no string is lost."""
    group, size = [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"])):
        for offset in range(0, len(text or b"") - LENGTH + 1, PIECE):
            piece = text[offset:offset + PIECE + LENGTH - 1]
            group.append((doc_id, offset, piece))
            size += len(piece)
            if size >= PIECE:
                yield group
                group, size = [], 0
    if group:
        yield group


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first lowest value in each window of ``width`` values."""
    index, span = np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        right = values[step:] < values[:-step]
        index = np.where(right, index[step:], index[:-step])
        values = np.where(right, values[step:], values[:-step])
        span += step
    return index


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of neighbouring 100-byte strings with one anchor: its name and that of the stretch.

    ``sides`` holds 16 bits each of the names of the 50 bytes from the anchor's start and up to its end,
    and ``n`` the number of strings plus 256 times the anchor's distance.  A stretch that repeats an
    earlier one of its document is known to be a copy: it has no ``sides``, and a plain ``n``.
    """
    for batch in batches:
        for group in _pieces(batch):
            data = np.frombuffer(b"".join(piece for _, _, piece in group), np.uint8)
            sums = prefix_sums(data)
            grams = np.arange(len(data) - ANCHOR + 1)
            names = span_names(sums, grams, grams + ANCHOR)
            anchor = lowest((names >> np.uint64(32)).astype(np.uint32), LENGTH - ANCHOR + 1)
            ends = np.cumsum([len(piece) for _, _, piece in group])
            begins = ends - [len(piece) for _, _, piece in group]
            new = np.ones(len(anchor), bool)
            new[1:] = anchor[1:] != anchor[:-1]
            inside = np.ones(len(anchor), bool)
            for end in ends[:-1]:
                inside[end - LENGTH + 1:end] = False
            new[begins] = True
            new &= inside
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(anchor))
            piece = np.searchsorted(ends, first, "right")
            last = np.minimum(last, ends[piece] - LENGTH + 1)
            stretch = span_names(sums, first, last + LENGTH - 1)
            stretch = mix(stretch + (anchor[first] - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            ids = np.array([g[0] for g in group], np.int64)[piece]
            start = first - begins[piece] + np.array([g[1] for g in group])[piece]
            known = np.ones(len(first), bool)
            known[np.unique(stretch ^ mix(ids.astype(np.uint64)), return_index=True)[1]] = False
            # Known copies need no partner: runs of them are joined, under names of their own.
            run = known.copy()
            run[1:] &= ~(known[:-1] & (start[1:] == start[:-1] + (last - first)[:-1]) & (ids[1:] == ids[:-1]))
            rows = np.flatnonzero(~known | run)
            length = np.add.reduceat(last - first, rows) if len(rows) else rows
            name = names[anchor[first]]
            name[known] = mix(stretch[known] + start[known].astype(np.uint64) + ids[known].astype(np.uint64))
            at = anchor[first[rows]]
            right = span_names(sums, at, np.minimum(at + 2 * ANCHOR, ends[piece[rows]])) & np.uint64(0xFFFF)
            left = span_names(sums, np.maximum(at - ANCHOR, begins[piece[rows]]), at + ANCHOR) & np.uint64(0x7FFF)
            sides = (right + (left << np.uint64(16))).astype(np.int32)
            length += np.where(known[rows], 0, (at - first[rows]) * 256)
            yield pa.record_batch([signed(name[rows]), signed(stretch[rows]), ids[rows], start[rows].astype(np.int32),
                                   length.astype(np.int32), pa.array(sides, mask=known[rows])],
                                  ["anchor", "stretch", "doc_id", "start", "n", "sides"])


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The names of single 100-byte strings in the given stretches, each from the names of its halves."""
    for batch in batches:
        for doc_id, text, stretches in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"]),
                                           _stretches(batch["stretches"])):
            starts, counts = stretches
            for i in range(0, len(starts), 10_000):
                at = np.concatenate([np.arange(a, a + n) for a, n in zip(starts[i:i + 10_000], counts[i:i + 10_000])])
                low = int(at.min())
                sums = prefix_sums(np.frombuffer(text, np.uint8)[low:int(at.max()) + LENGTH])
                half = LENGTH // 2
                left = span_names(sums, at - low, at - low + half)
                right = span_names(sums, at - low + half, at - low + LENGTH)
                name = mix(left * np.uint64(0x9E3779B97F4A7C15) + right)
                yield pa.record_batch([signed(name), np.full(len(at), doc_id, np.int64), at.astype(np.int32)],
                                      ["name", "doc_id", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, (starts, counts) in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"]),
                                                  _stretches(batch["stretches"])):
            text = text or b""
            if len(starts):
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + counts + LENGTH - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            else:
                rows.append((doc_id, len(text), 0, 0, text))
            if len(rows) >= 1000:
                yield _result(rows)
                rows = []
        if rows:
            yield _result(rows)


def _result(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                           ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _stretches(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    values = column.values
    starts, counts = (values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    bounds = column.offsets.to_numpy()
    for valid, a, b in zip(column.is_valid().to_pylist(), bounds[:-1], bounds[1:]):
        yield (starts[a:b], counts[a:b]) if valid else (starts[:0], counts[:0])
