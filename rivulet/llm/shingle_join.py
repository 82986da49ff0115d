"""Jaccard similarity join of documents on word shingles, with partition-and-enumerate signatures.

Two sets whose Jaccard similarity is at least ``t`` differ in at most K = (a + b)(1 - t)/(1 + t)
elements, a and b being their sizes.  The range of shingle names is cut into bundles of ``PARTS`` parts.
Spoiling two parts of a bundle takes two differences, so of more than K/2 bundles one has at most one
spoiled part: the others hold the same elements in both sets.  What a bundle holds without one of its
parts, each left out in turn, therefore serves as signatures, and documents are compared only where they
share one.  More parts a bundle make signatures more selective, but also more of them.  K depends on the
sizes, so signatures are made for a few size bands and a document takes part in every band that a
partner of its could fall into.

Parts that are empty in both sets are equal too, but say nothing and give no signature.  A pair could
be lost only if *both* its documents fill no more than K/2 bundles; such documents get further signatures
from a reshuffled name range, and at last every single shingle.  No similar pair is missed.

There are some more bundles than that, so similar documents share several signatures.  This spares the
very common ones, which stem from passages that many documents quote: a document with fewer common
signatures than it must share with a partner meets that partner under a rarer one as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrays import as_bytes, mix, shingle_sets, signed, whole_groups
from rivulet.llm.components import components, split_hot_groups, stored, with_unique_ids

SIMILARITY_PERCENT = 80
#: Parts per bundle; signatures leave out one of them.
PARTS = 2
RESHUFFLES = 4
BLOCK_ROWS = 1024
BAND_GROWTH = 1.35
#: Signatures of more documents than this are common.
COMMON = 256
#: The last bits of a signature hold its size band, or this number if the band doesn't matter.
NO_BAND = 127


def shingle_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents that are linked, directly or over others, by similar sets of five-word shingles.

    Two documents link when 100 x common shingles >= ``percent`` x distinct shingles of both.  Returns
    one row per row of ``docs``: the id, ``n_shingles`` and ``component_id``, the smallest id of the
    group.  NULL, empty and blank texts have no shingles and stand alone.  Other columns are ignored.
    Repeated rows count as one document, and different texts of one id as documents of their own.  An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return with_unique_ids(texts, lambda rows: _grouped(rows, percent), ("doc_id", "component_id")).select(
        F.col("doc_id").alias(id_col), "n_shingles", "component_id")


def _grouped(texts: DataFrame, percent: int) -> DataFrame:
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _signatures(batches, percent)

    sets = stored(texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_a long, set_b long, parity binary"),
                  "shingle-sets")
    # Aggregates are written before they meet the rows again: such joins can be split where a key is common.
    same = ["n_shingles", "set_a", "set_b"]
    first = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "repeated-sets")
    classes = stored(sets.select("doc_id", *same).join(first, same, "left")
                     .select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep")), "shingle-classes")

    # Equal sets are one class already: only its representative takes part from here on.
    copies = stored(classes.where("rep <> doc_id").select("doc_id"), "copies")
    members = stored(_shared(texts.join(copies, "doc_id", "left_anti").select("doc_id", "text")
                             .mapInArrow(signatures, "signature long, doc_id long")), "shared-signatures")

    # Most groups hold one family of near copies: links to its first member settle them.
    stars = members.where("doc_id <> low").select(F.col("low").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _similar(stars, sets, texts, percent)
    found = components(links)
    # What is left are groups whose members are not yet known to belong together.
    mixed = (_without_common(members, texts, percent).join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .select("signature", "doc_id", F.coalesce("component_id", "doc_id").alias("family")))
    spread = mixed.groupBy("signature").agg(F.min("family").alias("f"), F.max("family").alias("g"),
                                            F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
    spread = spread.where("f <> g").groupBy("who", "n").agg(F.min("signature").alias("signature")).select("signature")
    rest = split_hot_groups(mixed.join(spread, "signature"), "signature", "doc_id", BLOCK_ROWS)
    rest = (rest.join(sets.select("doc_id", "n_shingles", "parity"), "doc_id")
            .repartition("signature", "part_a", "part_b").sortWithinPartitions("signature", "part_a", "part_b"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _close_pairs(batches, percent)

    more = _similar(rest.mapInArrow(candidates, "a long, b long").distinct().join(stars, ["a", "b"], "left_anti"),
                    sets, texts, percent)
    final = components(links.union(more)).withColumnRenamed("id", "rep")
    return (classes.join(final, "rep", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "rep").alias("component_id")))


def _without_common(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Members of groups of three and more, for the first member of a group has met all others already.

    Groups of common signatures lose the documents that meet their partners elsewhere as well.
    """
    band = F.col("signature").bitwiseAND(F.lit(NO_BAND)).alias("band")
    larger = members.where("n > 2").select("signature", "doc_id", "n", band)

    def enough(spare: Column) -> Column:
        return (spare.bitwiseAND(F.lit(NO_BAND)) == F.col("band")) & (F.shiftright(spare, 7) > F.col("held"))

    def spare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _spare(batches, percent)

    held = stored(larger.where(F.col("n") > COMMON).groupBy("doc_id", "band").agg(F.count("*").alias("held")), "common-held")
    asked = stored(held.select("doc_id").distinct(), "documents-with-common")
    spares = texts.join(asked, "doc_id").select("doc_id", "text").mapInArrow(spare, "doc_id long, spare array<long>")
    elsewhere = stored(held.join(spares, "doc_id").where(F.exists("spare", enough))
                       .select("doc_id", "band", F.lit(True).alias("elsewhere")), "partners-elsewhere")
    return (larger.join(elsewhere, ["doc_id", "band"], "left").where((F.col("n") <= COMMON) | F.col("elsewhere").isNull())
            .select("signature", "doc_id"))


def keep_one_per_group(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Drop every document that is linked to one with a smaller ``doc_id``; columns stay as they are.

    An id with several rows goes only if all its texts have such a link; of rows with one id and text a
    single one stays.  Rows without an id stay.
    """
    groups = shingle_components(docs, percent=percent).groupBy("doc_id").agg(
        F.every(F.col("component_id") < F.col("doc_id")).alias("_extra"), F.count("*").alias("_rows"))
    extra = groups.where("_extra").select("doc_id")
    kept = docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    again = stored(groups.where("_rows > 1 AND doc_id IS NOT NULL AND NOT _extra").select("doc_id"), "repeated-ids")
    if again.isEmpty():
        return kept
    single = kept.join(again, "doc_id").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return kept.join(again, "doc_id", "left_anti").select(*docs.columns).union(single)


def _shared(rows: DataFrame) -> DataFrame:
    """Rows of (signature, doc_id) whose signature another document has too, with the group's lowest id and size.

    Groups are reduced before the shuffle.  What is left of them is written before it meets the rows again,
    so that the join can be split where many documents share a signature.
    """
    groups = stored(rows.groupBy("signature").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
                    .where("n > 1"), "signature-groups")
    return rows.join(groups, "signature")


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough, decided on the documents' whole shingle sets."""
    size = sets.select("doc_id", "n_shingles", "parity")
    near = (pairs.join(size.toDF("a", "n_a", "p_a"), "a").join(size.toDF("b", "n_b", "p_b"), "b")
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent))

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            keep = [_least_difference(x, y) <= _most_different(int(n), percent) for x, y, n in
                    zip(batch["p_a"].to_pylist(), batch["p_b"].to_pylist(), sizes)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    near = stored(near.mapInArrow(plausible, "a long, b long"), "candidate-pairs")
    asked = stored(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    names = stored(texts.join(asked, "doc_id").select("doc_id", "text").mapInArrow(_full_sets, "doc_id long, names binary"),
                   "full-sets")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["s_a"].to_pylist(), batch["s_b"].to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(near.join(names.toDF("a", "s_a"), "a").join(names.toDF("b", "s_b"), "b")
                  .mapInArrow(verified, "a long, b long"), "similar-pairs")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: the size of its shingle set, a 128-bit name of the set and its parity sketch."""
    for batch in batches:
        size, a, b, parity = [], [], [], []
        for names in shingle_sets(as_bytes(batch["text"])):
            size.append(len(names))
            a.append(np.add.reduce(names))
            b.append(np.add.reduce(mix(names ^ np.uint64(0x5851F42D4C957F2D))))
            parity.append(_parity(names))
        yield pa.record_batch([batch["doc_id"], pa.array(size, pa.int64()), signed(np.array(a, np.uint64)),
                               signed(np.array(b, np.uint64)), pa.array(parity, pa.binary())],
                              ["doc_id", "n_shingles", "set_a", "set_b", "parity"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            sets = [names.tobytes() for names in shingle_sets(as_bytes(part["text"]))]
            yield pa.record_batch([part["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "names"])


def _spare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Per document and size band, how many signatures it shares at least with a similar document (times 128,
    plus the band)."""
    for batch in batches:
        spare = [[(_bundles(names, limit, 0)[1] - limit // 2) * 128 + band for band, limit in _limits(len(names), percent)]
                 for names in shingle_sets(as_bytes(batch["text"]))]
        yield pa.record_batch([batch["doc_id"], pa.array(spare, pa.list_(pa.int64()))], ["doc_id", "spare"])


def _parity(names: np.ndarray) -> bytes:
    """One bit per bin: whether it holds an odd number of shingles.  Twice as many bins as shingles."""
    bins = 1 << max(8, (2 * len(names) - 1).bit_length() if len(names) else 8)
    odd = np.bincount((names & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def _least_difference(x: bytes, y: bytes) -> int:
    """A lower bound of the number of elements in which two sets differ, from their parity sketches."""
    size = min(len(x), len(y))
    both = _fold(np.frombuffer(x, np.uint8), size) ^ _fold(np.frombuffer(y, np.uint8), size)
    return int(np.bitwise_count(both).sum())


def _most_different(sizes: int, percent: int) -> int:
    """The most elements in which two similar enough sets of ``sizes`` elements together can differ."""
    return sizes * (100 - percent) // (100 + percent)


def _bands() -> list[int]:
    out, k = [], 1
    while k < 1 << 40:
        out.append(k)
        k = max(k + 1, round(k * BAND_GROWTH))
    return out


_BANDS = np.array(_bands())


def _limits(n: int, percent: int) -> list[tuple[int, int]]:
    """The size bands that similar sets of a set of ``n`` elements can fall into, with the most differences in each."""
    least, most = -(-n * percent // 100), n * 100 // percent
    low, high = _most_different(n + least, percent), _most_different(n + most, percent)
    if not high:
        return []
    first, last = np.searchsorted(_BANDS, [max(low, 1), high])
    return [(band, int(_BANDS[band])) for band in range(first, last + 1)]


def document_signatures(names: np.ndarray, percent: int = SIMILARITY_PERCENT) -> list[np.ndarray]:
    """Signatures of one shingle set (sorted names); similar sets that aren't equal share at least one."""
    out = []
    for band, limit in _limits(len(names), percent):
        for turn in range(RESHUFFLES):
            own = names if not turn else np.sort(mix(names + np.uint64(turn)))
            made, filled = _bundles(own, limit, turn)
            out.append(_tagged(made, NO_BAND if turn else band))
            if filled > limit // 2:
                break
        else:
            out.append(_tagged(mix(names ^ mix(np.array([limit], np.uint64))), NO_BAND))
    return out


def _tagged(names: np.ndarray, band: int) -> np.ndarray:
    return names & ~np.uint64(NO_BAND) | np.uint64(band)


def _bundles(names: np.ndarray, limit: int, turn: int) -> tuple[np.ndarray, int]:
    """Contents of each bundle without one of its parts, and how many bundles have two filled parts or more."""
    parts = np.uint64(PARTS * (limit // 2 + limit // 10 + 3))
    part = ((names >> np.uint64(32)) * parts) >> np.uint64(32)
    begin = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    part = part[begin]
    content = mix(np.add.reduceat(mix(names ^ parts), begin) + part * np.uint64(0x2545F4914F6CDD1D) + np.uint64(turn))
    bundle = part // np.uint64(PARTS)
    begin = np.flatnonzero(np.concatenate(([True], bundle[1:] != bundle[:-1])))
    filled = np.diff(np.append(begin, len(part)))
    whole = np.add.reduceat(content, begin)
    several = np.repeat(filled > 1, filled)
    without = (np.repeat(whole, filled) - content)[several]
    # Leaving out an empty part leaves all there is.
    return mix(np.concatenate((without, whole[filled < PARTS]))), int((filled > 1).sum())


def _signatures(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, made, owner, size = batch["doc_id"].to_numpy(), [], [], 0
        for doc_id, names in zip(ids, shingle_sets(as_bytes(batch["text"]))):
            for part in document_signatures(names, percent):
                made.append(part)
                owner.append((doc_id, len(part)))
                size += len(part)
            if size > 200_000:
                yield _rows(made, owner)
                made, owner, size = [], [], 0
        if made:
            yield _rows(made, owner)


def _rows(made: list[np.ndarray], owner: list[tuple[int, int]]) -> pa.RecordBatch:
    ids, counts = np.array(owner, np.int64).T
    return pa.record_batch([signed(np.concatenate(made)), np.repeat(ids, counts)], ["signature", "doc_id"])


def _close_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of one block that may be similar and are not yet known to be of one family.

    Every pair of a block is compared by size and parity sketch; only the few that pass are returned.
    """
    for table, bounds in whole_groups(batches, ["signature", "part_a", "part_b"]):
        ids, family, sizes, slot = (table[c].to_numpy() for c in ("doc_id", "family", "n_shingles", "slot"))
        across = table["part_a"].to_numpy() != table["part_b"].to_numpy()
        parity = table["parity"].to_pylist()
        pairs = []
        for begin, end in zip(bounds[:-1], bounds[1:]):
            width = min(len(p) for p in parity[begin:end])
            bits = np.stack([_fold(np.frombuffer(p, np.uint8), width) for p in parity[begin:end]]).view(np.uint64)
            for i in range(begin, end - 1):
                other = np.arange(i + 1, end)
                ok = family[other] != family[i]
                if across[i]:
                    ok &= slot[other] != slot[i]
                ok &= 100 * np.minimum(sizes[other], sizes[i]) >= percent * np.maximum(sizes[other], sizes[i])
                other = other[ok]
                differ = np.bitwise_count(bits[other - begin] ^ bits[i - begin]).sum(axis=1)
                other = other[differ <= (sizes[other] + sizes[i]) * (100 - percent) // (100 + percent)]
                pairs += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in other]
        if pairs:
            a, b = np.unique(np.array(pairs, np.int64), axis=0).T
            yield pa.record_batch([np.ascontiguousarray(a), np.ascontiguousarray(b)], ["a", "b"])
