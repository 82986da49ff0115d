"""Token ids as flat binary files with 64-bit document offsets.

A dataset is a folder of shards.  Shard ``x`` has three files of little-endian integers:

- ``x.bin``: the token ids of its documents one after another, unsigned, 16 bits wide when every id
  fits and 32 bits otherwise;
- ``x.idx``: 64-bit offsets into them, one per document and one for the end;
- ``x.doc``: the 64-bit document ids.

The manifest lists the shards in document order.  Shards are written by tasks under names of their
own, and only those of finished tasks enter the manifest, so repeated or lost tasks do no harm.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.bpe import text_encoder, text_groups
from rivulet.llm.components import stored

BLOCK_IDS = 1 << 22
#: Stands for a missing document id in the files.
NO_ID = -(1 << 63)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending document order.

    ``folder`` must be reachable from all executors.  NULL texts count as empty, documents without
    an id come first, and an empty table gives no shard.  Returns the manifest: shard, path, n_docs,
    n_tokens, width (bytes per id) and base, the number of ids in all shards before.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{TaskContext.get().taskAttemptId()}"
        encode, files, n_docs, n_tokens = text_encoder(shared.value, job=folder), None, 0, 0
        width = 2 if max_id(shared.value) < 1 << 16 and end_id < 1 << 16 else 4
        for batch in batches:
            if files is None:
                files = [_create(path + ending) for ending in (".bin", ".idx", ".doc")]
                files[1].write(np.zeros(1, "<i8").tobytes())
            files[2].write(batch["doc_id"].to_numpy().astype("<i8").tobytes())
            for group in text_groups(batch["text"]):
                ids, bounds = encode(group)
                files[0].write(np.insert(ids, bounds[1:], end_id).astype(f"<u{width}").tobytes())
                ends = n_tokens + bounds[1:] + np.arange(1, len(group) + 1)
                files[1].write(ends.astype("<i8").tobytes())
                n_docs, n_tokens = n_docs + len(group), int(ends[-1])
        if files:
            for f in files:
                f.close()
            yield pa.record_batch([[shard], [path], [n_docs], [n_tokens], pa.array([width], pa.int32())],
                                  ["shard", "path", "n_docs", "n_tokens", "width"])

    ordered = (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                           F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    manifest = stored(ordered.mapInArrow(write, "shard long, path string, n_docs long, n_tokens long, width int"),
                      "token-manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the shards in ``manifest``: doc_id, start (its offset in the whole dataset),
    n_tokens, and the CRC-32 of its ids as 32-bit integers.  Local files are memory-mapped."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                offsets, owners = _opened(row["path"] + ".idx", "<i8"), _opened(row["path"] + ".doc", "<i8")
                ids = _opened(row["path"] + ".bin", f"<u{row['width']}")
                for i in range(0, row["n_docs"], 10_000):
                    at = np.array(offsets[i:i + 10_001])
                    sums = [_crc(ids, a, b) for a, b in zip(at[:-1], at[1:])]
                    yield pa.record_batch([np.array(owners[i:i + 10_000]), at[:-1] + row["base"], np.diff(at),
                                           pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = max(1, manifest.count())
    return (manifest.repartition(shards, "shard")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def max_id(definition: str) -> int:
    import json

    parts = json.loads(definition)
    return max([*parts["model"]["vocab"].values(), *(t["id"] for t in parts["added_tokens"])], default=0)


def _crc(ids, begin: int, end: int) -> int:
    value = 0
    for i in range(begin, end, BLOCK_IDS):
        value = zlib.crc32(ids[i:min(end, i + BLOCK_IDS)].astype("<u4").tobytes(), value)
    return value


def _create(path: str):
    from pyarrow import fs

    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name)


class _Remote:
    """Slices of an integer file in a store that can't be memory-mapped."""

    def __init__(self, file, kind: str):
        self.file, self.kind = file, np.dtype(kind)

    def __getitem__(self, part: slice) -> np.ndarray:
        size = self.kind.itemsize
        return np.frombuffer(self.file.read_at((part.stop - part.start) * size, part.start * size), self.kind)


def _opened(path: str, kind: str):
    from pyarrow import fs

    system, name = fs.FileSystem.from_uri(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    return _Remote(system.open_input_file(name), kind)
