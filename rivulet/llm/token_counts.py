"""Token counts of whole texts, kept in a cache so that no text is encoded twice.

The cache is a folder of Parquet files with one row per (vocabulary, text): digests of both and the
count.  A run looks up the digests of its texts, encodes one text for each digest that the cache lacks,
and appends the new counts.  Only digests and counts are shuffled, apart from the texts to be encoded.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.arrays import byte_groups
from rivulet.llm.components import stored

CACHE_SCHEMA = "vocabulary string, digest binary, n_tokens long"
#: Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 1 << 20


def count_tokens(docs: DataFrame, vocabulary: str, cache: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text", normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """Count the tokens of each whole text as the library of the ``vocabulary`` file gives them.

    ``.json`` files are read by tokenizers and ``.model`` files by sentencepiece, without begin, end or
    added special tokens.  ``cache`` is a folder that all executors reach; it is created by the first run.
    ``normalise`` may map texts to a common form that is then digested and encoded in their place.

    Returns one row per row of ``docs``: id, ``n_bytes`` (UTF-8 length of the text as given), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens).  NULL counts as an empty text, repeated rows and ids
    are counted each, rows without an id keep a NULL id, and further columns are left out.
    """
    with open(vocabulary, "rb") as f:
        content = f.read()
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        (normalise(text) if normalise else text).alias("text"))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    keyed = stored(texts.select("id", "n_bytes", digest.alias("digest")), "text-digests")

    known = _cached(docs.sparkSession, cache).where(F.col("vocabulary") == version)
    known = known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    # Any row that has the text can lend it to the encoder; the one with the smallest id does.
    wanted = stored(keyed.groupBy("digest").agg(F.min("id").alias("id")).join(known, "digest", "left"), "wanted-counts")
    missing = wanted.where("n_tokens IS NULL").select(F.col("digest").alias("_digest"), F.col("id").alias("_id"))
    lent = (texts.select("id", "text", digest.alias("digest"))
            .join(missing, (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("_id")))
            .select("digest", "text"))
    fresh = stored(_encoded(lent, content, vocabulary.endswith(".model")).groupBy("digest")
                   .agg(F.max("n_tokens").alias("n_tokens")), "new-counts")
    fresh.select(F.lit(version).alias("vocabulary"), "digest", "n_tokens").write.mode("append").parquet(cache)

    counts = wanted.where("n_tokens IS NOT NULL").select("digest", "n_tokens").union(fresh)
    return keyed.join(counts, "digest").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _cached(spark: SparkSession, cache: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def _encoded(texts: DataFrame, content: bytes, pieces: bool) -> DataFrame:
    """(digest, n_tokens) of rows (digest, text); rows of one batch with the same digest are encoded once."""
    shared = texts.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value, pieces)
        for batch in batches:
            digests, column, first = batch["digest"].to_pylist(), batch["text"], {}
            for i, digest in enumerate(digests):
                first.setdefault(digest, i)
            lengths: list[int] = []
            for i in range(0, len(first), 1000):
                some = column.take(pa.array(list(first.values())[i:i + 1000]))
                for group in byte_groups(some.cast(pa.binary()).to_pylist(), GROUP_BYTES):
                    lengths += count([t.decode() for t in group])
            yield pa.record_batch([pa.array(list(first), pa.binary()), pa.array(lengths, pa.int64())], ["digest", "n_tokens"])

    return texts.mapInArrow(run, "digest binary, n_tokens long")


@lru_cache(maxsize=1)
def _counter(content: bytes, pieces: bool) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, kept by each Python worker."""
    if pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    # Spark runs one task per core; the library's own threads would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_buffer(content)
    library.no_truncation()
    library.no_padding()
    return lambda texts: [len(encoding) for encoding in library.encode_batch_fast(texts, add_special_tokens=False)]
