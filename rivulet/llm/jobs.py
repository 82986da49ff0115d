"""Jobs over the corpus tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source) and ``embeddings.parquet``
(vec_id, embedding).  Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (bpe, hard_negatives, language, line_spread, manifest, mixture, nearest, repeats, shingle_join,
                         token_counts, token_files, vector_links)
from rivulet.session import run_dir
from rivulet.sources.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    Documents whose crc32(doc_id) leaves remainder 1 by 3 are held out of training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 and so on, takes from each document."""
    return mixture.mix_sources(read_table(spark, data_dir, "documents"))


def token_file_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_token_files(read_table(spark, data_dir, "documents"), run_dir(spark, "token-files"),
                                             bpe.model_from_json(path))
    return token_files.read_token_files(manifest)


def encoding_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), path)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 80% the same."""
    return shingle_join.shingle_components(read_table(spark, data_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after lines that at least ten sources share are removed from all but the first."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_spread.remove_spread_lines(docs)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and a digest of every document without the passages that occur earlier."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of every vector whose id is divisible by 100, over all vectors."""
    return nearest.nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return vector_links.linked_vectors(read_table(spark, data_dir, "embeddings"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of all documents by language, with a test of every proof.

    About a third of the documents are checked with their text in lower case, as if it had been changed
    since; ``verified`` is then false wherever that made a difference.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(c) for c in docs.columns[:-1]]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", manifest.field_digest(*fields, F.col("text")).alias("leaf"),
                         F.when(changed, manifest.field_digest(*fields, lowered)).alias("found"))
    proofs = manifest.merkle_manifest(leaves, "lang", "doc_id")
    folded = manifest.folded_root(F.coalesce("found", "leaf"), F.col("steps"))
    return proofs.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("steps")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 100, over all vectors.

    A seventh of the vectors get the next label, so that some labels disagree with their vectors.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), "vec_id % 100 = 0")


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None,
                          cache: str | None = None) -> DataFrame:
    """Tokens of every document.  Without ``cache``, the folder of an earlier run, all texts are encoded."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), path, cache or run_dir(spark, "token-counts"))
