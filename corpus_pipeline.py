"""From raw documents to token ids: the corpus pipeline, one written table per stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, language, line_spread, mixture, shingle_join
from rivulet.llm.components import stored
from rivulet.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters; fill in missing labels with the language of most letters.

    If no document has a label there is no language to learn: missing labels then become ``und``.
    """
    named = language.identify(docs, language.train(docs)).where(r"lang_pred <> 'und' OR text RLIKE '\\p{L}'")
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take widely shared lines out of all but their first document; drop documents this empties."""
    cleaned = line_spread.remove_spread_lines(docs).where(r"n_removed = 0 OR text RLIKE '\\S'")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies."""
    return shingle_join.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents until each source has its share of words."""
    return mixture.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), bpe.model_from_ranks(ranks))
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", identify_language),
    ("shared lines", remove_shared_lines),
    ("near copies", drop_similar),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
