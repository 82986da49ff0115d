"""Cached token counts against the tokenizer libraries.  All texts are made up for the tests."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.llm import token_counts

TEXTS = ["one two", "one two", "Two  words\n", "a <|endoftext|> b", "</s> <s>", "日本 🙂é", "x" * 30_000, "The cat " * 200_000, "", None,
         *(f"row {i % 40}" for i in range(200))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i % 50 == 3 else i // 2, t, 5, "n") for i, t in enumerate(TEXTS)] + [(7, "one two", 5, "n")] * 30
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, digest string").repartition(6)


def library(path):
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(docs, vocabularies, scratch, name):
    path = os.path.join(vocabularies, name)
    count = library(path)
    got = token_counts.count_tokens(docs, path, scratch + "/cache", limit=2).collect()
    want = [(r.doc_id, len((r.text or "").encode()), count(r.text or "")) for r in docs.collect()]
    assert Counter(map(tuple, got)) == Counter((*w, w[2] > 2) for w in want)


def test_only_new_texts_are_encoded(spark, docs, vocabularies, scratch, monkeypatch):
    path, cache, sent = os.path.join(vocabularies, "byte_bpe_50k.json"), scratch + "/cache", []

    def encoded(texts, *rest, work=token_counts._encoded):
        sent.append(sorted(r.text for r in texts.distinct().collect()))
        return work(texts, *rest)

    monkeypatch.setattr(token_counts, "_encoded", encoded)
    old = docs.where("text <> 'row 3'")
    token_counts.count_tokens(old, path, cache)
    again = token_counts.count_tokens(docs, path, cache)
    assert sent == [sorted({r.text for r in old.collect()}), ["row 3"]]
    assert again.count() == docs.count()
    # Counts that two runs stored at the same time do not repeat rows.
    spark.read.parquet(cache).write.parquet(scratch + "/twice")
    spark.read.parquet(scratch + "/twice").write.mode("append").parquet(cache)
    assert token_counts.count_tokens(docs, path, cache).count() == docs.count() and sent[2] == []
    # Another vocabulary has counts of its own.
    token_counts.count_tokens(docs, os.path.join(vocabularies, "word_bpe_49k.json"), cache)
    assert len(sent[3]) == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_common_form_and_empty_table(docs, vocabularies, scratch):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    got = token_counts.count_tokens(docs, path, scratch + "/cache", normalise=lambda t: F.trim(F.lower(t))).collect()
    count, forms = library(path), [(r.text or "", (r.text or "").lower().strip(" ")) for r in docs.collect()]
    assert Counter((r.n_bytes, r.n_tokens) for r in got) == Counter((len(t.encode()), count(form)) for t, form in forms)
    assert token_counts.count_tokens(docs.limit(0), path, scratch + "/other").count() == 0
