"""Language identification of whole texts, with labelled spans of mixed-language text.

The script of a word narrows its candidate languages, letter trigrams score it in each of them, and
Viterbi decoding with a penalty for changing language labels the words of a text in sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrays import GROUP_BYTES, byte_groups

#: First code point of each script range, in order; a range ends where the next one begins.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Odia"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1780, "Khmer"),
    (0x1800, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"),
    (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"),
    (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"), (0x32000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
FEATURES = 1 << 16
TRAIN_DOCS_PER_LANGUAGE = 5_000
#: Log-likelihood that another language must gain before a change of language pays.
SWITCH_PENALTY = 12.0
#: A language may use a script that holds at least this share of its training letters.
SCRIPT_SHARE = 0.005
UNKNOWN = "und"

_range_starts = np.array([first for first, _ in SCRIPT_RANGES])
_range_scripts = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])


@dataclass
class LanguageModel:
    """Log-probabilities of hashed trigrams per language, and the languages each script may stand for."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def letters_of(text: str, known: dict[str, np.ndarray]) -> np.ndarray:
    """Lower-case code points, 0 wherever the character isn't a letter."""
    if "letter" not in known:
        table = np.zeros(0x110000, np.uint32)
        for c in range(0x110000):
            if chr(c).isalpha():
                table[c] = ord(low) if len(low := chr(c).lower()) == 1 else c
        known["letter"] = table
    return known["letter"][np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def trigrams(letters: np.ndarray) -> np.ndarray:
    """One hashed feature per letter: itself and its neighbours, 0 at the edges of a word."""
    code = letters[1:-1] * np.uint32(0x9E3779B1)
    code += letters[:-2] * np.uint32(0x85EBCA6B)
    code ^= letters[2:] * np.uint32(0xC2B2AE35)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    return code >> np.uint32(16)


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
          docs_per_language: int = TRAIN_DOCS_PER_LANGUAGE) -> LanguageModel:
    """Count letter trigrams per language in labelled texts.

    A language with more than ``docs_per_language`` texts is represented by about that many, chosen by
    a hash of the id.  What reaches the driver is one count per language and hashed trigram.  Rows
    without a label or text teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share: Column = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, docs_per_language / n))).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(languages), FEATURES + len(SCRIPTS)), np.int64)
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                letters = letters_of(f" {text} ", known)
                at = np.flatnonzero(letters[1:-1])
                row = table[languages.index(lang)]
                row[:FEATURES] += np.bincount(trigrams(letters)[at], minlength=FEATURES)
                row[FEATURES:] += np.bincount(_scripts(letters[1:-1][at]), minlength=len(SCRIPTS))
        lang, feature = np.nonzero(table)
        yield pa.record_batch([lang, feature, table[lang, feature]], ["lang", "feature", "n"])

    counts = chosen.mapInArrow(count, "lang long, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = np.zeros((len(languages), FEATURES + len(SCRIPTS)))
    got = counts.toPandas()
    table[got["lang"].astype(int), got["feature"].astype(int)] = got["n"]
    grams, scripts = table[:, :FEATURES] + 0.1, table[:, FEATURES:]
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32).copy(),
                         allowed.T | ~allowed.any(axis=0)[:, None])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every row, in place of columns of these names.

    ``spans`` lists the runs of one language as (start, end, lang) in characters; ``lang_pred`` is the
    language with most letters (the first by name among equals) and ``score`` its share of them.  Texts
    that are NULL or have no letters are ``und`` with score 0 and no spans, as are all texts if the
    model learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.scores, model.allowed))
    names = [n for n in docs.columns if n not in ("lang_pred", "score", "spans")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, scores, allowed = shared.value
        known: dict[str, np.ndarray] = {}
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            at = 0
            for group in byte_groups(batch[text_col].to_pylist(), 2 * GROUP_BYTES):
                part = batch.slice(at, len(group))
                predicted = label_texts(group, languages, scores, allowed, known)
                yield pa.record_batch([*(part[n] for n in names), *predicted], [*names, "lang_pred", "score", "spans"])
                at += len(group)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in names]
    return docs.mapInArrow(run, ", ".join([*fields, "lang_pred string", "score double",
                                           "spans array<struct<start:int,end:int,lang:string>>"]))


def label_texts(texts: list[str | None], languages: list[str], scores: np.ndarray, allowed: np.ndarray,
                known: dict[str, np.ndarray]) -> list[pa.Array]:
    """Predicted language, score and spans of each text."""
    n, width = len(texts), max(1, len(languages))
    words, begins, ends, count = [], [], [], np.zeros(n, np.int64)
    done = 0
    for group in byte_groups(texts, 1 << 20):
        joined = " " + " ".join(t or "" for t in group) + " "
        starts = np.cumsum([1] + [len(t or "") + 1 for t in group])
        letters = letters_of(joined, known)
        is_letter = letters != 0
        edges = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
        first, last = edges[::2], edges[1::2]
        if len(first) and languages:
            at = np.flatnonzero(is_letter)
            runs = np.searchsorted(at, first)
            word = np.add.reduceat(scores[trigrams(letters)[at - 1]], runs, axis=0)
            word[~allowed[_scripts(letters[first])]] = -1e6
            words.append(word)
            doc = np.searchsorted(starts, first, "right") - 1
            count[done:done + len(group)] = np.bincount(doc, minlength=len(group))[:len(group)]
            begins.append(first - starts[doc])
            ends.append(last - starts[doc])
        done += len(group)
    if not words:
        return [pa.array([UNKNOWN] * n), pa.array([0.0] * n), pa.array([[]] * n, _SPANS)]
    begin, end = np.concatenate(begins), np.concatenate(ends)
    offset = np.cumsum(count) - count
    labels = best_path(np.concatenate(words), offset, count)

    doc = np.repeat(np.arange(n), count)
    share = np.bincount(doc * width + labels, weights=end - begin, minlength=n * width).reshape(n, width)
    top, total = share.argmax(axis=1), share.sum(axis=1)
    new = np.ones(len(labels), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])
    run = np.flatnonzero(new)
    stop = np.append(run[1:], len(labels)) - 1
    named = pa.array(languages)
    spans = pa.StructArray.from_arrays([pa.array(begin[run], pa.int32()), pa.array(end[stop], pa.int32()),
                                        named.take(pa.array(labels[run]))], fields=list(_SPANS.value_type))
    bounds = np.searchsorted(doc[run], np.arange(n + 1)).astype(np.int32)
    pred = pa.array([languages[i] if t else UNKNOWN for i, t in zip(top, total)])
    return [pred, pa.array(share.max(axis=1) / np.maximum(total, 1)), pa.ListArray.from_arrays(bounds, spans)]


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def best_path(words: np.ndarray, offset: np.ndarray, count: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi decoding of many word sequences at once: the n-th step handles every text's n-th word.

    ``words`` has a score per word and label; text i owns ``count[i]`` rows from ``offset[i]``.
    """
    order = np.argsort(-count, kind="stable")
    start, length = offset[order], count[order]
    active = np.searchsorted(-length, -np.arange(int(length[0]) if len(length) else 0), "left")
    switched = np.zeros(words.shape, bool)
    source = np.zeros(len(words), np.int8 if words.shape[1] < 128 else np.int32)
    value = np.zeros((len(start), words.shape[1]), np.float32)
    for step, m in enumerate(active):
        at, now = start[:m] + step, value[:m]
        if step:
            best = now.max(axis=1, keepdims=True)
            source[at] = now.argmax(axis=1)
            switched[at] = now < best - penalty
            now = np.maximum(now, best - penalty) - best
        value[:m] = now + words[at]
    labels = np.zeros(len(words), np.int64)
    current = value.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        m = active[step]
        at, now = start[:m] + step, current[:m]
        labels[at] = now
        current[:m] = np.where(switched[at, now], source[at], now)
    return labels


def _scripts(letters: np.ndarray) -> np.ndarray:
    return _range_scripts[np.searchsorted(_range_starts, letters, "right") - 1]
