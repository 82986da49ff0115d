"""Byte-level byte-pair encoding and decoding of whole texts.

Every distinct word of a column of texts is cut by the split pattern and encoded once by the ``tokenizers``
library; the ids of the texts are put together from those of their words.  The library's model works on
printable characters, one per byte value, so words are mapped from bytes to characters on the way in and
token strings are mapped back on the way out.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrays import GROUP_BYTES

#: The split pattern of the vocabularies this module reads.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CACHED = 500_000


def byte_characters() -> str:
    """The printable character that stands for each byte value, 0 to 255."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(moved)) for b in range(256))


def model_from_ranks(path: str) -> str:
    """A tokenizer definition (JSON) from a file of ``base64-token rank`` lines.

    Any two tokens whose bytes together are a token may merge, at that token's rank.
    """
    table = byte_characters()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    shown = {token: token.decode("latin-1").translate(table) for token in ranks}
    merges = [[shown[token[:i]], shown[token[i:]]]
              for token in sorted(ranks, key=ranks.__getitem__) for i in range(1, len(token))
              if token[:i] in ranks and token[i:] in ranks]
    model = {"type": "BPE", "vocab": {shown[t]: r for t, r in ranks.items()}, "merges": merges, "ignore_merges": True}
    return json.dumps({"version": "1.0", "added_tokens": [], "model": model})


def model_from_json(path: str) -> str:
    """A tokenizer definition as it is stored."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def _model(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).model


@lru_cache(maxsize=1)
def _job_words(job: str) -> dict[str, bytes]:
    """Encoded words that the tasks of one job share within a Python worker."""
    return {}


def text_encoder(definition: str, job: str | None = None) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
    """A function from a column of texts to their token ids and the bounds of each text in them.

    Arrow cuts the texts at single spaces and finds the distinct words of the column; only those reach
    Python.  NULL counts as an empty text.

    Tasks that name the same ``job``, which must have one definition, share what a Python worker has
    encoded; that is forgotten once another job begins.  The cache is emptied when it holds too many words.
    """
    import regex

    words = _job_words(job) if job else {}
    table, split, tokenize = byte_characters(), regex.compile(SPLIT_PATTERN).findall, _model(definition).tokenize

    def plain(text: str) -> bytes:
        shown = (piece.encode().decode("latin-1").translate(table) for piece in split(text))
        return np.array([t.id for piece in shown for t in tokenize(piece)], "<u4").tobytes()

    def behind_space(word: str) -> bytes:
        if word not in words:
            # Letters are one piece, and those of ASCII stand for themselves.
            one = word.isascii() and word.isalpha()
            words[word] = array("I", [t.id for t in tokenize(table[0x20] + word)]).tobytes() if one else plain(" " + word)
        return words[word]

    def encode(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if len(words) > MAX_CACHED:
            words.clear()
        # A single space between two other characters always starts a piece, so the words between such
        # spaces can be encoded on their own.  Texts with further white space beside a space are cut by
        # the pattern alone, since their pieces may reach over the space.
        cut = pc.split_pattern(pc.fill_null(texts, ""), " ")
        bounds = cut.offsets.to_numpy()
        coded = cut.flatten().dictionary_encode()
        code, distinct = coded.indices.to_numpy().copy(), coded.dictionary.to_pylist()
        first = np.zeros(len(code), bool)
        first[bounds[:-1]] = True
        starts_odd = np.array([not w or w[0].isspace() for w in distinct], bool)
        ends_odd = np.array([not w or w[-1].isspace() for w in distinct], bool)
        last = np.zeros(len(code), bool)
        last[bounds[1:] - 1] = True
        odd = np.add.reduceat((starts_odd[code] & ~first) | (ends_odd[code] & ~last), bounds[:-1], dtype=np.int64) > 0

        # Codes of first words, which follow no space, and of odd texts come after those of all other words.
        whole = [behind_space(w) for w in distinct]
        begins = np.unique(code[first])
        code[first] = len(whole) + np.searchsorted(begins, code[first])
        whole += [plain(distinct[i]) for i in begins]
        if odd.any():
            used = np.repeat(~odd, np.diff(bounds)) | first
            code[bounds[:-1][odd]] = len(whole) + np.arange(odd.sum())
            whole += [plain(text) for text in texts.filter(pa.array(odd)).to_pylist()]
            bounds = np.concatenate(([0], np.cumsum(np.where(odd, 1, np.diff(bounds)))))
            code = code[used]
        ids = np.frombuffer(b"".join(whole), "<u4")
        sizes = np.array([len(w) // 4 for w in whole], np.int64)
        counts = sizes[code]
        ends = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[code] - ends[:-1], counts)
        return ids[at], ends[bounds]

    return encode


def text_groups(column: pa.StringArray) -> Iterator[pa.StringArray]:
    """Consecutive slices of a column of about GROUP_BYTES each; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(column):
        done = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, done + GROUP_BYTES, "right")))
        yield column.slice(begin, end - begin)
        begin = end


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text", ids_col: str = "ids",
                 offsets_col: str | None = None) -> DataFrame:
    """Add the token ids of each whole text (NULL counts as empty) as an array of integers.

    ``offsets_col`` adds, per token, the index of the character in which it starts; tokens that begin
    inside a character get that character's index.  All other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in (ids_col, offsets_col)]
    names = [f.name for f in docs.schema if f.name not in (ids_col, offsets_col)]
    added = [ids_col] + ([offsets_col] if offsets_col else [])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value)
        lengths = token_lengths(shared.value) if offsets_col else None
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            at = 0
            for group in text_groups(batch[text_col]):
                ids, bounds = encode(group)
                ids, bounds = ids.view(np.int32), bounds.astype(np.int32)
                new = [pa.ListArray.from_arrays(bounds, ids)]
                if offsets_col:
                    new.append(pa.ListArray.from_arrays(bounds, np.concatenate(
                        [character_offsets(t or "", ids[a:b], lengths)
                         for t, a, b in zip(group.to_pylist(), bounds[:-1], bounds[1:])])))
                kept = batch.slice(at, len(group))
                yield pa.record_batch([*(kept[n] for n in names), *new], [*names, *added])
                at += len(group)

    return docs.mapInArrow(run, ", ".join(fields + [f"`{n}` array<int>" for n in added]))


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token id; unused ids are empty."""
    back = {ord(c): b for b, c in enumerate(byte_characters())}
    vocab = json.loads(definition)["model"]["vocab"]
    out = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        if all(ord(c) in back for c in token):
            out[i] = bytes(back[ord(c)] for c in token)
    return out


def token_lengths(definition: str) -> np.ndarray:
    return np.array([len(t) for t in token_bytes(definition)])


def character_offsets(text: str, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Index of the character in which each token starts."""
    begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    starts = np.cumsum(lengths[ids]) - lengths[ids]
    return (np.cumsum(begins)[starts] - 1).astype(np.int32) if len(ids) else np.empty(0, np.int32)


def decode_ids(docs: DataFrame, definition: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for; ids may end inside a character."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    names = [n for n in docs.columns if n != bytes_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(shared.value).__getitem__
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                texts = [None if ids is None else b"".join(map(table, ids.tolist())) for ids in _lists(part[ids_col])]
                yield pa.record_batch([*(part[n] for n in names), pa.array(texts, pa.binary())], [*names, bytes_col])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != bytes_col]
    return docs.mapInArrow(run, ", ".join([*fields, f"`{bytes_col}` binary"]))


def _lists(column: pa.ListArray) -> Iterator[np.ndarray | None]:
    bounds, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    for valid, a, b in zip(column.is_valid().to_pylist(), bounds[:-1], bounds[1:]):
        yield values[a:b] if valid else None


def round_trip_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: token count, SHA-256 of the decimal ids joined by single spaces,
    and SHA-256 of the decoded bytes.  NULL counts as an empty text; ids of repeated rows repeat."""
    definition = model_from_ranks(ranks_path)
    encoded = encode_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), definition)
    return decode_ids(encoded.select("doc_id", "ids"), definition).select(
        F.col("doc_id").alias(id_col), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
