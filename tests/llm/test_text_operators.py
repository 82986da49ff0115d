"""Text operators against brute force and the tokenizer libraries.  All texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from rivulet.llm import bpe, language, line_spread, mixture, repeats, shingle_join, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Documents with exact copies, near copies, shared passages, odd white space and extreme texts."""
    rnd = random.Random(4)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 8))) for _ in range(400)]
    base = [[rnd.choice(words) for _ in range(rnd.randint(1, 150))] for _ in range(60)]
    texts = []
    for i in range(240):
        text = list(base[i % 60])
        for _ in range(rnd.choice([0, 0, 1, 2, 5])):
            text[rnd.randrange(len(text))] = rnd.choice(words).upper()
        texts.append(rnd.choice([" ", "  ", "\n"]).join(text))
    texts += [None, "", " \n\t ", "one", "One", "a b c d", "a" * 3000, "The " * 900, "The " * 800, "日本 🙂 <|endoftext|> 's", " x  y "]
    return [(i * 3 - 30, t, None if i % 17 == 0 else f"s{i % 12}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns of other steps' names must not disturb.
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, size int, rep int").repartition(5)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def groups_by_brute_force(rows):
    """{id: (shingles, smallest id of the group)} by comparing all pairs of rows (id, text, ...)."""
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_shingle_groups_equal_brute_force(docs, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_components(docs).collect()}
    assert got == groups_by_brute_force(rows)


def test_shingle_groups_where_many_quote_one_passage(spark, monkeypatch):
    # Signatures of more than three documents count as common, and groups are split into small blocks.
    monkeypatch.setattr(shingle_join, "COMMON", 3)
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 4)
    rnd = random.Random(9)
    passage = [f"p{i}" for i in range(60)]
    rows = []
    for family in range(30):
        own = [f"w{rnd.randrange(10 ** 6)}" for _ in range(rnd.choice([0, 2, 6, 15, 40, 120, 300]))]
        for _ in range(rnd.randint(1, 5)):
            text = passage + own
            for _ in range(rnd.randint(0, 4)):
                text[rnd.randrange(len(text))] = f"x{rnd.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_components(docs).collect()}
    assert got == groups_by_brute_force(rows)


def test_similar_sets_share_enough_signatures():
    rnd = np.random.default_rng(5)
    for n in [2, 3, 5, 9, 10, 20, 45, 46, 100, 333, 1000, 4000]:
        for _ in range(20):
            names = rnd.integers(0, 1 << 64, 2 * n, np.uint64)
            out = int(rnd.integers(0, n // 9 + 1))
            a, b = names[:n], names[out:n + int(rnd.integers(0, max(1, n // 9 - out + 1)))]
            if 10 * len(np.intersect1d(a, b)) < 8 * len(np.union1d(a, b)) or len(a) == len(b) == n and not out:
                continue
            made = [np.concatenate(shingle_join.document_signatures(np.sort(x))) for x in (a, b)]
            assert len(np.intersect1d(*made))


def test_texts_of_over_a_megabyte(spark):
    rnd = random.Random(3)
    long = " ".join(f"w{rnd.randrange(10 ** 6)}" for _ in range(170_000))
    docs = spark.createDataFrame([(1, long), (2, "begin " + long), (3, long[:700_000]), (4, "short")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_join.shingle_components(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    left = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(docs).collect()}
    assert left == {1: long, 2: "begin ", 3: "", 4: "short"}


def test_only_one_of_equal_documents_gives_signatures(spark, monkeypatch):
    tables = {}

    def kept(df, label, store=shingle_join.stored):
        tables[label] = store(df, label)
        assert "Window" not in df._jdf.queryExecution().toString()
        return tables[label]

    monkeypatch.setattr(shingle_join, "stored", kept)
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, text) for i in range(20)] + [(20, text + " end")], "doc_id long, text string")
    assert {r.component_id for r in shingle_join.shingle_components(docs).collect()} == {0}
    assert {r.doc_id for r in tables["shared-signatures"].select("doc_id").distinct().collect()} == {0, 20}


def test_repeats_equal_brute_force(docs, rows):
    seen, want = set(), {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(raw[s:s + 100])
        want[i] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(raw, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_places_of_a_passage_are_not_gathered(spark, monkeypatch):
    def planned(df, label, last_use_of=(), store=repeats.stored):
        assert "Window" not in df._jdf.queryExecution().toString()
        return store(df, label, last_use_of)

    monkeypatch.setattr(repeats, "stored", planned)
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{i} {passage} {i}") for i in range(20)], "doc_id long, text string")
    left = repeats.remove_repeats(docs)
    assert "Window" not in left._jdf.queryExecution().toString()
    assert {r.doc_id for r in left.where("n_removed > 0").collect()} == set(range(1, 20))


def test_encoding_equals_the_library_and_decodes(docs, rows, vocabularies):
    import tiktoken

    path = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in bpe.round_trip_digests(docs, path).collect()}
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_offsets_name_the_character_a_token_starts_in(spark, vocabularies):
    definition = bpe.model_from_ranks(os.path.join(vocabularies, "byte_bpe_50k.tiktoken"))
    row = bpe.encode_texts(spark.createDataFrame([("a 🙂b",)], "text string"), definition, offsets_col="at").first()
    assert row.at[0] == 0 and row.at[-1] == 3 and row.at == sorted(row.at)
    assert row.at.count(2) + row.at.count(1) == len(row.at) - 2


def test_token_files_round_trip(docs, rows, vocabularies, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    manifest = token_files.write_token_files(docs, scratch, bpe.model_from_json(path))
    got = [tuple(r) for r in token_files.read_token_files(manifest).orderBy("doc_id").collect()]
    start, want = 0, []
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_shared_lines_stay_once(spark):
    rows = [(i, f"own {i}\nmenu\nrare\n" if i < 5 else f"own {i}\nmenu\n\nmenu", None if i == 7 else f"s{i}") for i in range(20)]
    rows += [(50, None, "s1"), (51, "", "s2")]
    got = {r.doc_id: r for r in line_spread.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].text == rows[0][1] and got[0].n_removed == 0
    assert got[3].text == "own 3\nrare\n" and got[9].text == "own 9\n" and got[9].n_removed == 2
    assert got[50].text is None and got[51].text == "" and got[50].n_lines == 0


def test_repeated_rows_and_missing_ids(spark, vocabularies, scratch):
    long, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(1, long, "a"), (1, long, "a"), (2, long, "a"), (2, other, "b"), (3, other, "b"), (None, long, None), (4, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    groups = sorted((r.doc_id or 0, r.component_id) for r in shingle_join.shingle_components(docs).collect())
    assert groups == [(0, 1), (1, 1), (1, 1), (2, 1), (2, 2), (3, 2), (4, 4)]
    kept = shingle_join.keep_one_per_group(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, long), (1, long), (2, other), (2, long), (4, "")]
    left = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in left) == sorted(
        [(1, 0), (1, 0), (2, len(long)), (2, 0), (3, len(other)), (0, len(long)), (4, 0)])
    mixed = mixture.apply_mix(docs)
    assert mixed.where("text IS NULL").count() == 1
    # As large as the input, up to one block.
    assert abs(sum(len((r.text or "").split()) for r in mixed.collect()) - 360) <= mixture.BLOCK_WORDS
    definition = bpe.model_from_json(os.path.join(vocabularies, "byte_bpe_50k.json"))
    ids = [r.doc_id for r in token_files.read_token_files(token_files.write_token_files(docs, scratch, definition)).orderBy("start").collect()]
    assert ids == [None, 1, 1, 2, 2, 3, 4]


def test_repeated_rows_keep_their_shared_line(spark):
    rows = [(0, "menu\nfirst", "s0"), (0, "menu\nfirst", "s0"), (5, "own\nmenu", "s1"), (5, "other\nown", "s2")]
    rows += [(i, f"own {i}\nmenu", f"s{i}") for i in range(10, 25)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, n_lines int")
    got = line_spread.remove_spread_lines(docs).collect()
    assert sorted(r.text for r in got if r.doc_id < 10) == ["menu\nfirst", "menu\nfirst", "other\nown", "own"]


def test_mix_meets_targets_and_limits(docs, rows):
    got = mixture.mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixture.mix_sources(docs.repartition(3)).collect()))
    size = {i: len(WORD.findall(t or "")) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.size == size[r.doc_id] and 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 16 for s in target)
    words = sum(len(WORD.findall(r.text or "")) for r in mixture.apply_mix(docs).collect())
    assert words == sum(taken.values())


def test_seats_go_to_the_highest_quotients(spark):
    votes = {"a": 53_000, "b": 24_000, "c": 23_000, "d": 1}
    df = spark.createDataFrame([(0, k, v, 7) for k, v in votes.items()], "g int, k string, votes long, seats long")
    got = {r.k: r.won for r in mixture.apportion(df, ["g"], "k", "votes", "seats", "won").collect()}
    best = sorted(((v / (2 * s + 1), k) for k, v in votes.items() for s in range(7)), reverse=True)[:7]
    assert got == {k: sum(x == k for _, x in best) for k in votes}


def test_language_of_held_out_and_mixed_texts(spark):
    rnd = random.Random(2)
    parts = {"xx": ["ba", "ko", "tu"], "yy": ["sch", "ein", "ung"], "ru": ["да", "не", "мы"]}
    def text(lang, n=40):
        return " ".join("".join(rnd.choices(parts[lang], k=3)) for _ in range(n))
    learn = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate([*parts] * 30)] + [(900, None, "xx"), (901, "zz", None)],
                                  "doc_id long, text string, lang string")
    model = language.train(learn)
    asked = [text("xx"), text("yy"), text("ru"), None, "", "123 !?", text("xx") + " " + text("yy", 20)]
    got = language.identify(spark.createDataFrame(list(enumerate(asked)), "i int, text string"), model).orderBy("i").collect()
    assert [r.lang_pred for r in got] == ["xx", "yy", "ru", "und", "und", "und", "xx"]
    assert [s.lang for s in got[6].spans] == ["xx", "yy"] and 0.5 < got[6].score < 1 and got[3].score == 0
    nothing = language.identify(learn, language.train(learn.where("lang IS NULL")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_texts_with_letters_pass_the_language_stage(spark):
    parts = {"xx": "bako tuko batu ", "ru": "дане мыда немы ", "el": "λογο καιτο μενα "}
    rows = [(i, parts[lang] * 20, lang) for i, lang in enumerate([*parts] * 10)]
    rows += [(100, parts["xx"] * 9 + parts["ru"] * 8 + parts["el"] * 7, None), (101, "123 !?", None), (102, None, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept == {i: lang for i, _, lang in rows[:30]} | {100: "xx"}
    unlabelled = docs.selectExpr("doc_id", "text", "string(NULL) AS lang")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()}
    assert kept == {i: "und" for i in [*range(30), 100]}


def test_empty_tables(none, vocabularies, scratch):
    definition = bpe.model_from_json(os.path.join(vocabularies, "byte_bpe_50k.json"))
    for result in (shingle_join.shingle_components(none), repeats.remove_repeats(none), line_spread.remove_spread_lines(none),
                   mixture.mix_sources(none), bpe.encode_texts(none, definition),
                   token_files.read_token_files(token_files.write_token_files(none, scratch, definition))):
        assert result.count() == 0
