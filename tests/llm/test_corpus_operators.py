"""The corpus operators against brute force, exact round trips and odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import textwrap
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import (
    language_id,
    lattice_lm,
    licences,
    minhash,
    neighbour_graph,
    packing,
    passages,
    permutation_index,
    token_cache,
    transducer,
    word_bpe,
)
from panelkit.plans.tables import publish
from panelkit.session import run_dir

DOCS = "doc_id long, text string, digest string, id string, block string"  # the last ones clash with inner names


def definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    near = []
    for i in range(10):
        changed = base[0].split()
        changed[i * 7] = "other"
        near.append(" ".join(changed))
    passage = " ".join(rng.choices(words, k=60))
    return [None, "", "  \n ", "one", "one", "Two words", "a<|endoftext|> b  \n\nc ", base[0].upper(), *base, *near,
            base[1], base[2] + " " + passage, passage + "\n" + base[3], " ".join(rng.choices(words, k=9000)),
            passage + " " + passage]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_token_counts_equal_the_tokenizer_and_are_stored_once(spark, docs, texts):
    from tokenizers import Tokenizer

    known, cache = Tokenizer.from_str(definition("byte_bpe_50k.json")), run_dir(spark, "test-cache")
    for _ in range(2):
        rows = token_cache.count_tokens(docs, definition("byte_bpe_50k.json"), cache).collect()
        assert {r["doc_id"]: r["n_tokens"] for r in rows} == {
            i: len(known.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    stored = spark.read.schema(token_cache.CACHE_SCHEMA).parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in texts})


def test_transducer_encodes_and_decodes_as_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    known = Tokenizer.from_str(definition("word_bpe_49k.json"))
    for r in transducer.encode_and_decode(docs, definition("word_bpe_49k.json"), most=50).collect():
        ids = known.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_lexicon_returns_what_was_compiled(tmp_path):
    words = {w: [i, i + 1] for i, w in enumerate(["a", "ab", "abc", "b", "bc", "xbc", "é"])}
    transducer.build_lexicon(words, str(tmp_path / "lexicon"))
    lexicon = transducer.Lexicon(str(tmp_path / "lexicon"))
    assert {w: lexicon.ids(w) for w in words} == words
    assert [lexicon.ids(w) for w in ("", "x", "abcd", "c")] == [None] * 4


def test_packing_places_every_token_once(spark, docs, texts):
    pieces = publish(packing.encode_pieces(docs, definition("word_bpe_49k.json"), capacity=256), run_dir(spark, "test-pieces"))
    rows = packing.assign_sequences(pieces, capacity=256).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.1 * sum(ends.values()) / 256 + 1


def test_encoder_keeps_few_chunks_between_tasks(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = word_bpe.ChunkEncoder(word_bpe.WordBpe(file.read()), tuple)
    text = " ".join(f"word{i}, {i}" for i in range(500))
    before = encoder.values_of(text)
    monkeypatch.setattr(word_bpe, "KEPT", 20)
    encoder.forget_rare()
    assert len(encoder) == 20 and "word0," in encoder
    assert encoder.values_of(text) == before


def test_window_counting_needs_little_memory_beside_the_text():
    n = 400_000
    runs = b"".join(b" ".join(b"%06d" % i for i in range(at, at + 100)) + b"\n" for at in range(0, n, 100))
    tracemalloc.start()
    found, _ = passages.repeated_windows(runs, np.ones(n // 100, np.int64), 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not found.any()
    assert peak < 75 * n


def test_near_duplicates_equal_brute_force(spark, docs, texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        k = min(3, len(w))
        sets.append(set(zip(*(w[i:] for i in range(k)), strict=False)) if k else set())
    root = list(range(len(texts)))
    for _ in root:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x & y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    rows = minhash.near_duplicates(docs, run_dir(spark, "test-near"), words=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_repeated_passages_equal_brute_force(docs, texts):
    window = 35
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for r in passages.remove_repeated_passages(docs, window=window).collect():
        w = words[r["doc_id"]]
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(window)}
        assert (r["text"] or "").encode().split() == [x for i, x in enumerate(w) if i not in gone]
        assert r["passages"] == (len(w), len(gone))
        assert gone or r["text"] == texts[r["doc_id"]]


def test_languages_are_learned_and_texts_without_letters_rejected(spark):
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "er"], "bb": ["que", "ção", "os"]}
    rows = [(i, " ".join("".join(rng.choices(parts[x], k=2)) for _ in range(9)), x)
            for i, x in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 ... \u00bd \u00b2 \u2460", None), (502, "", "bb")],
                                  "doc_id long, text string, lang string")
    model = language_id.train(*language_id.labelled_sample(table, F.col("doc_id") % 2 < 2))
    found = {r["doc_id"]: r for r in language_id.identify_languages(table, model).collect()}
    assert sum(found[i]["lang_pred"] == x for i, _, x in rows) >= 0.95 * len(rows)
    assert all(found[i]["lang_pred"] == "und" and found[i]["rejected"] for i in (500, 501, 502))
    assert {r["doc_id"] for r in language_id.accepted(table, None).collect()} == {i for i, *_ in rows}


def test_licence_texts_are_found_whatever_their_spelling(spark):
    known = spark.createDataFrame([("X", "You may use this license.\nNo warranty."), ("Y", "Licensed under Y 1.0.")],
                                  "licence string, text string")
    table = spark.createDataFrame([
        (1, "Copyright (c) 2020 Some One\nYOU may use this LICENCE -- no warranty!"), (2, "words\n* Licensed under Y 1.0\n"),
        (3, None), (4, "You may use this license. No warranty. Or so.")], "doc_id long, text string")
    found = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.find_licences(table, known).collect()}
    # the remaining line of the first text is also a whole line
    assert found == {1: ("X", ["X"]), 2: (None, ["Y"]), 3: (None, []), 4: (None, [])}


def test_licences_are_found_below_a_title(spark):
    known = licences.known_licences(spark)
    terms = known.where("licence = 'MIT'").orderBy(F.length("text").desc()).first()["text"]
    table = spark.createDataFrame([
        (1, "The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n" + terms), (2, "\n My project's terms\n" + terms),
        (3, "A title\nand more\n" + terms)], "doc_id long, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.find_licences(table, known).collect()}
    assert found == {1: "MIT", 2: "MIT", 3: None}


def test_frequent_words_are_those_above_a_common_count(spark):
    table = spark.createDataFrame([(1, "a a a a b b b c c d"), (2, "a b c e"), (3, None)], "doc_id long, text string")
    for most, expected in [(1, "a"), (2, "ab"), (3, "abc"), (4, "abc"), (5, "abcde"), (0, "")]:
        assert sorted(transducer.frequent_words(table, definition("word_bpe_49k.json"), most)) == list(expected)


def test_every_label_is_learned(spark):
    rows = [(i, f"word{i % 450}x other{i % 450}y", f"l{i % 450}") for i in range(1800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(*language_id.labelled_sample(table, F.lit(True)))
    assert len(model.languages) == 450
    assert all(r["lang_pred"] in model.languages for r in language_id.identify_languages(table, model).collect())


@pytest.mark.parametrize("licence", ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"])
def test_full_licences_are_found_when_wrapped_anew(spark, licence):
    known = licences.known_licences(spark)
    full = max((r["text"] for r in known.where(F.col("licence") == licence).collect()), key=len)
    assert len(full) > 5000
    terms = full.split(licences.END_OF_TERMS)[0]
    table = spark.createDataFrame(
        [(width, "\n\n".join(textwrap.fill(p, width) for p in full.split("\n\n"))) for width in (50, 61, 100, 10_000)]
        + [(1, full), (2, terms), (3, full[:len(full) // 2])], "doc_id long, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.find_licences(table, known).collect()}
    assert found == {**dict.fromkeys((1, 2, 50, 61, 100, 10_000), licence), 3: None}


def test_lattice_sums_over_all_segmentations():
    pieces = lattice_lm.Pieces(definition("word_bpe_49k.json"))
    log_p = np.log(np.append(pieces.start, 0) / pieces.start.sum() + 1e-300)
    word = np.frombuffer(b"then", np.uint8).astype(np.uint64)[None]
    spans = {k: v[0] for k, v in pieces.spans(word).items() if v[0] < len(pieces.keys)}

    def total(at: int) -> float:
        return 1.0 if at == 4 else sum(np.exp(log_p[p]) * total(high) for (low, high), p in spans.items() if low == at)

    assert np.isclose(np.exp(lattice_lm.forward(pieces.spans(word), log_p, 1, 4)[4][0]), total(0))


def test_long_words_are_summed_over_all_segmentations(monkeypatch):
    monkeypatch.setattr(lattice_lm, "SEGMENT", 50)  # several segments in each word
    pieces = lattice_lm.Pieces(definition("word_bpe_49k.json"))
    with np.errstate(divide="ignore"):
        log_p = np.log(np.append(pieces.start, 0) / pieces.start.sum())
    words = [b"then", b"internationalisation" * 8, "これは一つの長い文です。".encode() * 4, b"https://example.org/some/long/path" * 3]
    scores, counts = [], 0
    for word in words:
        spans = pieces.spans(np.frombuffer(word, np.uint8).astype(np.uint64)[None])
        scores.append(lattice_lm.forward(spans, log_p, 1, len(word))[len(word)][0])
        counts += lattice_lm.expected_pieces(spans, log_p, np.ones(1), len(word))
    assert np.allclose(lattice_lm.word_scores(words, pieces, log_p), scores)
    assert np.allclose(lattice_lm.word_pieces(words, pieces, log_p), counts)


def test_text_scores_count_tokens(spark, docs, texts):
    scores, n = lattice_lm.score_texts(docs, F.col("doc_id") != 3, definition("word_bpe_49k.json"), run_dir(spark, "test-lm"))
    rows = {r["doc_id"]: r for r in scores.collect()}
    sizes = {i: len((t or "").encode().split()) + 1 for i, t in enumerate(texts)}
    assert {i: r["n_tokens"] for i, r in rows.items()} == sizes
    assert n == sum(sizes.values()) - sizes[3]
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows.values())


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    some = rng.normal(size=(300, 16))
    some[200:260] = some[0] + rng.normal(size=(60, 16)) * 0.1
    some[260:264] = some[1]
    rows = [(i, v.tolist()) for i, v in enumerate(some)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16)]
    return some / np.linalg.norm(some, axis=1)[:, None], spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")


def test_nearest_vectors_recall(vectors):
    known, table = vectors
    found = permutation_index.search(table, F.col("id") % 10 == 0).collect()
    near = known @ known.T
    np.fill_diagonal(near, -2)
    hits = 0
    for q in range(0, 300, 10):
        rows = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in rows], [near[q, r["vec_id"]] for r in rows])
        hits += len({r["vec_id"] for r in rows} & set(np.lexsort((np.arange(300), -near[q].round(12)))[:5].tolist()))
    assert hits >= 0.9 * 150


@pytest.mark.parametrize("size", [64, 256])
def test_recall_holds_in_many_dimensions(spark, size):
    some = np.random.default_rng(size).normal(size=(4000, size))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(some)] + [(5000, [1.0])], "vec_id long, embedding array<double>")
    rows = permutation_index.search(table, F.col("id") % 50 == 0).collect()
    known = some / np.linalg.norm(some, axis=1)[:, None]
    true = {(q, int(i)) for q in range(0, 4000, 50) for i in np.argsort(-(known @ known[q]))[1:6]}
    assert len(rows) == len(true) == 400
    assert len({(r["query_id"], r["vec_id"]) for r in rows} & true) >= 0.9 * len(true)


def test_many_near_copies_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "MOST_LINKS", 5000)
    rng = np.random.default_rng(6)
    some = np.concatenate([1 + 0.1 * rng.normal(size=(400, 8)), rng.normal(size=(300, 8))])
    known = some / np.linalg.norm(some, axis=1)[:, None]
    linked = known @ known.T >= 0.9
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(some)] + [(900, [1.0, 2.0])], "vec_id long, embedding array<double>")
    rows = {r["vec_id"]: r for r in neighbour_graph.near_duplicate_vectors(table, run_dir(spark, "test-copies")).collect()}
    assert [rows[i]["n_links"] for i in range(700)] == linked.sum(axis=1).tolist() and rows[900]["n_links"] == 0


def test_near_vectors_equal_brute_force(spark, vectors):
    known, table = vectors
    linked = known @ known.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = {r["vec_id"]: r for r in neighbour_graph.near_duplicate_vectors(table, run_dir(spark, "test-graph")).collect()}
    assert [rows[i]["n_links"] for i in range(300)] == linked.sum(axis=1).tolist()
    assert all(rows[i]["component_id"] == i and rows[i]["n_links"] == 0 and rows[i]["kept"] for i in range(1000, 1004))
    assert {rows[i]["component_id"] for i in range(200, 260)} == {0}


def test_links_across_many_shards_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "SHARD", 8)  # many shards for few vectors
    rng = np.random.default_rng(4)
    some = rng.normal(size=(600, 4))
    known = some / np.linalg.norm(some, axis=1)[:, None]
    linked = known @ known.T >= 0.9
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(some)], "vec_id long, embedding array<double>")
    rows = {r["vec_id"]: r for r in neighbour_graph.near_duplicate_vectors(table, run_dir(spark, "test-shards")).collect()}
    assert [rows[i]["n_links"] for i in range(600)] == linked.sum(axis=1).tolist()


@pytest.mark.parametrize("run", [
    lambda s, d: minhash.near_duplicates(d, run_dir(s, "test-empty")),
    lambda s, d: passages.remove_repeated_passages(d),
    lambda s, d: token_cache.count_tokens(d, definition("byte_bpe_50k.json"), run_dir(s, "test-empty")),
    lambda s, d: transducer.encode_and_decode(d, definition("word_bpe_49k.json")),
    lambda s, d: packing.assign_sequences(publish(packing.encode_pieces(d, definition("word_bpe_49k.json")), run_dir(s, "test-empty"))),
    lambda s, d: lattice_lm.score_texts(d, F.lit(True), definition("word_bpe_49k.json"), run_dir(s, "test-empty"))[0],
    lambda s, d: language_id.identify_languages(d, None),
    lambda s, d: licences.find_licences(d, licences.known_licences(s)),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark, spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_large_group_near_the_threshold_equals_brute_force(spark, monkeypatch, percent):
    """Copies of one text, each changed in its own places, so that many pairs lie just above or below."""
    monkeypatch.setattr(minhash, "BLOCK_SETS", 16)  # many blocks for few texts
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for copy in range(90):
        words = base[:rng.choice((150, 150, 135, 120))]
        for at in rng.sample(range(len(words)), rng.randint(1, 6)):
            words[at] = f"c{copy if copy % 3 else rng.randint(0, 9)}"
        texts.append(" ".join(words))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and minhash.similar_sets(texts[i], texts[j], 3, percent):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                    run_dir(spark, "test-blocks"), words=3, percent=percent)
    assert len(set(group)) > 3
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))
