"""The jobs over the ``documents`` table and the stages of the corpus pipeline.

The jobs run over given documents and are compared with the tokenizers library or with
plain Python.  The documents of the pipeline tests are made up.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log10
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelkit.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = queries.SCHEMAS["documents"]


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts(spark, sf0001) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in queries.read_table(spark, sf0001, "documents").collect()}


def found(rows, *columns: str) -> dict:
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in rows.collect()}


def test_token_counts(spark, sf0001, texts):
    known = tokenizer("byte_bpe_50k.json")
    n = {i: len(known.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert found(queries.token_counts(spark, sf0001), "n_bytes", "n_tokens", "over_limit") == {
        i: (len(t.encode()), n[i], n[i] > 1024) for i, t in texts.items()}


def test_bpe_round_trip(spark, sf0001, texts):
    known = tokenizer("word_bpe_49k.json")
    ids = {i: known.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert found(queries.bpe_round_trip(spark, sf0001), "n_tokens", "ids_sha256", "decoded_sha256") == {
        i: (len(x), digest(" ".join(map(str, x))), digest(known.decode(x, skip_special_tokens=False)))
        for i, x in ids.items()}


def test_packed_sequences(spark, sf0001, texts):
    known, expected = tokenizer("word_bpe_49k.json"), {}
    for i, t in texts.items():
        ids = np.array([*known.encode(t, add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start:start + 2048]
            expected[i, piece] = (start, len(part), crc32(part.tobytes()))
    rows = queries.packed_sequences(spark, sf0001).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    check_places(rows)


def check_places(rows) -> None:
    """Every sequence is gapless from 0 and not too long."""
    ends: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048


def test_repeated_passages(spark, sf0001, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    windows = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    expected = {}
    for doc, w in words.items():
        gone = {i + j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(35)}
        expected[doc] = (len(w), len(gone), digest(" ".join(x for i, x in enumerate(w) if i not in gone)))
    assert found(queries.repeated_passages(spark, sf0001), "n_words", "n_removed", "kept_sha256") == expected


def test_text_scores_start_from_word_counts(spark, sf0001, texts):
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts.items()}
    held = {i: crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(t for i, x in tokens.items() if not held[i] for t in x)
    total = sum(counts.values())
    rows = found(queries.text_scores(spark, sf0001), "held_out", "n_tokens", "n_known", "train_tokens", "base_score")
    for i, x in tokens.items():
        base = sum(log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in x)
        assert rows[i] == (held[i], len(x), sum(t in counts for t in x), total, pytest.approx(base))


def test_languages_of_held_out_documents(spark, sf001):
    labels = {r["doc_id"]: r["lang"] for r in queries.read_table(spark, sf001, "documents").collect() if r["lang"]}
    rows = [r for r in queries.languages(spark, sf001).collect()
            if r["held_out"] and r["doc_id"] in labels and r["lang_pred"] != "und"]
    assert all(crc32(str(r["doc_id"]).encode()) % 4 == 2 and 0 <= r["score"] <= 1 for r in rows)
    assert sum(labels[r["doc_id"]] == r["lang_pred"] for r in rows) >= 0.97 * len(rows) > 100


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Two invented languages; near copies 100 to 104, a passage in 200 and 201, and rows without letters."""
    rng = random.Random(5)
    syllables = {"aa": ["the", "ing", "er", "st", "ow"], "bb": ["que", "ção", "os", "ar", "im"]}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(syllables[lang], k=4)) for _ in range(n))

    copied, passage = text("aa", 300), text("bb", 60)
    near = [(100 + i, copied if i < 2 else f"{copied} end{i}", "aa") for i in range(5)]
    shared = [(200, f"{text('bb', 80)} {passage}", "bb"), (201, f"{passage} {text('bb', 90)}", None)]
    odd = [(300, None, "aa"), (301, "", None), (302, "12 + 30 = 42", "bb")]
    plain = [(i, text(lang, 40 + i), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    return [(i, t, lang, "made up", len(t or "")) for i, t, lang in (*plain, *near, *shared, *odd)]


def test_pipeline_stages(spark, corpus):
    given = {r[0]: r[1] for r in corpus}
    docs = spark.createDataFrame(corpus, DOCUMENTS)
    named = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in named.collect()} == {i: t for i, t in given.items() if i < 300}

    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {r["doc_id"] for r in single.collect()} == set(given) - {101, 102, 103, 104}

    cut = corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id not between 101 and 104"), "")
    rows = {r["doc_id"]: r for r in cut.collect()}
    assert rows[200]["text"].split() == given[200].split()[:80]
    assert rows[201]["text"].split() == given[201].split()[60:]
    assert all(r["text"] == given[i] for i, r in rows.items() if i not in (200, 201))
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values() if r["text"] is not None)
    assert named.columns == single.columns == cut.columns == docs.columns

    known, pieces = tokenizer("word_bpe_49k.json"), defaultdict(bytes)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        pieces[r["doc_id"]] += bytes(r["ids"])
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in pieces.items()} == {
        i: [*known.encode(t or "", add_special_tokens=False).ids, 0] for i, t in given.items()}
    check_places(packed)


def test_pipeline_packs_what_every_stage_kept(spark, corpus, tmp_path):
    repeated = [*corpus, corpus[0]]   # a repeated row is a copy like any other
    spark.createDataFrame(repeated, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == {r[0] for r in corpus} - {101, 102, 103, 104, 300, 301, 302}
