"""URL verdicts, ranked lexical search and whitening against brute force, with odd rows.

All pages, texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelkit.llm import exact_spectrum, link_trust, norm_buckets, whitening
from panelkit.session import run_dir

RULES = [("good.org/", "allow"), ("bad.net/", "block"), ("good.org/ads/", "block"), ("www.good.org/ads/ok/", "allow")]


def page(host: str, *targets: str, path: str = "/") -> tuple[str, str]:
    links = "".join(f'<a class=x HREF = "http://{t}/p?q">x</a>' for t in targets)
    return f"https://{host}{path}", f"<html>{links}<a href='/own'>y</a><a href=https://{host}/z>z</a></html>"


def test_rules_hosts_and_paths(spark):
    urls = ["http://WWW.Good.org/ads/ok/1?x", "http://good.org/ads/", "http://xgood.org/", "https://a.b.bad.net/x#y", "http://bad.net",
            "http://bad.net?a=/b", "ftp://É.bad.net:80/p//q", "no scheme bad.net/", "", None, "http://good.org/ads?://bad.net/", "a://b://c/"]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in link_trust.judge_urls(pages, RULES, run_dir(spark, "t")).collect()}
    assert got == {
        0: ("www.good.org", "/ads/ok/1", "www.good.org/ads/ok/", "allow"), 1: ("good.org", "/ads/", "good.org/ads/", "block"),
        2: ("xgood.org", "/", None, "allow"), 3: ("a.b.bad.net", "/x", "bad.net/", "block"), 4: ("bad.net", "", None, "allow"),
        5: ("bad.net", "", None, "allow"), 6: ("É.bad.net:80", "/p//q", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("", "", None, "allow"), 10: ("good.org", "/ads", "good.org/", "allow"), 11: ("b:", "//c/", None, "allow")}


def test_trust_and_distrust_follow_the_links(spark):
    pages = [page("good.org", "friend.io", "friend.io", "shop.io"), page("friend.io", "shop.io"), page("farm.io", "bad.net", "bad.net", "good.org"),
             page("ring.io", "farm.io"), page("bad.net", "farm.io"), page("shop.io"), page("alone.io"), page("farm.io", "BAD.net", path="/2")]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.host: r for r in link_trust.judge_urls(frame, RULES, run_dir(spark, "t")).collect()}
    hosts = ["good.org", "friend.io", "shop.io", "farm.io", "ring.io", "bad.net", "alone.io"]
    links = {("good.org", "friend.io"): 2, ("good.org", "shop.io"): 1, ("friend.io", "shop.io"): 1, ("farm.io", "bad.net"): 3,
             ("farm.io", "good.org"): 1, ("ring.io", "farm.io"): 1, ("bad.net", "farm.io"): 1}
    A = np.array([[links.get((a, b), 0) for b in hosts] for a in hosts], float)
    for kind, way, seed in (("trust", A, "good.org"), ("distrust", A.T, "bad.net")):
        out = way / np.maximum(way.sum(axis=1, keepdims=True), 1)
        exact = np.linalg.solve(np.eye(len(hosts)) - 0.85 * out.T, np.array([h == seed for h in hosts], float))
        assert [got[h][kind] for h in hosts] == pytest.approx(exact, abs=0.07)  # what is left on its way at the end
    assert {h: got[h].verdict for h in hosts} == {
        "good.org": "allow", "friend.io": "allow", "shop.io": "allow", "farm.io": "block", "ring.io": "block", "bad.net": "block", "alone.io": "allow"}


def test_no_pages_no_verdicts(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert link_trust.judge_urls(empty, RULES, run_dir(spark, "t")).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_ranks(docs, queries, top):
    def count(text):
        return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))

    rows = [(i, count(t)) for i, t in docs]
    sizes = [sum(c.values()) for _, c in rows]
    n, total, df = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in rows for t in c)
    out = []
    for item, text in queries:
        scored = []
        for (doc, c), size in zip(rows, sizes, strict=True):
            m = 50 + 50 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in count(text) if t in c)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, r + 1, doc, -score) for r, (score, doc) in enumerate(sorted(scored)[:top])]
    return out


def test_ranks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(norm_buckets, "BLOCK_TERMS", 25)  # several passes
    rng = random.Random(5)
    words = ["".join(rng.choices("abcÄß9", k=rng.randint(1, 4))) for _ in range(150)]

    def text(k):
        return "".join(w + rng.choice([" ", ", ", "\n", "_"]) for w in rng.choices(words, [1 / (i + 1) for i in range(150)], k=k))

    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(300)]
    docs += [(1000 + i, docs[0][1].upper()) for i in range(80)] + [(900, None), (901, ""), (None, docs[1][1]), (902, " -- "), (5, text(20))]
    queries = [(i, text(k)) for i, k in enumerate([1, 3, 12, 30, 60])] + [(7, docs[0][1]), (8, "unknownterm"), (9, None), (None, docs[3][1])]
    frame = spark.createDataFrame([(i, t, 0.0, "x") for i, t in docs], "doc_id long, text string, length double, terms string")
    asked = spark.createDataFrame([*queries, queries[2]], "item_id long, text string")
    got = norm_buckets.rank_documents(frame.repartition(5), asked, run_dir(spark, "t"), top=12).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, brute_ranks(docs, queries, 12)))


def test_no_documents_or_queries_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for d, q in ((docs.limit(0), asked), (docs, asked.limit(0))):
        assert norm_buckets.rank_documents(d, q, run_dir(spark, "t")).count() == 0


def test_characteristic_polynomial_and_roots():
    rng = np.random.default_rng(2)
    for d in (1, 2, 7):
        B = rng.integers(-9, 9, (d + 2, d))
        matrix = (B.T @ B).astype(object)
        if d == 7:
            matrix[3] = matrix[:, 3] = 0  # a reduction without a pivot
        primes = exact_spectrum.primes_below(1 << 31, exact_spectrum.coefficient_bits(matrix) // 30 + 1)
        polynomial = exact_spectrum.combine_residues({p: exact_spectrum.polynomial_modulo(matrix, p) for p in primes})
        # the same by the recurrence of Faddeev and LeVerrier, in whole numbers
        expected, M = [1], np.zeros((d, d), dtype=object)
        for k in range(1, d + 1):
            M = matrix @ M + np.eye(d, dtype=int).astype(object) * expected[-1]
            expected.append(-int(np.trace(matrix @ M)) // k)
        assert polynomial == expected
        values = np.linalg.eigvalsh(matrix.astype(float))[::-1]
        roots = [exact_spectrum.root_of_rank(polynomial, k + 1)[0] / 2**exact_spectrum.BITS for k in range(d)]
        assert roots == pytest.approx(values, abs=1e-9 * max(values))
    assert exact_spectrum.primes_below(30, 4) == [29, 23, 19, 17]


def whitened(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int, id int")
    return whitening.whiten(frame.repartition(3), run_dir(spark, "t"), **options)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 5
    data[:, 5] = data[:, 4]  # one direction without variance
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(data)]
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e30] * 6]
    table, fit = whitened(spark, [*rows, *((1000 + i, v, 1, 2) for i, v in enumerate(odd))])
    got = {r.id: r for r in table.collect()}
    assert set(got) == set(range(400)) and fit["n"] == 400 and fit["identity_error"] < 1e-9
    x = np.floor(64 * data.astype(np.float32).astype(float)).astype(np.int64)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:5]
    expected = (x - x.mean(axis=0)) @ basis[:, order] / np.sqrt(values[order])
    w = np.array([got[i].whitened for i in range(400)])
    assert w.shape == (400, 5) and np.allclose(w * np.sign((w * expected).sum(axis=0)), expected, atol=1e-8)
    assert fit["explained"] == pytest.approx(values[order] / values.sum())
    assert [got[i].deviation for i in range(400)] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_of_equal_variances_and_large_entries(spark):
    corners = list(itertools.product([-1e9, 1e9], repeat=3))
    table, fit = whitened(spark, [(i, list(v), 0, 0) for i, v in enumerate(corners)])
    assert fit["identity_error"] < 1e-9 and fit["explained"] == pytest.approx([1 / 3] * 3)
    rows = table.collect()
    assert len(rows) == 8 and all(np.linalg.norm(r.whitened) == pytest.approx(math.sqrt(3)) for r in rows)
    assert all(r.deviation is None for r in rows)  # beyond 64 bits


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0], 0, 0)], [(1, [1.0, 2.0], 0, 0)] * 3):
        table, fit = whitened(spark, rows)
        assert fit["explained"] == [] and all(list(r.whitened) == [] for r in table.collect())
