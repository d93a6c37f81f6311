"""Whitening, personal data and ranked search against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskbook.llm import personal, queries, search, whitening
from tests.llm.test_corpus import DOCS, odd_docs, prose


@pytest.mark.parametrize("equal", [0, 3])
def test_eigenvectors_match_numpy(equal):
    """Random covariances, one with several equal leading eigenvalues."""
    rng = np.random.default_rng(equal)
    basis = np.linalg.qr(rng.standard_normal((24, 24)))[0]
    values = np.sort(rng.random(24) * 9)[::-1]
    values[:equal] = 10
    matrix = basis * values @ basis.T
    diagonal, off, rotation = whitening.tridiagonal(matrix)
    assert np.allclose(rotation.T @ matrix @ rotation, np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1))
    found = whitening.leading_eigenvalues(diagonal, off, 6)
    assert np.allclose(found, values[:6], rtol=1e-12)
    axes = rotation @ whitening.eigenvectors(diagonal, off, found)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-10) and np.allclose(axes.T @ axes, np.eye(6), atol=1e-12)


def test_whitened_embeddings_match_numpy(spark, tmp_path):
    """Made-up vectors with nulls, odd entries, another length and repeated rows among them."""
    rng = np.random.default_rng(1)
    good = [(i, [float(x) for x in rng.standard_normal(12) * range(1, 13)]) for i in range(300)]
    good += good[:5]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] + [0.0] * 11), (904, [1.0] * 3), (905, [])]
    spark.createDataFrame(good + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(np.array([v for _, v in good], np.float32).astype(float) * 1024) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 8 * len(good) and found.n.eq(len(good)).all() and found.identity_error.max() < 1e-9
    wide = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = ((x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))[:300]
    assert np.allclose(np.abs(wide), np.abs(expected), atol=1e-6)
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:8] / values.sum())
    n, sums = len(good), [int(s) for s in x.sum(axis=0)]
    exact = {i: sum((n * int(a) - s) ** 2 for a, s in zip(row, sums)) for (i, _), row in zip(good, x)}
    assert dict(zip(found.vec_id, found.deviation)) == exact


def test_whitening_of_constant_and_missing_vectors(spark):
    rows = spark.createDataFrame([(1, [2.0, 3.0])] * 3, "vec_id long, embedding array<double>")
    fit = whitening.fit_whitening(rows, 8)
    assert fit.rows == 3 and len(fit.variances) == 0
    assert [r.whitened for r in whitening.whiten(rows, fit).collect()] == [[]] * 3
    assert whitening.fit_whitening(whitening.usable(rows.limit(0)), 8) is None


def plain_search(docs: list[tuple], items: list[tuple], count: int) -> list[tuple]:
    """All scores, one document at a time."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    counted = [(i, Counter(w.translate(lower) for w in term.findall(t or ""))) for i, t in docs]
    full = [c for _, c in counted if c]
    total, found = sum(sum(c.values()) for c in full), []
    for item, text in items:
        scores = []
        for i, held in counted:
            m, score = 10 + 90 * sum(held.values()) * len(full) // max(total, 1), 0
            for t in {w.translate(lower) for w in term.findall(text or "")} & held.keys():
                df = sum(t in c for c in full)
                weight = math.floor(1000 * math.log((2 * len(full) + 2) / (2 * df + 1)))
                score += weight * (10**9 * held[t] // (1000 * held[t] + 8 * m))
            scores.append((-score, i is not None, i, score))
        best = sorted(s for s in scores if s[3] > 0)[:count]
        found += [(item, rank + 1, s[2], s[3]) for rank, s in enumerate(best)]
    return found


@pytest.mark.parametrize("index_docs", [4, 20_000])
def test_search_matches_scoring_everything(spark, monkeypatch, index_docs):
    """Made-up documents, many of them equal, searched for by parts of them and by odd items."""
    monkeypatch.setattr(search, "INDEX_DOCS", index_docs)
    rng = random.Random(7)
    docs = [(i, t) for i, t in odd_docs() if i is not None] + [(100 + i, " ".join(prose(rng.randrange(9), 4) for _ in range(rng.randrange(1, 30)))) for i in range(150)]
    docs += [(300 + i, docs[3][1]) for i in range(15)] + [(None, "Größe ÄÖ x_y Z9z")]
    items = [(i, prose(i, 12)) for i in range(9)] + [(20, None), (21, ""), (22, "größe ÄÖ z9Z."), (23, "unheardof"), (24, docs[3][1])]
    found = search.search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(docs, items, 10), key=str)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search.search(docs.limit(0), items).collect() == []
    assert search.search(docs, items.limit(0)).collect() == []


def test_pair_bounds_are_tighter_and_never_too_low():
    rng = np.random.default_rng(3)
    postings = {}
    for t in range(12):
        places = np.sort(rng.choice(400, 90, replace=False))
        postings[t] = (places, rng.integers(1, 100, 90))
    index = search.PairBoundIndex(400, postings)
    scores = np.zeros(400, int)
    for places, impacts in postings.values():
        scores[places] += impacts
    bound = index.prefix_bounds(list(range(12)))[-1]
    assert scores.max() <= bound < sum(index.bounds.values())
    places, best = index.best(list(range(12)), 5)
    assert sorted(best)[-5:] == sorted(scores)[-5:]


def plain_spans(text: str) -> list[tuple]:
    """The patterns as they are written, with their conditions."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and personal.luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
    }
    return [(k, *m.span()) for k, (p, keep) in rules.items() for m in re.finditer(p, text) if keep(m[0])]


def test_pattern_spans_match_the_patterns():
    """Made-up strings of the characters that personal data are made of."""
    rng = random.Random(11)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "a", "b.c", "x@y.zz", "1", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "+44 20 7946", "0", "é"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert personal.pattern_spans(text) == plain_spans(text), text


def test_personal_data_of_a_table(spark):
    """Made-up people: the model finds what the patterns miss and leaves other numbers alone."""
    rng = random.Random(2)
    number = lambda n: "".join(str(rng.randrange(10)) for _ in range(n))
    rows = []
    for i in range(240):
        said = [f"+1 ({number(3)}) 555-{number(4)}", f"jo.{number(2)}@mail{number(1)}.example.com", f"{rng.randrange(9, 255)}.{number(2)}.10.1", "version 3.0", f"in {number(4)}"][i % 5]
        rows.append((i, f"{prose(i, 9)} {said} {prose(i + 500, 9)}"))
    rows += [(900, "Call (212) 555-0199 today"), (901, None), (902, ""), (903, "+1 (212) 555-0199 10.20.30.40"), (904, "z" * 100_000 + "7" * 50_000), (904, "z" * 100_000 + "7" * 50_000)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], f"{DOCS}, base string")
    found = personal.find_personal_data(docs, personal.fit_segments(docs)).collect()
    spans = {r.doc_id: [(s.kind, r.text[s.start : s.end], s.by_pattern) for s in r.spans] for r in found}
    assert len(found) == len(rows) and found[0].base == "mine"
    for i, text in rows[:240]:
        assert [s[:2] for s in spans[i]] == [(k, text[a:b]) for k, a, b in plain_spans(text)]
    assert spans[900] == [("phone", "(212) 555-0199", False)]
    assert ("phone", "+1 (212) 555-0199", False) in spans[903]
    assert spans[901] == spans[902] == spans[904] == []


def test_division_into_segments_is_the_best_one():
    """The dynamic programme against trying every division of a short text."""
    model = personal.SegmentModel()
    segments = personal.Segments("+1 22 a@3", 0, 9)
    rng = np.random.default_rng(4)
    for _, features in (s for ending in segments.ends for s in ending):
        for f in features:
            model.weights.setdefault(f, rng.standard_normal(4))
    model.follows = rng.standard_normal((5, 5))

    def best(j: int, y: int) -> float:
        if j == 0:
            return 0.0 if y == 0 else -math.inf
        return max(
            max(best(i, p) + model.follows[p, y] for p in range(5)) + score[y] - personal.LEAST_MARGIN * (y > 0)
            for i, score, _ in arcs[j] if score[y] > -math.inf
        ) if any(score[y] > -math.inf for _, score, _ in arcs[j]) else -math.inf

    arcs = model.arcs(segments)
    last = len(segments.places) - 1
    spans = model.decode(segments)
    number = {p: k for k, p in enumerate(segments.places)}
    ends = {number[b]: (number[a], personal.KINDS.index(k) + 1) for k, a, b in spans}
    j, path = last, []
    while j:
        i, y = ends.get(j, (j - 1, 0))
        path.append((i, j, y))
        j = i
    total, previous = 0.0, 0
    for i, j, y in reversed(path):
        total += model.follows[previous, y] + next(s[y] for a, s, _ in arcs[j] if a == i and s[y] > -math.inf) - personal.LEAST_MARGIN * (y > 0)
        previous = y
    assert math.isclose(total, max(best(last, y) for y in range(5)))
