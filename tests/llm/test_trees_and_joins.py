"""The similarity join, the tree of conversation openings and whitening against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from repolens.llm import conversation_tree, overlap_join, whitening

DOCS = "doc_id long, text string, n long, component_id string"  # two columns named like results


def _groups(rows, words, percent):
    """Group sizes and smallest ids by comparing all pairs."""
    sets = {}
    for key, text in rows:
        found = (text or "").lower().split()
        sets[key] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {key: new if g == old else g for key, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    rows = [(-1, None), (0, "  \n"), (1, "one two"), (2, "ONE\ttwo "), (3, "one two three four five six")]
    for i in range(10, 90):  # a common passage with own words around it: some pairs similar, some not
        own = [f"w{rng.randint(0, 99)}" for _ in range(rng.randint(0, 18))]
        rows.append((i, " ".join(own + passage)))
    for i in range(100, 160):  # one text after another, each with a word changed
        words = rows[-1][1].split() if i > 100 else [f"c{k}" for k in range(120)]
        words[rng.randrange(len(words))] = f"x{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], DOCS)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in overlap_join.similar_documents(docs).collect()}
    expected = _groups(rows, 5, 80)
    assert got == expected
    assert 20 < len({group for _, group in expected.values()}) < len(rows)


def test_similar_documents_on_odd_rows(spark):
    rows = [(5, "a b c d e f", 1, "x"), (5, "a b c d e f", 1, "x"), (None, "a b c d e f", 1, "x"), (None, "alone", 1, "x"), (6, "", 1, "x")]
    got = sorted(map(tuple, overlap_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()), key=repr)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (6, 0, 6)], key=repr)
    assert overlap_join.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


TURNS = "conv_id long, turn long, role string, text string, depth string"


def _tree(rows):
    """Every opening's node, from lists of all members."""
    talks = defaultdict(list)
    for key, turn, role, text, _ in rows:
        talks[key].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {key: tuple(t[2:] for t in sorted(turns)) for key, turns in talks.items()}
    members = defaultdict(list)
    for key in sorted(talks):
        for depth in range(len(talks[key]) + 1):
            members[talks[key][:depth]].append(key)
    children = Counter(opening[:-1] for opening in members if opening)
    nodes = []
    for top, ids in members.items():
        below = [o for o in members if o[: len(top)] == top]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        ends = ",".join(str(key) for key in ids if talks[key] == top)
        nodes.append((
            ids[0], len(top), members[top[:-1]][0] if top else None, len(ids), children[top],
            sum(not children[o] for o in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(nodes, key=repr)


@pytest.mark.parametrize("container_size", [1, 5, 1000])
def test_openings_match_brute_force(spark, container_size):
    rng = random.Random(4)
    rows = [  # made-up turns with few different texts, so that openings are shared
        (key, turn, rng.choice(["user", None]), rng.choice(["hi", "héllo \U0001f642", None]), "x")
        for key in range(-5, 60) for turn in [None, *range(rng.randint(0, 6))]
    ]
    rows += [(100 + i, turn, "user", "same", "x") for i in range(30) for turn in range(12)]
    rows += rows[:3]
    openings = conversation_tree.gather_turns(spark.createDataFrame(rows, TURNS))
    got = conversation_tree.opening_tree(openings, container_size).collect()
    assert sorted(map(tuple, got), key=repr) == _tree(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    schema = "conv_id long, turns array<struct<role: string, text: string>>"
    root = conversation_tree.opening_tree(spark.createDataFrame([(10, []), (9, [])], schema)).collect()
    assert [tuple(r) for r in root] == [(9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())]
    assert conversation_tree.opening_tree(spark.createDataFrame([], schema)).count() == 0


VECTORS = "vec_id long, embedding array<float>, n string"


def test_whitening_matches_an_eigenvalue_solver(spark):
    rng = np.random.default_rng(5)
    matrix = (rng.normal(size=(300, 12)) * np.linspace(3, 0.1, 12)).astype(np.float32)
    matrix[:150] = matrix[0]  # copies count once
    rows = [(i, v, "x") for i, v in enumerate(matrix.tolist())]
    odd = [(900, None, "x"), (901, [1.0, None] * 6, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, "x"), (904, [1.0], "x"), (905, [], "x")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, VECTORS)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(matrix.astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - sums / n) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = got["whitened"].to_numpy().reshape(-1, 4)
    assert got["vec_id"].tolist() == np.repeat(np.arange(300), 4).tolist() and set(got["n"]) == {n}
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert (got["deviation"].to_numpy()[::4] == ((n * x - sums) ** 2).sum(1)).all()
    assert np.allclose(got["explained"].to_numpy()[:4], values[:-5:-1] / values.sum()) and got["identity_error"].max() < 1e-9


def test_whitening_without_variance_has_no_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25], "x"), (2, [0.5, 0.25], "x")], VECTORS)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("kind", ["random", "rank deficient", "equal values", "graded"])
def test_bidiagonal_solver(kind):
    a = np.random.default_rng(6).normal(size=(30, 30))
    if kind == "rank deficient":
        a[:, -5:] = a[:, :5]
    elif kind == "equal values":
        a = np.linalg.qr(a)[0] * 4
    elif kind == "graded":
        a *= 10.0 ** -np.arange(30)
    diagonal, upper, right = whitening.bidiagonal(a)
    assert np.allclose(right.T @ right, np.eye(30), atol=1e-12)
    squares = whitening.squared_singular_values(diagonal, upper)
    assert np.allclose(squares, np.linalg.svd(a)[1] ** 2, rtol=1e-10, atol=1e-14 * squares[0])
    vectors = right @ whitening._twisted_vectors(diagonal, upper, squares[:4])
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert np.allclose(a.T @ (a @ vectors), vectors * squares[:4], atol=1e-12 * squares[0])
