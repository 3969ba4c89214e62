"""Whitening and near-duplicates of vectors, and the tree of conversations, against plain computations."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from mercato.llm import prefix_trie, similar_vectors, whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, links int, home string"


def test_whitening(spark):
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) * 500 + 100_000).astype(int)
    rows[:, 3] = rows[:, 0] * 2  # one direction without variance of its own
    rows[5, 5:] = 0
    vectors = [(i, r.tolist(), "clash") for i, r in enumerate(rows)]
    vectors[5] = (5, rows[5, :5].tolist(), "clash")
    odd = [(900, None, None), (901, [1, None], None)]
    frame = spark.createDataFrame(vectors + vectors[:1] + odd, "vec_id bigint, vector array<bigint>, component string")
    got = whitening.whiten(frame).toPandas()
    used = np.r_[rows, rows[:1]]
    values, axes = np.linalg.eigh(np.cov(used.T, bias=True))
    values, axes = values[::-1][:6], axes[:, ::-1][:, :6]
    assert len(got) == 301 * 6 and set(got.n) == {301} and got.identity_error.max() < 1e-6
    for (vec, component), row in got.drop_duplicates().set_index(["vec_id", "component"]).iterrows():
        expected = (rows[vec] - used.mean(axis=0)) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-6)
        assert row.explained == pytest.approx(values[component - 1] / np.cov(used.T, bias=True).trace())
        assert row.deviation == ((301 * rows[vec] - used.sum(axis=0)) ** 2).sum()


def test_whitening_without_variance(spark):
    schema = "vec_id bigint, vector array<bigint>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [3, 4]), (2, [3, 4])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0


def brute_force(rows, similarity):
    links, root = [0] * len(rows), list(range(len(rows)))
    unit = [None if v is None or not v or label is None or None in v or not np.isfinite(v).all() or not np.any(v)
            else np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for _, v, label, *_ in rows]
    for i in range(len(rows)):
        for j in range(i):
            if unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) \
                    and unit[i] @ unit[j] >= similarity:
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((rows[i][0], links[i], least[root[i]], rows[i][0] == least[root[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("size, cell, held", [(3, 20, 2048), (3, 20, 7), (4, 1000, 2048), (12, 30, 16)])
def test_similar_vectors(spark, monkeypatch, size, cell, held):
    """Few dimensions put many pairs near the limit and near the borders of cells."""
    monkeypatch.setattr(similar_vectors, "HELD", held)
    monkeypatch.setattr(similar_vectors, "PASSING", 5 * held)
    rng = np.random.default_rng(size + held)
    loose = rng.normal(size=(250, size))
    crowd = rng.normal(size=size) + rng.normal(size=(120, size)) * 0.12
    rows = [(i, v.tolist(), int(i % 7 > 0), 5, "clash") for i, v in enumerate(np.r_[loose, crowd])]
    rows += [(1000 + i, rows[i][1], rows[i][2], 5, "clash") for i in (3, 3, 260, 261)] + [rows[300]]
    rows += [(2000, None, 1, 5, ""), (2001, [], 1, 5, ""), (2002, [0.0] * size, 1, 5, ""), (2003, [float("nan")] * size, 1, 5, ""),
             (2004, [None] * size, 1, 5, ""), (2005, rows[0][1], None, 5, ""), (2006, rows[1][1][:2], 1, 5, "")]
    got = similar_vectors.linked_vectors(spark.createDataFrame(rows, VECTORS), cell=cell)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, similar_vectors.SIMILARITY)


def test_no_vectors(spark):
    assert similar_vectors.linked_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_trie_finds_where_paths_leave():
    rng = random.Random(4)
    trie, seen = prefix_trie.ZFastTrie(), []
    for i in range(600):
        path = [None]
        for _ in range(rng.choice([0, 1, 3, 8, 40])):
            path.append((path[-1], rng.random() < 0.15))
        _, depth = trie.exit_node(path)
        common = [next((d for d, (a, b) in enumerate(zip(path, other)) if a != b), min(len(path), len(other))) - 1 for other in seen]
        assert depth == max(common, default=0)
        trie.insert(path, i)
        seen.append(path)
    nodes = trie.add_up()
    assert trie.root.members == 600 and trie.root.least == 0
    assert len(nodes) <= 2 * 600 and sum(n.end - n.start for n in nodes) == len({id_ for p in seen for id_ in map(repr, p[1:])})


@pytest.mark.parametrize("batch", [500_000, 30])
def test_prefix_tree(spark, monkeypatch, batch):
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", batch)
    rng = random.Random(8)
    # made-up turns
    talks = {i: [(rng.choice(["user", None]), rng.choice(["a b", "a", None, "a b c "])) for _ in range(rng.choice([1, 2, 5, 9]))] for i in range(80)}
    talks |= {100: talks[3], 101: talks[3], 102: talks[3] + [("user", "word " * 5000)], 1000: talks[3]}
    rows = [(i, n if n else None, role, text, 1) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id int, turn int, role string, text string, depth int")
    frame = prefix_trie.gathered(turns).unionByName(spark.createDataFrame([(500, [])], "conv_id bigint, turns array<struct<role:string,text:string>>"))
    got = sorted(map(tuple, prefix_trie.prefix_tree(frame).collect()), key=str)

    paths = {i: tuple((r or "", t or "") for r, t in talk) for i, talk in [*talks.items(), (500, [])]}
    members, below, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for i in sorted(paths):
        ends[paths[i]].append(str(i))
        for d in range(len(paths[i]) + 1):
            members[paths[i][:d]].append(i)
            if d:
                below[paths[i][:d - 1]].add(paths[i][:d])
    leaves, saved, expected = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        saved[node] = sum(saved[k] for k in below[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        expected.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below[node]),
                         leaves[node], saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    assert got == sorted(expected, key=str)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert prefix_trie.prefix_tree(prefix_trie.gathered(turns)).count() == 0
