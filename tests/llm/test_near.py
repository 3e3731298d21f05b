"""Near-duplicate texts and vectors against comparisons of all pairs."""

import math
import random
import re

import numpy as np

from welldex.llm.groups import unite
from welldex.llm.near_text import near_duplicates
from welldex.llm.near_vectors import in_parts, leaves, near_vectors, unit


def groups(ids, linked):
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_texts_link_by_exact_overlap(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    low = groups(list(sets), linked)
    for limit in (20_000, 2):
        found = near_duplicates(docs, width=3, percent=85, limit=limit).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
            i: (len(s), low[i], low[i] == i) for i, s in sets.items()}


def test_vectors_link_by_cosine_within_a_label(spark):
    rng = random.Random(1)
    centre = [rng.gauss(0, 1) for _ in range(16)]
    near = lambda s: [c + rng.gauss(0, s) for c in centre]
    vectors = [near(0.05) for _ in range(30)] + [near(0.3) for _ in range(40)] + [[rng.gauss(0, 1) for _ in centre] for _ in range(60)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + centre[1:], 1), (903, [None] + centre[1:], 1),
           (904, centre, None), (905, [], 1), (906, [float("inf")] + centre[1:], 0)]
    found = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    cos = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    linked = [(i, j) for i, v, a in rows for j, w, b in rows if i < j and a == b and cos(v, w) >= 0.93]
    low = groups([i for i, *_ in rows + odd], linked)
    count = {i: sum(i in pair for pair in linked) for i in low}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (count[i], low[i], low[i] == i) for i in low}


def test_vectors_of_every_length_are_linked(spark):
    rng = random.Random(6)
    rows = []
    for size, n in ((16, 40), (5, 12), (3, 2)):
        base = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(n // 2)]
        rows += base + [[x * 1.5 for x in v] for v in base]
    found = near_vectors(spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")).collect()
    cos = lambda a, b: len(a) == len(b) and sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    links = [(i, j) for i, v in enumerate(rows) for j, w in enumerate(rows) if i < j and cos(v, w) >= 0.93]
    low = groups(range(len(rows)), links)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (sum(i in p for p in links), low[i]) for i in low}


def test_links_beside_a_vector_with_many_copies(spark):
    rng = random.Random(2)
    draw = lambda: [rng.gauss(0, 1) for _ in range(16)]
    hot, pairs = draw(), []
    for _ in range(200):
        one = draw()
        pairs += [one, [x + rng.gauss(0, 0.02) for x in one]]
    vectors = pairs[::2] + [hot] * 2000 + pairs[1::2]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {i: (1999, 200) if 200 <= i < 2200 else (1, i % 2200 if i < 200 else i - 2200) for i in range(2400)}


def test_rows_that_no_direction_parts_are_compared_in_full():
    rng = np.random.default_rng(3)
    dense = rng.standard_normal(16) + 0.001 * rng.standard_normal((1500, 16))
    single = rng.standard_normal((100, 16))
    vectors = unit(np.concatenate([single, dense, single + 0.02 * rng.standard_normal((100, 16))]))
    root = np.arange(len(vectors))
    for rows, others in leaves(vectors, root.copy(), 64, 0.93, rng):
        i, j = np.nonzero(vectors[rows] @ vectors[others].T >= 0.93)
        unite(root, rows[i], others[j])
    assert root.tolist() == [*range(100), *[100] * 1500, *range(100)]


def test_parts_of_a_large_leaf_all_meet(spark):
    dealt = spark.createDataFrame([(k, i, [1.0]) for k, n in ((1, 9), (2, 3)) for i in range(n)], "key long, id long, vector array<double>")
    blocks = {}
    for r in in_parts(dealt, 3).collect():
        blocks.setdefault(r.block, []).append(r.id)
    for n in (9, 3):
        assert all(any(i in b and j in b for b in blocks.values()) for i in range(n) for j in range(i))
    assert sorted(blocks[2]) == [0, 1, 2] and max(map(len, blocks.values())) < 9


def test_empty_tables(spark, no_docs):
    assert near_duplicates(no_docs).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
