"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from welldex.llm.spelling import group_variants, text_words

WORDS = "word string, other int"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(occurrences, times):
    count = {w: n for w, n in Counter(w for w in occurrences if w is not None).items() if n >= 2}
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= times * count[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}


@pytest.mark.parametrize("frequent", [0, 2, 12, 1000])
def test_variants_equal_a_comparison_of_all_pairs(spark, frequent):
    rng = random.Random(9)
    # Invented words over few letters, so that many are one edit apart and share starts and ends.
    words = ["".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(250)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abc", ""]
    rows = [w for w in words for _ in range(int(rng.paretovariate(0.5)) % 500 + 1)] + [None] * 3
    rng.shuffle(rows)
    got = group_variants(spark.createDataFrame([(w, 1) for w in rows], WORDS).repartition(3), times=3, frequent=frequent)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()} == plain(rows, 3)
    assert any(r[1] != r[0] and r[0] for r in plain(rows, 3).values())  # some chains are longer than a step


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], WORDS)).count() == 0


def test_words_of_texts(spark):
    rows = [(1, "Élan-VITALES früheres, früheres2 x÷yabcde"), (2, None), (3, ""), (4, "short")]
    got = text_words(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, "früheres"), (1, "früheres"), (1, "vitales"), (1, "x÷yabcde")]
