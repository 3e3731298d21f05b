"""The compression classifier on invented texts of two kinds."""

import random

from welldex.llm.compression import fit, score

SCHEMA = "doc_id int, text string, score string, difference int"


def texts(n, seed):
    """Made-up prose, and the same kind of prose with marks after its words."""
    rng = random.Random(seed)
    words = ["".join(random.Random(k).choices("abcdefghij", k=3 + k % 6)) for k in range(300)]
    for i in range(n):
        good = rng.random() < 0.7
        yield i, good, " ".join(rng.choice(words) + ("" if good else rng.choice(("***", "$$$", "&&&"))) for _ in range(rng.randint(5, 300)))


def test_texts_held_out_are_told_apart(spark):
    rows = list(texts(600, 1))
    docs = spark.createDataFrame([(i, t, "old", 1) for i, _, t in rows] + [(1000, None, "", 0), (1001, "", "", 0), (1002, "x" * 3_000_000, "", 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(g)) for i, g, _ in rows if i % 4 != 2] + [(None, 1), (5000, 0), (3, None)], "doc_id int, quality int")
    model = fit(docs.repartition(4), labels)
    found = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert len(found) == len(rows) + 3 and all(0 <= s <= 1 for s in found.values())
    assert found[1000] == found[1001]
    held_out = [(found[i], g) for i, g, _ in rows if i % 4 == 2]
    assert sum((s >= 0.7) == g for s, g in held_out) > 0.97 * len(held_out)
    assert fit(docs.repartition(2), labels) == model  # the same rows give the same model


def test_without_labels_of_both_kinds_nothing_is_decided(spark):
    docs = spark.createDataFrame([(1, "some text", "", 0), (2, None, "", 0)], SCHEMA)
    for rows in ([], [(1, 1), (2, 1)], [(1, 1), (2, 0)]):
        model = fit(docs, spark.createDataFrame(rows, "doc_id int, quality int"))
        assert model is None and [r.score for r in score(docs, model).collect()] == [0.5, 0.5]
    assert score(docs.limit(0), None).count() == 0
