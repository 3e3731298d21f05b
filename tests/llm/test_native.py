"""Secrets, quality rules, shards and mixing against plain Python."""

import math
import re
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

import corpus_pipeline
from welldex.llm import credentials, mixing, quality, sharding


def test_quality_counts(docs, rows, no_docs):
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, t, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert found[i].kept is False or not found[i].base_failed
    assert quality.judge(no_docs).where("kept").count() == 0


def test_secrets_are_found_and_masked(spark, no_docs):
    # All credentials are made up for this test.
    key, random = "AKIA" + "Q7" * 8, "f9Kz3LqP0xVt7RbW2mYc5HsD"
    texts = [f'é api_key = "{"ab1" * 5}" and {key}.', f"see {random} here", "password: short", None, "",
             f"EXAMPLE{random}", "0123456789abcdef" * 2, f"token: {random} {random}"]
    found = credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    out = found.select("doc_id", credentials.span_list(F.col("secret_spans")).alias("s"),
                       credentials.redact(F.col("text"), F.col("secret_spans")).alias("t")).orderBy("doc_id").collect()
    assert [r.s for r in out] == ["assign:2:28,access:34:54", "entropy:4:28", "", "", "", "", "hex:0:32", "assign:0:31,entropy:32:56"]
    assert [r.t for r in out[:4]] == ['é [SECRET]" and [SECRET].', "see [SECRET] here", "password: short", None]
    assert credentials.find_secrets(no_docs).count() == 0


def test_random_keys_of_one_case_are_found(spark):
    # All keys are made up for this test.
    lower, upper = "q7x2mz9k4vt1hw8p3rj6", "K7QX2MZ4VTH5WPR3JGN6YBDU"
    texts = [f"see {lower} here", f"see {upper} here", f"id={lower}", f"{upper}====", "see internationalisation2020",
             "a-walk-through-the-old-town-in-2020", "REPORT2020REPORT2020REPORT"]
    found = credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    out = found.select("doc_id", credentials.span_list(F.col("secret_spans")).alias("s")).orderBy("doc_id").collect()
    assert [r.s for r in out] == ["entropy:4:24", "entropy:4:28", "entropy:0:23", "entropy:0:28", "", "", ""]


def test_no_string_is_too_long_for_the_search(spark):
    # Random strings made up for this test; a real text may hold an embedded image as long as these.
    letters = credentials.SYMBOLS[:62]
    image = "".join(letters[k * k * 7919 % 61 + k % 2] for k in range(2_000_000))
    texts = ["ab-" * 200_000 + "1", "ab-" * 20_000 + "q7x2mz9k4vt1hw8p3rj6", image, "Zz1" * 500_000 + "Q7x2mZ9k4vT1hw8P3rj6"]
    found = credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    out = found.select("doc_id", credentials.span_list(F.col("secret_spans")).alias("s")).orderBy("doc_id").collect()
    assert [r.s for r in out] == ["", f"entropy:0:{len(texts[1])}", f"entropy:0:{len(image)}", f"entropy:0:{len(texts[3])}"]


def test_entropy_window_keeps_its_counts(spark):
    texts = ["aB3" * 9, "f9Kz3LqP0xVt7RbW2mYc5HsDaaaaaaaaaaaa", "Z" * 30]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(credentials.peak_entropy(F.col("t"))).collect()
    entropy = lambda w: -sum(n / 20 * math.log2(n / 20) for n in Counter(w).values())
    for t, row in zip(texts, got):
        assert abs(row[0] - max(entropy(t[k:k + 20]) for k in range(len(t) - 19))) < 1e-9


def test_curve_visits_neighbours():
    for bits, n in ((3, 2), (2, 3)):
        path = sorted(product(range(2**bits), repeat=n), key=lambda c: sharding.hilbert_position(c, bits))
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_gapless(docs, rows, no_docs):
    out = sharding.hilbert_shards(docs, ["source", "lang", "n_chars"], ["doc_id"], 7).collect()
    slots = {s: sorted(r.slot for r in out if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values()) and len(out) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.hilbert_shards(no_docs, ["source", "n_chars"], ["doc_id"], 7).count() == 0


def test_mix_meets_its_targets(docs, rows, no_docs):
    out = mixing.mix_sources(docs).collect()
    assert len(out) == len(rows) and all(r.taken <= 2 * r.size for r in out)
    total = sum(r.size for r in out)
    targets = {r.source: r.target for r in out}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        assert abs(sum(r.taken for r in out if r.source == source) - target) <= 2 + total / 5000
    assert mixing.mix_sources(no_docs).count() == 0


def test_small_sources_of_a_large_mix_meet_their_targets(spark):
    sizes = {"a": 3, "b": 40, "c": 2_000_000, "d": 7, None: 2}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())]
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(abs(r.taken - r.target) < 1 and r.taken > 0 for r in out) and len(out) == 5
    assert sum(r.taken for r in out) == round(sum(r.target for r in out))


def test_every_shard_of_the_mix_has_the_sources_in_proportion(spark):
    rows = [(i, "w " * 400, "abc"[i % 3]) for i in range(3000)]
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.5, shards=5).collect()
    words = Counter()
    for r in out:
        words[r.source, r.shard] += r.taken
    targets = {r.source: r.target for r in out}
    for source, target in targets.items():
        assert all(abs(words[source, k] - target / 5) <= 1.5 * mixing.BLOCK for k in range(5))
    # Documents are drawn in blocks: those next to each other are mostly taken, or left, together.
    taken = [r.taken > 0 for r in sorted(out, key=lambda r: (r.source, r.doc_id))]
    assert sum(a != b for a, b in zip(taken, taken[1:])) < 0.25 * len(taken)


def test_documents_without_an_id_stay_in_the_mix(spark):
    rows = [(None, "one two three", "a"), (None, "four five", "a"), (3, "six seven", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    whole = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    assert {r.text for r in whole if r.doc_id is None} == {"one two three", "four five"}
