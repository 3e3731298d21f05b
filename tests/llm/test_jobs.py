"""Corpus jobs over a folder of tables, against plain Python that applies the same definitions."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter

import pytest

from welldex.llm import jobs

WORD = r"[^\x20\x09-\x0D]+"
SOURCES = "doc_id long, text string, source string, lang string, n_chars int"


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """The shared rows, and texts with credentials, which are all made up for this test."""
    rng = random.Random(8)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    texts = [f"{draw(string.ascii_letters, 5)} {name}{sep}{draw(string.ascii_letters + string.digits + '+/_.=-', n)}{end}"
             for name in ("password", "PassWd", "secret", "Token", "api_key", "APIKEY", "passwords") for sep in (":", " = ", '": "', ": '", " ")
             for n in (3, 11, 12, 40) for end in ("", '", token=abc', " é password=" + "x" * 12)]
    texts += [f"{draw('0123456789abcdef', n)}g{'AKIA' + draw(string.ascii_uppercase + string.digits, n)}" for n in range(8, 40)]
    more = spark.createDataFrame([(10_000 + i, t, "c", "en", len(t)) for i, t in enumerate(texts)], SOURCES)
    path = str(tmp_path_factory.mktemp("tables"))
    docs.select(more.columns).union(more).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: (r.text or "", r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_secrets_of_known_forms(spark, folder, texts):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def spans(text):
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 12]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])

    rows = jobs.scan_secrets(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = spans(texts[r.doc_id][0])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, k, _, _ in want) for kind in range(3))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in want).encode()).hexdigest()
        assert {f"{kind}:{a}:{b}" for a, _, kind, b in want} <= set(r.spans.split(","))


def test_quality_measures(spark, folder, texts):
    for r in jobs.judge_quality(spark, folder).collect():
        text = texts[r.doc_id][0]
        words = re.findall(WORD, text)
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = len({k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)})
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again)
        assert r.base_failed == (len(words) < 20 or 100 * again > 30 * len(words)) and not (r.base_failed and r.kept)


def test_shards(spark, folder, texts):
    rows = jobs.shard_documents(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, (t, _) in texts.items()}
    slots = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(40)}
    assert len(rows) == len(texts) == sum(map(len, slots.values()))
    assert all(v == list(range(len(v))) for v in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix(spark, folder, texts):
    size = Counter()
    for text, source in texts.values():
        size[source] += len(re.findall(WORD, text))
    order = sorted(size, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full, left = {}, dict(weight)
    while True:  # fill the sources that would get more than twice their size, and share the rest again
        unit = (1.5 * sum(size.values()) - sum(full.values())) / sum(left.values())
        over = {s for s in left if unit * weight[s] > 2 * size[s]}
        if not over:
            break
        full |= {s: 2 * size[s] for s in over}
        left = {s: w for s, w in left.items() if s not in over}
    target = full | {s: unit * w for s, w in left.items()}
    rows = jobs.mix_documents(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    taken = Counter()
    for r in rows:
        text, source = texts[r.doc_id]
        assert r.size == len(re.findall(WORD, text)) and r.taken <= 2 * r.size and r.source_size == size[source]
        assert abs(r.target - target[source]) < 1e-6 * target[source] + 1e-9
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in size)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, jobs.mix_documents(spark, folder).collect()))
