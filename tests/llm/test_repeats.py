"""Removal of repeated runs against plain loops over all windows."""

import random
import re
from collections import Counter

from welldex.llm.suffixes import maximal_repeats, remove_repeated_strings
from welldex.llm.word_runs import remove_repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_of_later_documents_go(docs, rows):
    split = {i: WORD.findall(t or "") for i, t, *_ in rows}
    first = {}
    for i in sorted(split):
        for k in range(len(split[i]) - 19):
            first.setdefault(tuple(split[i][k:k + 20]), i)
    found = {r.doc_id: r for r in remove_repeated_words(docs, window=20).collect()}
    assert len(found) == len(rows)
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - 19):
            if first[tuple(words[k:k + 20])] < i:
                gone |= set(range(k, k + 20))
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))


def test_strings_that_start_anywhere_else_go(docs, rows):
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    count = Counter(b[k:k + 100] for b in raw.values() for k in range(len(b) - 99))
    for limit in (20_000, 3):  # the second splits almost every group into parts
        found = {r.doc_id: r for r in remove_repeated_strings(docs, length=100, limit=limit).collect()}
        for i, b in raw.items():
            gone = set()
            for k in range(len(b) - 99):
                if count[b[k:k + 100]] > 1:
                    gone |= set(range(k, k + 100))
            assert bytes(found[i].kept) == bytes(c for k, c in enumerate(b) if k not in gone)
            assert found[i].n_spans == sum(k - 1 not in gone for k in gone)


def test_maximal_repeats_cannot_grow():
    rng = random.Random(3)
    texts = list({"".join(rng.choices("ab", k=rng.randint(0, 6))) + "#" + "".join(rng.choices("ab", k=rng.randint(0, 6)))
                  for _ in range(40)})
    at = [t.index("#") for t in texts]
    for left, right, group in maximal_repeats([t.encode() for t in texts], at, 3):
        cut = {texts[i][at[i] - left:at[i] + right] for i in group}
        assert len(cut) == 1 and left + right >= 3 and len(group) > 1
        holds = [i for i, t in enumerate(texts) if at[i] >= left and t[at[i] - left:at[i] + right] in cut]
        assert sorted(group) == holds
        for side in ([texts[i][at[i] - left - 1:at[i] - left] if at[i] > left else None for i in group],
                     [texts[i][at[i] + right:at[i] + right + 1] or None for i in group]):
            assert None in side or len(set(side)) > 1


def test_equal_rows_and_empty_tables(spark, no_docs):
    twice = spark.createDataFrame([(1, "ab " * 60), (1, "ab " * 60), (None, "ab " * 60)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_words(twice).orderBy("doc_id").collect()] == [60, 0, 0]
    assert remove_repeated_words(no_docs).count() == remove_repeated_strings(no_docs).count() == 0
