"""Numbering and previous-row lookup within groups that span many partitions."""

import random
from collections import defaultdict

from welldex.operators.ranking import number_within_groups, previous_within_groups


def _rows():
    # One hot group holds most rows, a few small groups and a null group are mixed in.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 5 else rnd.choice(["a", "b", None])
        rows.append((g, rnd.choice(["2020-01-01", "2020-01-02", None]), f"p{i:05d}", rnd.randint(0, 1000)))
    return rows


def _brute(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    pos, prev = {}, {}
    for members in groups.values():
        # Ascending with nulls first, as Spark orders them.
        members.sort(key=lambda r: (r[1] is not None, r[1] or "", r[2]))
        for i, r in enumerate(members):
            pos[r[2]] = i + 1
            prev[r[2]] = members[i - 1][3] if i else None
    return pos, prev


def test_numbering_and_previous_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, d string, k string, v int")
    pos, prev = _brute(rows)
    numbered = number_within_groups(df, ["g"], ["d", "k"], num_partitions=5)
    assert {r.k: r.position for r in numbered.collect()} == pos
    previous = previous_within_groups(df, ["g"], ["d", "k"], "v", "prev_v", num_partitions=5)
    got = previous.collect()
    assert len(got) == len(rows)
    assert {r.k: r.prev_v for r in got} == prev
