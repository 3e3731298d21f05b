import random

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, n_words string, kept string"


def invented_rows() -> list[tuple]:
    """Made-up documents: random words, copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(90), prose(150)
    texts = [prose(rng.randint(1, 200)) for _ in range(25)]
    texts += [f"{prose(30)} {passage}\n{prose(20)}" for _ in range(4)] + [passage, f"{passage} {passage}"]
    texts += [base, base, base.replace(" ", "  ", 3), base.upper(), base + " one more", prose(3) + " " + base[20:]]
    texts += [None, "", " \n\t ", "word", "two words", "é " * 300, "x" * 5000, "same line\n" * 40, "a\x00b \x1c c d"]
    rows = [(i * 3, t, rng.choice(["a", "b", "c", None]), "en", len(t or ""), "old", "old") for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def rows():
    return invented_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
