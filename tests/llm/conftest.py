"""Small corpora made up for the tests, with the rows that trip jobs over text."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, component long"
SYLLABLES = ["ka", "ro", "min", "tel", "su", "ba", "nor", "vi", "shen", "du", "é", "ö"]


def prose(seed: int, n_words: int) -> str:
    """Invented words in sentences, a line break after some."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n_words)]
    return "".join(w + pick.choice([" ", " ", " ", " ", ", ", ". ", ".\n"]) for w in words).strip() + "."


@pytest.fixture(scope="session")
def texts() -> list:
    """Null, empty, blank and very long texts, copies, near copies, shared passages and repeated lines."""
    base, shared = prose(1, 150), prose(2, 120)
    return [
        None, "", " \n\t ", "one", "one two", base, base, base.replace(" ", "  ", 3), base.upper(), base + " more",
        prose(3, 40) + "\n" + shared + "\n" + prose(4, 40), prose(5, 60) + "\n" + shared + "\n" + prose(6, 10),
        "same line here\n" * 30, "x" * 3000, "ab" * 900, prose(7, 9000), prose(7, 9000)[500:], "it's '’s we're so　on  \r\n 12a3!?", "🙂 " * 50, shared,
    ]


@pytest.fixture(scope="session")
def corpus(spark, texts):
    """Columns ``row`` and ``component`` stand for extra ones whose names a job may use itself."""
    rows = [(i, t, ["en", None][i % 2], "s", len(t or ""), f"r{i}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
