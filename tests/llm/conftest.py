"""Rows for the tests of corpus operators, with the odd cases that every operator must take."""

from __future__ import annotations

import random

import pytest

WORDS = [f"w{i}" for i in range(300)]
CLASHING = "doc_id long, text string, source string, h long, n long, band long, words string, start long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts: NULL, empty and blank ones, copies, edited copies, shared lines, a long one."""
    found: dict[int, str | None] = {0: None, 1: "", 2: " \t\n ", 3: "One", 4: "one", 5: "a  b\x0bc\x1cd\n\n# é ▁ 日本 %\n"}
    shared = prose(1, 60)
    for i in range(10, 30):
        found[i] = "\n".join([prose(100 + i, 70), shared if i % 3 == 0 else prose(200 + i, 8), prose(300 + i, 30)])
    for i in range(30, 45):  # edited copies of one text, some of them exact
        words = prose(7, 200).split()
        for k in range(i % 5):
            words[20 + 35 * k] = f"edit{i}"
        found[i] = " ".join(words)
    found[50] = prose(8, 30_000)
    found[51] = "same line of words here\n" * 40
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with a repeated row, a row without an id, and columns named like internal ones."""
    rows = [(i, t, None if i % 4 == 0 else "host", 1, 2, 3, "x", 4) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[12], (None, "lost", "host", 1, 2, 3, "x", 4)], CLASHING).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], CLASHING)
