"""Made-up documents, with odd rows, that all corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, passes string, depleted string"


def make_text(seed: int, words: int = 120, line: int = 12) -> str:
    pick = random.Random(seed)
    made = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 8))) for _ in range(words)]
    return "\n".join(" ".join(made[i: i + line]) + "." for i in range(0, words, line))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    found: dict[int, str | None] = {i: make_text(i) for i in range(1, 31)}
    found |= {31: None, 32: "", 33: " \n\t ", 34: "one", 35: "a b", 36: found[3], 37: found[3] + " extra"}
    found |= {38: make_text(99, 30_000, 15), 39: "same words here now " * 40, 40: "ñandú 😀 e\u0301 <b>&amp;</b> \x0b x"}
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    """Odd rows: a NULL id, a repeated row, NULL language and source, and extra columns named like results."""
    rows = [(i, t, None if i == 5 else "en", None if i == 6 else f"src{i % 3}", len(t or ""), "x", "x", "x", "x") for i, t in texts.items()]
    rows += [(None, make_text(500), "en", "src0", 1, *"xxxx"), rows[0]]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
