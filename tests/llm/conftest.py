"""Small document tables with the odd rows that every operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, size string, words int"


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Invented prose: copies, near copies, NULLs, repeated rows, and columns named like added ones."""
    draw = random.Random(1)
    words = ["".join(draw.choice(["ta", "ri", "no", "sel", "um"]) for _ in range(draw.randint(1, 4))) for _ in range(600)]
    prose = [" ".join(draw.choice(words) for _ in range(n)) for n in (60, 200, 35, 900, 120, 80, 400, 50)]
    edited = prose[1].split(" ")
    edited[100] = "changed"
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(prose)]
    rows += [(20, prose[1], "s0"), (21, " ".join(edited), None), (22, None, "s1"), (23, "", "s1"), (24, " \n\t ", "s2")]
    rows += [(25, "one", "s2"), (26, "ONE", "s2"), (27, "é x 😀 b", "s0"), (None, "nobody's text here", "s0"), (3, prose[3], "s0")]
    return [(*r, "clash", 7) for r in rows]


@pytest.fixture(scope="session")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
