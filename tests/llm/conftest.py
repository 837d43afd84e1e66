"""Small document tables with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import random

import pytest

# Made-up syllables: running text of invented words, enough for near copies and repeats.
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vas", "zor", "ple", "qui", "don"]


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(SYLLABLES) for _ in range(r.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Null, empty, blank, tiny, very long, repeated and non-ASCII texts."""
    rows: list[tuple[int, str | None]] = [
        (1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "Ünï čode — 中文 text, 12 ½ <|endoftext|>\n\n  end "),
        (6, prose(1, 30_000)), (7, "12 34 ... 56"), (8, "\x1c\x85x\xa0y  "),
    ]
    rows += [(10 + n, prose(2, 80)) for n in range(30)]
    rows += [(100 + n, prose(3 + n % 40, 20 + 13 * n)) for n in range(60)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with extra columns whose names clash with results."""
    return spark.createDataFrame(
        [(i, t, "x", None, 5) for i, t in odd_texts], "doc_id long, text string, score string, shard string, length int"
    ).repartition(5)
