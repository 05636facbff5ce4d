"""Fixtures for the text operators: small tables made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``prose(seed, words)`` gives the same sentences each time."""
    def made(seed: int, words: int, stems: str = "ba de fi go lu ma ne pi ro su ta ve") -> str:
        rng, out = random.Random(seed), []
        while len(out) < words:
            size = rng.randint(5, 12)
            out += ["".join(rng.choices(stems.split(), k=rng.randint(2, 4))) for _ in range(size)]
            out[-1] += "."
        return " ".join(out[:words])
    return made


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, wordless, very long and repeated texts, nulls in every other column."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", "x"), (3, " \n ", "en", None, None),
            (4, "!!! ???", None, "a", "x"), (5, "one", "en", "a", None), (6, "one", None, "b", None),
            (7, "word " * 60_000, "en", "a", "x"), (8, "é漢😀\x01▁ x", "fr", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
