"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, piece string, words int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ne", "to", "ri", "mu", "sa"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, short, repeated, very long, and with rare characters."""
    long = prose(1, 30_000)
    near = prose(2, 200)
    return [
        None, "", " \n\t ", "one", "one two", "One two", near, near, near + " more", near.replace("ba", "BA"), long, long + "\nend",
        "tab\there\x0b x\x0c\r\n", "日本語 と español ñandú 😀   　x", "<|endoftext|> it's we'll 'S  12ab!!", "same line\nsame line\nother\nsame line",
        "word " * 300, "x" * 5_000, "!!! *** $$$ | | |\n" * 20, "\x00 zero ▁ mark",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents, with one repeated row and extra columns that clash with results."""
    rows = [(k, text, None, None, None, None, None, None) for k, text in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
