"""Small made-up documents with odd rows, for all corpus operators."""

from __future__ import annotations

import random

import pytest

KINDS = "doc_id long, text string, lang string, source string, ids string, words int"


@pytest.fixture(scope="session")
def rows():
    """Ordinary texts, near and exact copies, nulls, blanks, ties, one very long text and odd characters."""
    r = random.Random(3)
    english = ["the", "house", "of", "river", "Stone", "and", "light", "walks", "over", "green", "hills", "when", "morning", "comes"]
    german = ["der", "Wald", "und", "die", "Straße", "über", "grünen", "Hügel", "wenn", "Morgen", "kommt", "nicht", "schön", "Licht"]
    texts = [(" ".join(r.choice(w) + str(r.randrange(40)) * (r.random() < 0.4) for _ in range(r.randrange(5, 160))), lang) for _ in range(25) for w, lang in ((english, "en"), (german, "de"))]
    base = texts[0][0].split() + texts[2][0].split() + texts[4][0].split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (3, 40, 70)]
    odd = [None, "", " ", "\n\n", "...", "a", "A b", "one two  three\n \nfour <|endoftext|> five", "\x1c tab\tfeed ", "é é İ ΟΔΟΣ, 漢字。", "word " * 3000]
    licences = ["Released under the MIT License. mit license", "SPDX-License-Identifier: MIT OR (Apache-2.0 AND BSD-3-Clause)", "CC BY-NC 4.0, gnu GENERAL public license"]
    found = texts + [(t, "en") for t in [*near, near[0], *licences]] + [(t, None) for t in odd]
    return [(i * 3 + 1, t, lang, [None, "b", "a", "é", "a"][i % 5], "clash", 1) for i, (t, lang) in enumerate(found)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, KINDS).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], KINDS)
