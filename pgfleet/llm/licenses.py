"""Licence notices and SPDX tags in whole texts.

One Aho-Corasick automaton finds all notice phrases in a pass over each text.
Expressions behind SPDX tags (``MIT OR (Apache-2.0 AND BSD-3-Clause)``) are
brought into postfix order by a shunting-yard parser and evaluated to the
alternatives a user may choose from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases whose places are counted, and their labels.
BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices that only add labels.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG_WORDS = "spdx license identifier"
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
BINDING = {"or": 1, "and": 2, "with": 3}

#: Bytes of words stay, with A-Z in lower case; all other ASCII bytes become spaces.
WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)


def postfix(expression: str) -> list[str]:
    """The expression's names and operators in postfix order.

    It ends where the text stops being an expression, so a comment mark after
    a tag does no harm.  Raises ValueError if no expression can be read.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand = True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if operand:
            if word == "(":
                waiting.append(word)
                continue
            if word in BINDING or word == ")":
                raise ValueError(expression)
            out.append(word)
            operand = False
        elif word in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand = True
        elif word == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            break
    if operand or "(" in waiting:
        raise ValueError(expression)
    return out + waiting[::-1]


def alternatives(expression: str) -> set[frozenset[str]]:
    """The sets of licences of which one must be accepted whole.

    An alternative that demands all licences of another one and more is left
    out: nobody has to choose it.
    """
    stack: list[set[frozenset[str]]] = []
    for token in postfix(expression):
        if token not in BINDING:
            stack.append({frozenset([token])})
            continue
        right, left = stack.pop(), stack.pop()
        if token == "or":
            found = left | right
        elif token == "and":
            found = {a | b for a in left for b in right}
        else:
            found = {frozenset(f"{x} with {y}" for x in a for y in b) for a in left for b in right}
        stack.append({a for a in found if not any(b < a for b in found)})
    return stack.pop()


def licence_names(expression: str) -> set[str]:
    """The licences an expression is about, each with its exception.

    Unlike ``alternatives`` it never multiplies choices out, so any length is cheap.
    """
    stack: list[set[str]] = []
    for token in postfix(expression):
        if token not in BINDING:
            stack.append({token})
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            left |= right
        elif len(left) == len(right) == 1:
            left = {f"{left.pop()} with {right.pop()}"}
        else:
            raise ValueError(expression)  # an exception belongs to one licence
        stack.append(left)
    return stack.pop()


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its licence evidence; see the columns below.

    - n_words: words of the text (a null text has none);
    - n_base, first_word, last_word: places of the ``BASE`` phrases, and the
      smallest and largest word position one starts at (null without any);
    - base_labels, labels: labels of these phrases, and with those of other
      notices and ``spdx:`` names of tagged expressions; sorted, comma-joined;
    - score: 1 - 1/2**places over all notices and readable tags, 0 without.

    Rows that share a doc_id stay separate; other columns are ignored.
    """
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = ahocorasick.Automaton()
        for phrase in [*BASE, *NOTICES, TAG_WORDS]:
            phrases.add_word(f" {phrase} ", phrase)
        phrases.make_automaton()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = (text or "").encode().translate(WORD_BYTES).split()
                line = f" {b' '.join(words).decode()} "
                starts, base, labels, places, tagged = [], set(), set(), 0, False
                at = blanks = 0  # blanks before the last place looked at
                for end, phrase in phrases.iter(line):
                    if phrase == TAG_WORDS:
                        tagged = True
                        continue
                    places += 1
                    if phrase in BASE:
                        start = end - len(phrase)
                        blanks += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
                        at = start
                        starts.append(blanks - 1)
                        base.add(BASE[phrase])
                    else:
                        labels.add(NOTICES[phrase])
                for tag in TAG.findall(text) if tagged else []:
                    try:
                        labels |= {f"spdx:{name}" for name in licence_names(tag)}
                        places += 1
                    except ValueError:
                        labels.add("spdx-unreadable")
                rows.append({
                    "doc_id": doc, "n_words": len(words), "n_base": len(starts),
                    "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | labels)), "score": 1 - 0.5**places,
                })
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
            ]))

    return docs.select("doc_id", "text").mapInArrow(scan, schema)
