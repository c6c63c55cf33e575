"""Tokenizing texts piece by piece, with a memory of pieces already seen.

Byte-level and word-end BPE tokenizers never merge across the start of a run
of white space.  A text can therefore be cut there, and each distinct piece
needs to go through the tokenizer once per worker only.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable
from functools import cache
from typing import Any

import numpy as np
from tokenizers import Tokenizer

#: White space as Unicode defines it; Python's own class has four more controls.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Pieces remembered per worker before it starts afresh; bounds its memory.
MEMORY = 1_000_000


class SpaceRun(Exception):
    """White space around a space: cutting at single spaces would split a run."""


class Words:
    """Token ids of plain Latin words, which skip normalizing and splitting.

    A run of letters is one unit of the tokenizer's merges.  How it spells each
    letter and a leading space there is asked of the tokenizer itself.
    """

    PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model

        def spelled(text: str) -> str:
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

        self.letters = {c: spelled(chr(c)) for c in range(256) if self.PLAIN.fullmatch(chr(c))}
        self.leads = {"": "", " ": spelled(" a").removesuffix("a")}

    def ids(self, lead: str, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(self.leads[lead] + word.translate(self.letters))]


class Pieces(dict):
    """Maps a piece (without ``lead``) to what ``value`` makes of its token ids."""

    #: A word and the signs behind it never share a token; an apostrophe may open a unit of its own.
    SIGNED = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]+)")

    def __init__(self, tokenizer: Tokenizer, words: Words, value: Callable[[list[int]], Any], lead: str, known: dict, bare: Pieces | None = None):
        super().__init__(known)
        self.tokenizer, self.words, self.value, self.lead, self.known = tokenizer, words, value, lead, known
        self.bare = self if bare is None else bare  # for what follows inside a piece, without a lead
        self.limit, self.plain = MEMORY + len(known), Words.PLAIN.fullmatch

    def __missing__(self, piece: str) -> Any:
        if len(self) > self.limit:
            self.clear()
            self.update(self.known)
        if self.plain(piece):
            found = self.value(self.words.ids(self.lead, piece))
        elif self.lead and (not piece or piece.isspace()):
            raise SpaceRun
        elif signed := self.SIGNED.fullmatch(piece):
            found = self[signed[1]] + self.bare[signed[2]]
        else:
            line, end, rest = piece.partition("\n")
            if end and line and not line[-1].isspace() and Words.PLAIN.match(rest):
                return self[line] + self.bare[end] + self.bare[rest]  # a lone line end before a letter is a unit
            found = self.value(self.tokenizer.encode(self.lead + piece, add_special_tokens=False).ids)
        if len(piece) <= 64:
            self[piece] = found
        return found


class PieceTokenizer:
    """Values per text that add up over its pieces, such as token counts or id bytes.

    ``known`` holds values of space-led pieces proven beforehand.
    """

    def __init__(self, path: str, value: Callable[[list[int]], Any], known: dict | None = None):
        self.tokenizer = Tokenizer.from_file(path)
        self.value = value
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        words = Words(self.tokenizer)
        self.exact = Pieces(self.tokenizer, words, value, "", {})
        self.spaced = Pieces(self.tokenizer, words, value, " ", known or {}, self.exact)

    def parts(self, text: str) -> Iterable[Any]:
        if any(s in text for s in self.special):
            return [self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)]
        first, *rest = text.split(" ")
        try:
            return [self.exact[first], *map(self.spaced.__getitem__, rest)]
        except SpaceRun:
            return map(self.exact.__getitem__, PIECES.findall(text))


@cache
def token_counter(path: str, single: tuple[str, ...]) -> PieceTokenizer:
    """Counts tokens; shared by all tasks of a worker.  ``single`` words are known to be one token."""
    return PieceTokenizer(path, len, dict.fromkeys(single, 1))


@cache
def id_packer(path: str, packed: str) -> PieceTokenizer:
    """Gives token ids as bytes of the packed type; shared by all tasks of a worker."""
    unit = np.dtype(packed).char
    packers = [struct.Struct(f"<{n}{unit}").pack for n in range(32)]
    return PieceTokenizer(path, lambda ids: packers[len(ids)](*ids) if len(ids) < 32 else struct.pack(f"<{len(ids)}{unit}", *ids))
