"""Splitting texts into the pieces of a lower-casing word-level BPE tokenizer, with values kept per piece.

The tokenizer files meant here drop white space: their normalizer composes characters (NFC), turns white space
into spaces and lower-cases; their pre-tokenizer keeps contractions, runs of letters, single digits and runs of
other signs.  No token spans white space, so a text can be cut at any white space and each chunk be encoded once,
however often it occurs.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from itertools import chain

import regex

SPACES = "\t-\r \x85\xa0  -     　"
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+")
_LINE_PIECES = regex.compile(rf"\n|{_PIECES.pattern}")
_ASCII_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")  # the same for ASCII chunks, but faster
_BLANKS = regex.compile(f"[{SPACES}]+")
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def tokenizer_path(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, for shipping to the executors (vocabularies are a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def drops_white_space(spec: dict) -> bool:
    """Whether a tokenizer file has the normalizer and the split that this module reproduces."""
    kinds = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        kinds == ["NFC", "Replace", "Lowercase"]
        and [s["type"] for s in splits] == ["Split", "ByteLevel"]
        and splits[0]["behavior"] == "Removed"
        and splits[0]["pattern"].get("Regex") == r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        and not any(any(c.isspace() for c in t["content"]) for t in spec["added_tokens"])
    )


def chunks(text: str) -> list[str]:
    """The parts of ``text`` between white space."""
    if any(s in text for s in _SEPARATORS):  # str.split() also cuts at these, the tokenizer does not
        return [c for c in _BLANKS.split(text) if c]
    return text.split()


def normalize(text: str) -> str:
    """NFC and lower case, character by character (a final sigma is no special case)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def pieces(chunk: str) -> list[str]:
    """The pieces of a chunk without special tokens."""
    chunk = normalize(chunk)
    if chunk.isalpha():
        return [chunk]
    return (_ASCII_PIECES if chunk.isascii() else _PIECES).findall(chunk)


def line_pieces(lines: str) -> list[str]:
    """The pieces of many chunks, given as lines without special tokens; each line break between them is a piece too."""
    return _LINE_PIECES.findall(normalize(lines))


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PieceTable:
    """Values of texts, put together from the values of their chunks.

    ``encode`` gives the values of a list of pieces, ``join`` puts several values together.  Special tokens keep
    their own value in ``special``.  The first ``limit`` chunks and pieces are kept, which with words are the frequent
    ones; values of later ones are forgotten after each call and worked out again when needed.
    """

    def __init__(self, encode: Callable[[list[str]], list], join: Callable, special: dict, limit: int = 300_000):
        self.encode, self.join, self.special, self.limit = encode, join, special, limit
        self.chunks: dict[str, object] = {}
        self.pieces: dict[str, object] = {}
        self.is_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")

    def split(self, chunk: str) -> list[str]:
        if any(s in chunk for s in self.special):
            parts = self.is_special.split(chunk)
            return list(chain.from_iterable([p] if p in self.special else pieces(p) for p in parts))
        return pieces(chunk)

    def values(self, texts: list[str]) -> list:
        """The value of each text; new pieces of all texts are encoded in one call."""
        known, found, gaps = self.chunks.get, [], []
        for text in texts:
            parts = chunks(text)
            values = list(map(known, parts))
            places = [i for i, v in enumerate(values) if v is None]
            found.append(values)
            gaps.append((places, [parts[i] for i in places]))
        new = self._new_chunks({c for _, parts in gaps for c in parts})
        for values, (places, parts) in zip(found, gaps, strict=True):
            for i, part in zip(places, parts, strict=True):
                values[i] = new[part]
        if len(self.chunks) < self.limit:
            self.chunks.update(new)
        return list(map(self.join, found))

    def _new_chunks(self, new: set[str]) -> dict:
        split = {c: self.split(c) for c in new}
        unknown = {p for parts in split.values() for p in parts if p not in self.pieces}
        ordinary = list(unknown.difference(self.special))
        self.pieces.update(zip(ordinary, self.encode(ordinary), strict=True))
        self.pieces.update((p, self.special[p]) for p in unknown.intersection(self.special))
        piece = self.pieces.__getitem__
        values = {c: piece(parts[0]) if len(parts) == 1 else self.join(map(piece, parts)) for c, parts in split.items()}
        if len(self.pieces) > self.limit:
            for p in unknown:
                del self.pieces[p]
        return values


def special_tokens(spec: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in spec["added_tokens"]}


def load_spec(content: str) -> dict:
    return json.loads(content)
