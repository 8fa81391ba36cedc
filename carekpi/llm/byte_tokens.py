"""Ids of byte-level BPE tokenizers, several times faster than by their own library.

A plain byte-level vocabulary numbers its tokens in the order of its merges, so that the ids are also the ranks that
tiktoken merges by.  Files of any other kind, and the rare text that overflows its pattern matcher (long runs of white
space), go to the tokenizers library, which gives the same ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from carekpi.llm.word_pieces import byte_characters, load_spec, special_tokens

# How the byte-level pre-tokenizer splits a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes that each ordinary token of a byte-level vocabulary stands for."""
    value = {c: b for b, c in enumerate(byte_characters())}
    special = set(special_tokens(spec))
    return {i: bytes(value[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in special}


def merges_by_id(spec: dict) -> bool:
    """Whether a tokenizer file is plain byte-level BPE with its merges in the order of their ids."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    return (
        model.get("type") == "BPE"
        and not spec.get("normalizer")
        and split == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
        and all(model["vocab"].get(a + b) == i for i, (a, b) in enumerate(pairs, 256))
    )


@lru_cache(maxsize=4)
def byte_encoder(content: str, special: bool = True) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, without added tokens, truncation or padding.

    The strings of special tokens inside a text become their ids, or with ``special`` false are ordinary text.
    """
    library = Tokenizer.from_str(content)
    library.no_truncation()
    library.no_padding()
    library.encode_special_tokens = not special

    def plain(text: str) -> np.ndarray:
        return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

    spec = load_spec(content)
    if not merges_by_id(spec):
        return plain
    ranks = {token: i for i, token in token_bytes(spec).items()}
    added = special_tokens(spec) if special else {}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    allowed = set(added)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        except ValueError:
            return plain(text)

    return encode
