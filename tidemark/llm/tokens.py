"""Token ids from a published byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in such vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> tiktoken.Encoding:
    """A fast encoder for the JSON definition of a byte-level BPE tokenizer."""
    parts = json.loads(definition)
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    of = byte_characters()
    ranks = {bytes(of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a whole text (none for null), special tokens by their own ids.

    The encoder's splitter fails on very long white space.  Such a run is a
    piece of its own, up to the character that begins the next word, and is
    therefore merged apart from the rest.
    """
    text, at, parts = text or "", 0, []
    special = tuple(encoder.special_tokens_set)
    for run in LONG_SPACE.finditer(text):
        last = run.end()
        if last < len(text) and not text.startswith(special, last):
            last -= 1
        parts.append(encoder.encode_to_numpy(text[at:run.start()], allowed_special="all"))
        parts.append(np.array(encoder._encode_single_piece(text[run.start():last]), np.uint32))
        at = last
    parts.append(encoder.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts).astype("<u4")
