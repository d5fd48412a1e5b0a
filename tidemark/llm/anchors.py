"""Anchors: places in a sequence that depend only on what stands around them.

Every window of ``window`` symbols has an anchor, the run of ``gram`` symbols
in it with the smallest hash.  Equal windows therefore have equal anchors at
the same place, and windows that follow each other mostly share theirs.  That
cuts a text into few ranges of windows, which can be sent to where all ranges
with the same anchor meet.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidemark.llm.words import _power_tables, mix

_FACTOR = 0x9E3779B97F4A7C15


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` symbols (not yet mixed)."""
    done, n, part, m = None, 0, symbols, 1
    while True:
        if length & m:
            if done is None:
                done = part
            else:
                k = len(part) - n
                done = done[:k] * np.uint64(pow(_FACTOR, m, 2**64)) + part[n:n + k] if k > 0 else done[:0]
            n += m
        if 2 * m > length:
            return done
        k = max(0, len(part) - m)
        part = part[:k] * np.uint64(pow(_FACTOR, m, 2**64)) + part[m:m + k]
        m *= 2


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours."""
    m = 1
    while 2 * m <= width:
        values, m = np.minimum(values[:-m], values[m:]), 2 * m
    return np.minimum(values[:len(values) - (width - m)], values[width - m:]) if width > m else values


class Ranges(NamedTuple):
    """Windows ``first`` to ``first + n - 1`` of text ``row`` share an anchor."""

    anchor: np.ndarray   # hash of the anchor's symbols
    content: np.ndarray  # hash of all symbols of these windows, and of the anchor's place
    row: np.ndarray
    first: np.ndarray    # counted from the text's first symbol
    n: np.ndarray


def window_ranges(symbols: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Ranges:
    """Ranges of all windows of the texts that ``bounds`` cuts out of ``symbols``."""
    none = np.empty(0, np.int64)
    if len(symbols) < window:
        return Ranges(none.view(np.uint64), none.view(np.uint64), none, none, none)
    grams = mix(run_hashes(symbols, gram))
    places = np.uint64((1 << max(22, len(symbols).bit_length())) - 1)
    keys = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    at = (sliding_least(keys, window - gram + 1) & places).astype(np.int64)
    room = np.maximum(np.diff(bounds) - window + 1, 0)
    whole = np.zeros(len(symbols) + 1, np.int64)  # windows that lie within one text
    np.add.at(whole, bounds[:-1], room > 0)
    np.add.at(whole, bounds[:-1] + room, -(room > 0).astype(np.int64))
    valid = np.cumsum(whole)[:len(at)] > 0
    starts = valid.copy()
    starts[1:] &= (at[1:] != at[:-1]) | ~valid[:-1]
    ends = valid.copy()
    ends[:-1] &= (at[1:] != at[:-1]) | ~valid[1:]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    forward, back = _power_tables(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * forward[:len(symbols)], out=sums[1:])
    anchor = at[first]
    content = mix((sums[last + window] - sums[first]) * back[first]
                  + mix((anchor - first).astype(np.uint64) + (last - first).astype(np.uint64) * np.uint64(_FACTOR)))
    row = np.searchsorted(bounds, first, "right") - 1
    return Ranges(grams[anchor], content, row, first - bounds[row], last - first + 1)
