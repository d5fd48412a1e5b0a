"""Column expressions shared by the jobs: text cleanup, time buckets, hashes."""

from tidemark.functions.text import strict_int, trim_ws
from tidemark.functions.timecols import (
    day_of, epoch_ms_ts, epoch_ts, floor_to, window_end_ts)
from tidemark.functions.hashing import poly_hash

__all__ = [
    "trim_ws", "strict_int", "epoch_ts", "epoch_ms_ts", "floor_to",
    "window_end_ts", "day_of", "poly_hash",
]
