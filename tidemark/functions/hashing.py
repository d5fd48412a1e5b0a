"""Position hash used by the visitor bitmap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier and bitmap width of the visitor hash: h = (h * 61 + code) mod 2^29.
HASH_SEED = 61
BITMAP_BITS = 29


def poly_hash(col: Column | str, seed: int = HASH_SEED,
              bits: int = BITMAP_BITS) -> Column:
    """Polynomial hash of the value's decimal text, reduced at every step.

    The running value stays below ``2 ** bits``, so ``h * seed + code`` never
    overflows a long, and the whole fold runs as a JVM higher-order function.
    """
    c = F.col(col) if isinstance(col, str) else col
    modulus = F.lit(1 << bits).cast("bigint")
    chars = F.split(c.cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("bigint"),
        lambda h, ch: F.pmod(h * F.lit(seed) + F.ascii(ch).cast("bigint"), modulus))
