"""Text cleanup for values as sent by the feeds: padded, re-cased or empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: every code point up to U+0020 (space, tab,
# CR, LF and the other control characters), as a JVM String.trim does.
WHITESPACE = "".join(chr(code) for code in range(0x21))

_INT_PATTERN = r"^-?[0-9]+$"


def trim_ws(col: Column | str) -> Column:
    """Trim leading and trailing white space; case is kept, null stays null."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def strict_int(text: Column, type_name: str = "bigint") -> Column:
    """Parse a decimal integer with an optional leading '-'.

    Anything else (signs, spaces, fractions, overflow of the target type)
    gives null, so the caller can reject the value.
    """
    return F.when(text.rlike(_INT_PATTERN), text.try_cast(type_name))
