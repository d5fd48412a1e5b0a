"""SQL fragments shared by the reference SQL of the analyses.

The reference SQL states each result in plain SQL over views named after the
event tables; tests run it in DuckDB and compare it with the Spark plans.
"""

# Trim of the white space that occurs in the feeds (space, tab, LF, CR).
WS = "' ' || chr(9) || chr(10) || chr(13)"


def trim(expr: str) -> str:
    """SQL for the trimmed value of ``expr``."""
    return f"trim({expr}, {WS})"


def ts(expr: str) -> str:
    """SQL for epoch seconds as a timestamp."""
    return f"make_timestamp(CAST({expr} AS BIGINT) * 1000000)"


def ts_ms(expr: str) -> str:
    """SQL for epoch milliseconds as a timestamp."""
    return f"make_timestamp(CAST({expr} AS BIGINT) * 1000)"


def hour_end(expr: str = "epoch_s") -> str:
    """SQL for the end of the UTC hour holding an epoch second."""
    return ts(f"(floor({expr} / 3600.0) + 1) * 3600")


def day(expr: str = "epoch_s") -> str:
    """SQL for the UTC date of an epoch second."""
    return f"CAST({ts(expr)} AS DATE)"
