"""Parse headerless comma-separated feed lines into typed records.

Each feed has a fixed field order (that of its table).  A line is trimmed,
split at every comma and each field trimmed again.  It is valid when it has
exactly the feed's field count, every id and time field is a decimal integer
that fits its type, and every text field is non-empty (the transaction id of
an order line may be empty).  Invalid lines are kept with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strict_int, trim_ws

# Field layout per feed: (column, kind) in line order.  Kinds: "long" and
# "int" are decimal integers, "text" must be non-empty, "text?" may be empty.
FEEDS: dict[str, list[tuple[str, str]]] = {
    "behavior": [("user_id", "long"), ("item_id", "long"), ("category_id", "int"),
                 ("behavior", "text"), ("epoch_s", "long")],
    "ad_click": [("user_id", "long"), ("ad_id", "long"), ("province", "text"),
                 ("city", "text"), ("epoch_s", "long")],
    "login": [("user_id", "long"), ("ip", "text"), ("event_type", "text"),
              ("epoch_s", "long")],
    "order": [("order_id", "long"), ("event_type", "text"), ("tx_id", "text?"),
              ("epoch_s", "long")],
    "receipt": [("tx_id", "text"), ("pay_channel", "text"), ("epoch_s", "long")],
}

# Output columns of the typed feed table, in order, with their types.
OUTPUT_COLUMNS: list[tuple[str, str]] = [
    ("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
    ("behavior", "string"), ("ad_id", "bigint"), ("province", "string"),
    ("city", "string"), ("ip", "string"), ("event_type", "string"),
    ("order_id", "bigint"), ("tx_id", "string"), ("pay_channel", "string"),
    ("epoch_s", "bigint"),
]

_TYPE = {"long": "bigint", "int": "int"}


def _field_value(fields: Column, index: int, kind: str) -> Column:
    raw = F.get(fields, index)
    if kind in _TYPE:
        return strict_int(raw, _TYPE[kind])
    return raw


def _field_ok(fields: Column, index: int, kind: str) -> Column:
    raw = F.get(fields, index)
    if kind in _TYPE:
        return _field_value(fields, index, kind).isNotNull()
    if kind == "text":
        return raw != F.lit("")
    return F.lit(True)


def _classify(fields: Column, feed: Column) -> Column:
    """Struct of every typed column and ``reason`` for one line's fields."""
    n = F.size(fields)
    reason = F.when(~feed.isin(*FEEDS), F.lit("unknown feed"))
    for name, layout in FEEDS.items():
        is_feed = feed == F.lit(name)
        reason = reason.when(
            is_feed & (n != len(layout)),
            F.format_string("expected %d fields, got %d", F.lit(len(layout)), n))
        for i, (column, kind) in enumerate(layout):
            reason = reason.when(is_feed & ~_field_ok(fields, i, kind),
                                 F.lit(f"bad {column}"))
    typed = []
    for column, type_name in OUTPUT_COLUMNS:
        branches = [(name, i, kind) for name, layout in FEEDS.items()
                    for i, (col_name, kind) in enumerate(layout) if col_name == column]
        value = reduce(
            lambda acc, b: acc.when(feed == F.lit(b[0]), _field_value(fields, b[1], b[2])),
            branches[1:],
            F.when(feed == F.lit(branches[0][0]),
                   _field_value(fields, branches[0][1], branches[0][2])))
        typed.append(value.cast(type_name).alias(column))
    return F.struct(*typed, reason.alias("reason"))


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Add every typed column and a ``reason`` (null for a valid line).

    Input columns: ``line_id``, ``feed``, ``line``.  The split line is bound
    once per row as the variable of a higher-order function, so the checks
    and casts read it without splitting again; one projection of built-in
    expressions, no shuffle and no Python.
    """
    fields = F.transform(F.split(trim_ws("line"), ",", -1), trim_ws)
    parsed = F.transform(F.array(fields), lambda f: _classify(f, F.col("feed")))[0]
    names = [c for c, _ in OUTPUT_COLUMNS] + ["reason"]
    return (lines.select("line_id", "feed", "line", parsed.alias("_p"))
            .select("line_id", "feed", "line", *[F.col("_p")[c].alias(c) for c in names]))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed rows; fields of other feeds are null."""
    return (classify_feed_lines(lines).where(F.col("reason").isNull())
            .select("line_id", "feed", *[c for c, _ in OUTPUT_COLUMNS]))


def feed_line_rejects(lines: DataFrame) -> DataFrame:
    """Invalid lines: ``line_id, feed, line, reason``."""
    return (classify_feed_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "feed", "line", "reason"))


def typed_feed(parsed: DataFrame, feed: str) -> DataFrame:
    """The rows of one feed with only that feed's columns."""
    return (parsed.where(F.col("feed") == F.lit(feed))
            .select("line_id", *[c for c, _ in FEEDS[feed]]))
