"""One-to-one pairing in buckets of time equals pairing each id as a whole."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.reconcile import one_to_one

ORDER = "tx long, o_t long, order_id long"
RECEIPT = "tx long, r_t long, ch string"


def paired_whole(orders: list[tuple], receipts: list[tuple], tolerance: int | None) -> list[tuple]:
    """Pair neighbours of opposite sides: of each run of marks the 1st, 3rd and so on."""
    rows = [(tx, t, 0, i, "") for tx, t, i in orders] + [(tx, t, 1, 0, c or "") for tx, t, c in receipts]
    rows.sort()
    out, run, used = [], 0, set()
    for i, (a, b) in enumerate(zip(rows, rows[1:])):
        mark = a[0] == b[0] and a[2] != b[2] and (tolerance is None or b[1] - a[1] <= tolerance)
        run = run + 1 if mark else 0
        if run % 2:
            used |= {i, i + 1}
            out.append((a[0], "matched", *sorted((a[1:], b[1:]), key=lambda r: r[1])))
    return sorted(map(str, out + [(r[0], "alone", r[1:]) for i, r in enumerate(rows) if i not in used]))


@pytest.mark.parametrize("tolerance", [5, None])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_equals_whole(spark, seed, tolerance):
    rnd = random.Random(seed)
    orders, receipts = [], []
    for tx in range(6):
        t = rnd.randint(0, 30)
        for _ in range(rnd.randint(1, 60)):
            t += rnd.choice([0, 1, 2, 3, 4, 5, 6, 9, 15])
            if rnd.random() < 0.5:
                orders.append((tx, t, rnd.randint(1, 3)))
            else:
                receipts.append((tx, t, rnd.choice(["a", "b", None])))
    o = spark.createDataFrame(orders, ORDER)
    r = spark.createDataFrame(receipts, RECEIPT)
    ties = [F.col("order_id").asc_nulls_first(), F.col("ch").asc_nulls_first()]
    for bucket_s in (7, 10**6):
        got = []
        for r_ in one_to_one(o, r, "tx", "o_t", "r_t", tolerance, ["order_id"], ["ch"], ties, bucket_s).collect():
            order, receipt = (r_.o_t, 0, r_.order_id, ""), (r_.r_t, 1, 0, r_.ch or "")
            sides = {"matched": (order, receipt), "left": (order,), "right": (receipt,)}[r_._status]
            got.append((r_.tx, "matched" if len(sides) == 2 else "alone", *sides))
        assert sorted(map(str, got)) == paired_whole(orders, receipts, tolerance)
