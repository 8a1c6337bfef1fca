"""The bucketed previous-row lookup against a plain sort, on random made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from clicktally.operators.ordering import with_previous


@pytest.mark.parametrize("width", [1, 3, 50, 10_000])
def test_previous_row_matches_sorted_order(spark, width):
    rng = random.Random(width)
    rows = []
    for part in range(4):
        offsets = rng.sample(range(0, 500), 60)
        rows += [(part, o, rng.choice("abc")) for o in offsets]
    df = spark.createDataFrame(rows, "part INT, pos BIGINT, v STRING")
    got = {(r.part, r.pos): (r.previous_pos, r.previous_v)
           for r in with_previous(df, ["part"], ["pos"], ["v"], F.floor(F.col("pos") / width)).collect()}
    want = {}
    for part in range(4):
        ordered = sorted((r for r in rows if r[0] == part), key=lambda r: r[1])
        prev = (None, None)
        for r in ordered:
            want[(part, r[1])] = prev
            prev = (r[1], r[2])
    assert got == want
