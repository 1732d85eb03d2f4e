"""Tables that many runs change: repeated runs, runs that die half-way, loading under constraints."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from claustro.operators import restore


def contents(tables):
    return {name: Counter(map(tuple, df.collect())) for name, df in tables.items()}


def loaded_one_by_one(rows, keys):
    """Ids of the rows that load: each is refused if a row loaded before it holds one of its values."""
    taken, loaded = set(), []
    for row in sorted(rows):
        own = {(i, tuple(row[c] for c in key)) for i, key in enumerate(keys) if None not in [row[c] for c in key]}
        if not own & taken:
            taken |= own
            loaded.append(row[0])
    return loaded


@pytest.mark.parametrize("values", [2, 12, 200])
def test_rows_load_as_if_one_by_one(spark, values):
    random = np.random.default_rng(values)
    rows = [(i, None if a == 0 else f"a{a}", int(b), int(c)) for i, (a, b, c) in enumerate(random.integers(0, values, (150, 3)))]
    df = spark.createDataFrame(rows, "id bigint, a string, b int, c int").repartition(5)
    refused = {r["id"] for r in restore.refused_repeats(df, "id", [["a"], ["b", "c"]]).collect()}
    assert sorted(set(range(150)) - refused) == loaded_one_by_one(rows, [[1], [2, 3]])
