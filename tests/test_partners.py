"""Research partners equal those that SQL finds from all pairs, in one block and in many."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claustro.operators import partners, sql
from claustro.plans import matching
from claustro.sources.tables import read_stored
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_partners_match_sql(spark, name):
    folder = os.path.join(data_root(), name)
    assert_same(matching.partner_universities_job(spark, folder), duck(folder), sql.load("partner_universities"))


def test_blocks_do_not_change_the_partners(spark, monkeypatch):
    folder = os.path.join(data_root(), "sf0.01")
    t = read_stored(spark, folder)
    monkeypatch.setattr(partners, "FIELDS_AT_ONCE", 7)
    found = partners.partner_universities(t["universities"], t["annual_records"], t["research_units"], per_block=60)
    assert_same(found, duck(folder), sql.load("partner_universities"))


def test_no_university_has_a_field(spark):
    folder = os.path.join(data_root(), "sf0.001")
    t = read_stored(spark, folder)
    assert not partners.partner_universities(t["universities"], t["annual_records"], t["research_units"].limit(0)).count()


def test_universities_with_the_same_fields_are_come_first(spark):
    """In a catalog held four times, each university lists its three copies before all others."""
    folder = os.path.join(data_root(), "sf0.001")
    t = read_stored(spark, folder)
    copies = spark.range(4).withColumnRenamed("id", "copy")

    def repeated(df, *keys):
        return df.crossJoin(copies).withColumns({key: F.expr(f"{key} + copy * 10000000000") for key in keys}).drop("copy")

    found = partners.partner_universities(repeated(t["universities"], "cat_id"), repeated(t["annual_records"], "rei_id", "rei_cat_id"),
                                          repeated(t["research_units"], "uni_id", "uni_rei_id"), per_block=10).collect()
    first = [r for r in found if r["position"] <= 3]
    assert first and all(r["similarity"] == 1 for r in first)
    assert {r["position"] for r in found} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("n_fields", [9, 300])
def test_best_partners_of_a_block_equal_those_of_all_pairs(monkeypatch, n_fields):
    monkeypatch.setattr(partners, "FIELDS_AT_ONCE", 100)
    random = np.random.default_rng(n_fields)
    held = {i: frozenset(random.permutation(n_fields)[:size].tolist()) for i, size in enumerate(random.integers(1, 9, 600))}
    sets = pd.DataFrame({"set_id": list(held), "fields": [np.array(sorted(fields)) for fields in held.values()]})
    found = partners._best_partners(5)(sets[:300], sets[200:])
    expected = set()
    for i in range(300):
        others = sorted((-len(held[i] & held[j]) / len(held[i] | held[j]), j) for j in range(200, 600) if i != j and held[i] & held[j])
        expected |= {(i, j, len(held[i] & held[j]), len(held[i] | held[j])) for _, j in others[:5]}
    assert set(found.itertuples(index=False, name=None)) == expected
