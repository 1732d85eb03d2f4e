"""Searches with many lengths, beginnings in common, repeats within a text and ends of texts."""

from __future__ import annotations

from claustro.operators.search import search_counts


def test_counts_equal_a_plain_scan(spark):
    long = "abcd" * 30
    texts = [("abcabcabd", 2), ("", 1), ("ab", 1), ("xx\nabcabd ñandú", 3), (long, 1), (long + "e", 4), ("z" * 200, 5), ("añañaña😀b", 1)]
    queries = ["a", "ab", "abc", "abcabd", "abca", "abd", "aña", "añañ", "ñandú", "\nabc", "ndúx", long, long + "e", long[1:] + "e",
               long[:64], long[:65], long[:64] + "x", "z" * 64, "z" * 199, "z" * 201, "😀b", "aña😀", "nothing", None]
    found = search_counts(spark.createDataFrame([(q,) for q in queries], "q string"),
                          spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "text_id bigint, text string, n_units bigint"))
    expected = {q: sum(n for text, n in texts if (q or "") in text) for q in queries}
    assert {r["q"]: r["n_matches"] for r in found.collect()} == {q: n for q, n in expected.items() if n}
