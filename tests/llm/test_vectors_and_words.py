"""Vector groups, whitening and spelling variants, against brute-force versions on small made-up tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claustro.llm import jobs, spelling, vector_groups, whitening

ODD_VECTORS = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] * 8]


def components(n, pairs):
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def drawn_groups(seed, n=600, width=8):
    """Made-up vectors: some scattered, some close to each other, one with many near and exact copies."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((n // 6, width))
    spread = random.choice([0.0, 0.05, 0.2, 0.6], (n, 1))
    vectors = centres[random.integers(0, len(centres), n)] + spread * random.standard_normal((n, width))
    vectors[:n // 3] = centres[0] + 0.02 * random.standard_normal((n // 3, width))
    vectors[:n // 10] = centres[0]
    return vectors.astype(np.float32), random.integers(0, 3, n)


@pytest.mark.parametrize("cell_vectors, block_vectors, exact", [(4096, 16_384, False), (40, 16_384, True), (40, 50, True), (10_000, 64, False)])
def test_vector_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell_vectors, block_vectors, exact):
    monkeypatch.setattr(vector_groups, "CELL_VECTORS", cell_vectors)
    monkeypatch.setattr(vector_groups, "BLOCK_VECTORS", block_vectors)
    vectors, labels = drawn_groups(5)
    n = len(vectors)
    rows = [(i, [float(x) for x in v], int(label), "x", "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(n + i, v, 1, "x", "x") for i, v in enumerate(ODD_VECTORS)] + [(n + 9, rows[0][1], None, "x", "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, cell string, node string")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
             for r in vector_groups.near_duplicate_vectors(table, exact=exact).collect()}
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(n, dtype=bool)
    least = components(n, np.argwhere(np.triu(near)).tolist())
    expected = {i: (int(near[i].sum()), least[i], least[i] == i) for i in range(n)}
    assert found == expected | {r[0]: (0, r[0], True) for r in rows[n:]}


def test_usual_margin_finds_nearly_all_links_between_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "CELL_VECTORS", 60)
    random = np.random.default_rng(2)
    firsts = random.standard_normal((1500, 48))
    seconds = firsts + 0.3 * random.standard_normal(firsts.shape)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([firsts, seconds]))]
    found = vector_groups.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    cosines = (firsts * seconds).sum(axis=1) / np.linalg.norm(firsts, axis=1) / np.linalg.norm(seconds, axis=1)
    expected = 2 * int((cosines >= 0.93).sum())
    assert expected * 0.99 <= found.agg(F.sum("n_links")).first()[0] <= expected


def test_vectors_with_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0], 0), (None, [1.0, 0.0], 0), (3, [0.0, 1.0], 0), (3, [0.0, 1.0], 0), (None, [0.0, 2.0], 0), (None, None, 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = sorted(map(tuple, vector_groups.near_duplicate_vectors(table).collect()), key=str)
    assert found == sorted([(None, 1, None, True), (None, 1, None, True), (3, 2, 3, True), (3, 2, 3, True), (None, 2, 3, False),
                            (None, 0, None, True)], key=str)
    assert vector_groups.near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [[9, 7, 5, 3, 2, 1, 1, 1], [4, 4, 4, 4, 1, 1, 1, 1], [5, 3, 0, 0, 0, 0, 0, 0]])
def test_whitening_equals_a_full_decomposition(spark, spread):
    random = np.random.default_rng(1)
    turned = np.linalg.qr(random.standard_normal((8, 8)))[0]
    vectors = random.standard_normal((500, 8)) * spread @ turned + 50
    table = spark.createDataFrame([(v.tolist(),) for v in vectors] + [(v,) for v in ODD_VECTORS if not v or v[0] != 0.0],
                                  "vector array<double>").where("vector IS NULL OR size(vector) > 0")
    fitted = whitening.fit_whitening(table, components=4)
    values, directions = np.linalg.eigh(np.cov(vectors.T, bias=True))
    kept = min(4, sum(s > 0 for s in spread))
    assert fitted.n == 500 and len(fitted.variances) == kept and fitted.identity_error < 1e-8
    np.testing.assert_allclose(fitted.variances, values[::-1][:kept], rtol=1e-10)
    np.testing.assert_allclose(fitted.explained, values[::-1][:kept] / values.sum(), rtol=1e-10)
    np.testing.assert_allclose(np.abs((fitted.directions * directions[:, ::-1][:, :kept]).sum(axis=0)), 1, rtol=1e-9)


def test_whitened_rows_of_a_folder(spark, tmp_path):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((300, 6)).astype(np.float32) / 4
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate([*vectors, vectors[0]])] + [(400, None, "x"), (401, [float("nan")] * 6, "x")]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n string").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whiten_vectors_job(spark, str(tmp_path)).toPandas()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit, n = np.unique(x, axis=0), len(np.unique(x, axis=0))
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 301 * 4 and set(found["component"]) == {1, 2, 3, 4} and set(found["n"]) == {n}
    for component, own in found[found["vec_id"] < 300].groupby("component"):
        own = own.sort_values("vec_id")
        sign = np.sign(own["whitened"].iloc[0] * expected[0, component - 1])
        np.testing.assert_allclose(own["whitened"] * sign, expected[:, component - 1], atol=1e-9)
        assert own["deviation"].tolist() == ((n * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
        np.testing.assert_allclose(own["explained"], values[::-1][component - 1] / values.sum(), rtol=1e-9)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]]])
def test_whitening_without_variation_has_no_components(spark, vectors):
    table = spark.createDataFrame([(v,) for v in vectors], "vector array<double>")
    fitted = whitening.fit_whitening(table)
    assert len(fitted.variances) == 0
    assert all(r[0] in ([], None) for r in table.where("vector IS NOT NULL").select(fitted.whiten(F.col("vector"))).collect())


def apart(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced code point."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(counts, least_length, least_count, times):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= times * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("shard_words, slice_words", [(4096, 65_536), (16, 65_536), (64, 10)])
def test_spelling_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, shard_words, slice_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(spelling, "SLICE_WORDS", slice_words)
    random = np.random.default_rng(8)
    # Made-up words over few letters, so that many are near each other; one with a letter outside the basic plane.
    words = ["".join(random.choice(list("abé"), random.integers(3, 8))) for _ in range(400)] + ["zzzzz", "zzzz\U0001d41a", "ab" * 400, "ab" * 399 + "a"]
    counts = Counter({w: int(n) for w, n in zip(words, 2 ** random.integers(0, 9, len(words)))})
    rows = [(w, "x", "x") for w, n in counts.items() for _ in range(n)] + [(None, "x", "x"), ("", "x", "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n string, form string"), 4, 2, 4).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == expected_variants(counts, 4, 2, 4)


def test_letter_runs_are_whole_and_lower_case_only_ascii(spark):
    docs = spark.createDataFrame([(1, "Straße ÉCOLE_abcdefg HIJKLMNopq's 12345678 abc"), (2, None), (3, "")], "doc_id int, text string")
    found = spelling.letter_runs(docs, 5)
    assert found.columns == ["doc_id", "word"]
    assert sorted(r["word"] for r in found.collect()) == ["abcdefg", "hijklmnopq", "straße", "École"]
    assert spelling.spelling_variants(found.limit(0)).count() == 0
