"""Corpus operations on documents, against brute-force versions on small made-up tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from claustro.llm import decontamination, language, mixing, ngrams, quality, simhash, toxicity

LONG = "many words follow one another here " * 20_000
# Made-up texts: null, empty, blank, repeated, very long, without letters.
TEXTS = [None, "", " \n\t", "One word", "one WORD", "word", "1 2 3 !!", "a b c d e f g", "a b c d e f g", LONG, "naïve café, dis"]
# Names that the operations use themselves.
CLASHES = ("score", "features", "fingerprint", "component_id", "size", "part", "found", "copies", "statistics", "toxicity_score")


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "de" if i % 2 else None, None if i % 3 else "web", *("x",) * len(CLASHES)) for i, text in enumerate(TEXTS)]
    names = "".join(f", {c} string" for c in CLASHES)
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string" + names)


def words(text):
    return (text or "").encode().lower().split()


def test_simhash_links_equal_a_comparison_of_all_pairs(spark, odd_docs):
    prints = {r["doc_id"]: r["fingerprint"] for r in simhash.fingerprints(odd_docs).collect()}
    hashes = [int(xxhash.xxh64_hexdigest(" ".join(s), seed=42), 16) for s in zip("abcde", "bcdef", "cdefg")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert prints[7] % (1 << 64) == expected
    assert prints[0] == prints[1] == prints[2] == 0
    # Fingerprints made up so that chains of one and two bits form.
    chain = [0, 1, 3, 1 << 63, 255, 255 << 8, (255 << 8) + 3, (255 << 8) + 15, -1, -2, 7 << 30]
    points = spark.createDataFrame([(p - (1 << 64) if p >= 1 << 63 else p,) for p in chain], "fingerprint bigint")
    links = simhash.fingerprint_links(points, 2).collect()
    assert groups(chain, lambda a, b: (a ^ b) % (1 << 64), 2) == joined(chain, [(r["a"], r["b"]) for r in links])


def groups(points, xor, most):
    return joined(points, [(a, b) for a in points for b in points if xor(a, b).bit_count() <= most])


def joined(points, links):
    group = {p % (1 << 64): {p % (1 << 64)} for p in points}
    for a, b in links:
        both = group[a % (1 << 64)] | group[b % (1 << 64)]
        for p in both:
            group[p] = both
    return {frozenset(g) for g in group.values()}


def test_near_duplicates_are_named_after_their_smallest_id(odd_docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert len(found) == len(TEXTS)
    assert found[0] == found[1] == found[2] == 0 and found[8] == 7 and found[4] == 3
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_language_model_equals_counting_by_hand(spark):
    texts = ["a b a b a b c", "a b d", "A  b", None, "b a\fa"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = ngrams.fit_language_model(docs, least_count=2, discount=0.5)
    sequences = [[None, *words(t), None] for t in texts]
    single = Counter(w for s in sequences for w in s[1:])
    pairs = Counter(p for s in sequences for p in zip(s, s[1:]))
    total, distinct = sum(single.values()), len(single)
    asked = ["a b a x", "", None, "d d d", "x " * 5]
    scored = ngrams.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string"), model)
    for row in scored.collect():
        tokens, base, score = [None, *words(asked[row["doc_id"]]), None], 0.0, 0.0
        for before, word in zip(tokens, tokens[1:]):
            alone = (single[word] + 0.1) / (total + 0.1 * (distinct + 1))
            share = {w: (n - 0.5) / single[before] for (b, w), n in pairs.items() if b == before and n >= 2}
            base += math.log10(alone)
            score += math.log10(share.get(word, 0) + (1 - sum(share.values())) * alone)
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens) - 1, total)
        assert row["n_known"] == sum(single[w] > 0 for w in tokens[1:])
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score, abs=0.01)


def test_language_model_knows_pairs_seen_once(spark):
    # Made-up texts: every pair occurs once, and all words are equally frequent.
    docs = spark.createDataFrame([(0, "a b c d"), (1, "c a d b")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(0, "a b c d"), (1, "b a c d")], "doc_id bigint, text string")
    seen, unseen = ngrams.score_texts(asked, ngrams.fit_language_model(docs)).orderBy("doc_id").collect()
    assert seen["base_score"] == pytest.approx(unseen["base_score"])
    assert seen["score"] > unseen["score"] + 0.4


def test_long_texts_are_cut_at_white_space_only():
    text = LONG.encode() * 3
    assert b"".join(ngrams.pieces(text)) == text
    assert [w for p in ngrams.pieces(text) for w in p.split()] == text.split()


def test_language_model_without_training_texts(odd_docs):
    found = ngrams.score_texts(odd_docs, ngrams.fit_language_model(odd_docs.limit(0))).collect()
    assert len(found) == len(TEXTS) and {r["n_known"] for r in found} == {0}


def test_every_language_is_told_from_held_out_text(spark, odd_docs):
    samples = {"en": "the house and the garden were quiet that evening", "de": "das Haus und der Garten waren an dem Abend still",
               "fr": "la maison et le jardin étaient calmes ce soir"}
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(samples.items())], "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs)
    asked = [("the garden was quiet", "en"), ("der Garten war still", "de"), ("le jardin est calme", "fr"), ("12 + 3", "und"), (None, "und")]
    found = language.predict_language(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(asked)], "doc_id bigint, text string"), model)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == [lang for _, lang in asked]
    assert {r["lang_pred"] for r in language.predict_language(odd_docs, language.fit_languages(odd_docs.limit(0))).collect()} == {"und"}


def test_benchmark_passages_are_found_with_few_edits_only(spark, odd_docs):
    passage = "What is the name of the river that flows past the old mill, and how long is it from source to sea in summer?"
    edited = passage.replace("river", "rivr").replace("old", "olld").upper()
    texts = [f"{LONG} {passage}", f"so: {edited} yes", LONG, None, "", passage[:30], "the river flows past a mill and the sea in summer is long"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(5, passage), (6, None), (7, "short")], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark(docs, benchmark).collect()} == {(0, 5), (1, 5)}
    kept = decontamination.drop_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == len(TEXTS)
    assert decontamination.find_benchmark(docs, benchmark.limit(0)).count() == 0


def test_part_of_a_benchmark_item_is_found_wherever_it_starts(spark):
    item = " ".join(f"{word}{n}" for n in range(7) for word in ("river", "mill", "summer", "source", "sea"))
    starts = range(len(item) - 85 + 1)
    texts = [f"{LONG[:300]}{item[at:at + 85]} {LONG[:300]}" for at in starts]
    # The same parts with made-up slips: a letter too many, one wrong and one missing.
    texts += [t[:310] + "x" + t[310:330] + "#" + t[331:350] + t[351:] for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(4, "another item that no text has any part of, " * 3), (5, item)], "item_id bigint, text string")
    found = decontamination.find_benchmark(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, 5) for i in range(len(texts))]


@pytest.mark.parametrize("budget", range(0, 24))
def test_budget_is_met_as_near_as_any_choice_does(budget):
    lengths, counts = [0, 3, 5, 7], [2, 2, 1, 1]
    taken = mixing.fit_budget(lengths, counts, budget)
    sums = {3 * a + 5 * b + 7 * c for a in range(3) for b in range(2) for c in range(2)}
    assert all(0 <= t <= c for t, c in zip(taken, counts))
    assert abs(sum(n * t for n, t in zip(lengths, taken)) - budget) <= min(abs(s - budget) for s in sums) + 3


def test_mix_meets_targets_and_counts_every_document(spark, odd_docs):
    docs = spark.createDataFrame([(i, "w " * (i % 9), "abc"[i % 3] if i % 11 else None) for i in range(900)], "doc_id bigint, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert len(found) == 900 and all(r["taken"] <= 3 * r["size"] for r in found)
    for target in {r["target"] for r in found}:
        assert sum(r["taken"] for r in found if r["target"] == target) == pytest.approx(target, abs=5)
    assert mixing.mix_sources(odd_docs).count() == len(TEXTS)
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_mixed_documents_keep_null_and_repeated_ids(spark):
    rows = [(None if i % 4 == 0 else i // 8, f"{i} " + "w " * (i % 9), "abc"[i % 3]) for i in range(240)]
    # One row is repeated as a whole.
    rows += [(500, "same words", "a")] * 5
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    found = Counter((r["doc_id"], r["text"], r["source"]) for r in mixed)
    assert not found - Counter(rows) and any(r["doc_id"] is None for r in mixed)
    assert all(len((r["text"]).split()) == r["size"] for r in mixed)
    for source in "abc":
        [target] = {r["target"] for r in mixed if r["source"] == source}
        assert sum(r["taken"] for r in mixed if r["source"] == source) == pytest.approx(target, abs=5)


def test_classifiers_learn_made_up_marks(spark):
    good, bad = "The committee met on Tuesday and agreed on a plan for the coming year. ", "BUY NOW $$$ >>> 77 77 77 *** "
    rude = "you are a stupid worthless idiot and everyone knows it "
    rows = [(i, (bad if i % 2 else good) * (1 + i % 5), i % 2 ^ 1) for i in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit_quality(quality.with_statistics(labelled).join(labelled.select("doc_id", "quality"), "doc_id"))
    assert {r["quality"] for r in quality.drop_low_quality(labelled, model).collect()} == {1}
    rows = [(i, (good + rude if i % 2 else good) * (1 + i % 5), i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    features = toxicity.with_features(labelled, frozenset())
    fitted = toxicity.fit_toxicity(features.join(labelled.select("doc_id", "toxic"), "doc_id"), frozenset())
    assert {r["toxic"] for r in toxicity.drop_toxic(labelled, fitted).collect()} == {0}


def test_classifiers_without_labels_score_every_text_alike(odd_docs):
    plain = odd_docs.select("doc_id", "text", *CLASHES)
    no_quality = quality.fit_quality(quality.with_statistics(plain.limit(0)).selectExpr("statistics", "1 AS quality"))
    assert quality.drop_low_quality(plain, no_quality, threshold=0.5).count() == len(TEXTS)
    empty = toxicity.with_features(plain.limit(0), frozenset()).selectExpr("doc_id", "features", "1 AS toxic")
    kept = toxicity.drop_toxic(plain, toxicity.fit_toxicity(empty, frozenset()))
    assert kept.columns == plain.columns and kept.count() == len(TEXTS)


def test_stages_keep_rows_with_any_id_and_every_column(spark, tmp_path):
    passage = "What is the name of the river that flows past the old mill, and how long is it from source to sea in summer?"
    plain = [" ".join(f"word{(i * 7 + k * k) % 97}" for k in range(60)) for i in range(6)]
    big = (1 << 60) + 1
    # Ids that are null, repeat or exceed what a double holds; one text twice; one text with a benchmark item.
    texts = [(5, plain[0]), (5, plain[1]), (7, plain[1]), (None, plain[2]), (None, plain[2]), (None, f"{plain[3]} {passage}"),
             (None, plain[4]), (big, f"{plain[5]} {passage}"), (big - 1, plain[5])]
    clashes = [*CLASHES, "row", "document", "toxicity_raw", "toxicity_features", "taken", "target", "source_size", "mix_size", "file"]
    rows = [(i, text, "en", "web", *(f"{name}{k}" for name in clashes)) for k, (i, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string" + "".join(f", {c} string" for c in clashes))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def numbers(kept):
        kept = [tuple(r)[:len(rows[0])] for r in kept.collect()]
        assert set(kept) <= set(rows)
        return sorted(rows.index(r) for r in kept)

    once = numbers(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, ""))
    assert len(once) == 7 and len({1, 2} & set(once)) == len({3, 4} & set(once)) == 1
    assert numbers(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == [0, 1, 2, 3, 4, 6, 8]
    assert numbers(toxicity.drop_toxic(docs, toxicity.ToxicityModel(frozenset(), None, None, 0.0))) == list(range(len(rows)))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert numbers(mixed) == list(range(len(rows)))
    assert all(r["mix_mix_size"] == len(r["text"].split()) and r["mix_copies"] == 1 for r in mixed.collect())
    labelled = spark.createDataFrame([(i, f"{'good' if i % 2 else 'bad'} text {i}", i % 2) for i in range(80)], "doc_id bigint, text string, toxic int")
    fitted = toxicity.fit_toxicity(toxicity.with_features(labelled, frozenset()).join(labelled.select("doc_id", "toxic"), "doc_id"), frozenset())
    assert fitted.trees is not None
    assert set(numbers(toxicity.drop_toxic(docs, fitted, threshold=1.1))) == set(range(len(rows)))


def test_length_does_not_decide_what_enters_the_mix():
    lengths = list(range(20, 520))
    taken = mixing.fit_budget(lengths, [1] * 500, sum(lengths) // 3)
    for part in range(0, 500, 100):
        assert 22 <= sum(taken[part:part + 100]) <= 45


def test_pipeline_stages_keep_the_columns_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
