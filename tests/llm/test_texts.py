"""Operators on texts against brute force over small made-up documents with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from placecast.llm import common, contamination, licenses, near_duplicates, packing, quality, repeated_text, token_counts

SCHEMA = "doc_id long, text string, n_bytes int, kept int, labels string, score string"


def documents(spark, texts):
    """Rows with columns whose names clash with those the operators add."""
    return spark.createDataFrame([(i, t, 1, 2, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß漢", k=rng.randint(1, 8))) for _ in range(n))


ODD = [None, "", " ", "\n\t", "a", "\x00", "é" * 3000, "word " * 2000]


def test_substring_hashes_depend_on_content_only():
    data = np.frombuffer(b"abcabcabd", np.uint8)
    h = common.Hashes(data).windows(3)
    assert h[0] == h[3] and len({*h.tolist()}) == 4
    assert common.word_ids(b" The\x0bthe\x1fx ").tolist()[0] == common.word_ids(b"the")[0]


def test_membership_filter_has_every_key(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500)
    table = common.membership_filter(spark.createDataFrame([(int(k),) for k in keys], "k long"), "k")
    assert common.may_contain(table, keys.view(np.uint64)).all()
    assert common.may_contain(table, common.mix(np.arange(10_000, dtype=np.uint64))).mean() < 0.01


def test_membership_filter_grows_with_its_keys(spark):
    table = common.membership_filter(spark.range(12_000_000).select(F.xxhash64("id").alias("k")), "k")
    assert common.may_contain(table, common.mix(np.arange(10_000, dtype=np.uint64))).mean() < 0.1


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = token_counts.default_tokenizer()
    texts = [*ODD, "  two  spaces ", "a▁b <s> </s>", "x\ny　z", prose(1, 300), " ", "end "]
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts.with_token_count(documents(spark, texts), "text", path)
    assert got.columns == [*documents(spark, texts).columns, "n_tokens"]
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {i: len(whole.encode(t or "")) for i, t in enumerate(texts)}


def brute_repeats(texts, length):
    where = {}
    for i, t in enumerate(texts):
        for at in range(len(t) - length + 1):
            where.setdefault(t[at : at + length], []).append((i, at))
    cut = [bytearray(len(t)) for t in texts]
    for places in where.values():
        for i, at in places if len(places) > 1 else []:
            cut[i][at : at + length] = b"\x01" * length
    return [bytes(c for c, gone in zip(t, g) if not gone) for t, g in zip(texts, cut)]


def test_repeated_strings_are_cut_exactly(spark):
    passage, short = prose(5, 160), prose(6, 60)
    texts = [
        *ODD, prose(7, 200) + passage, passage + prose(8, 10), prose(9, 90) + passage[300:] + prose(10, 50), passage[: len(passage) // 2],
        short + prose(11, 90), short + prose(12, 90), prose(13, 200), prose(13, 200), prose(13, 199) + "x", "ab" * 400,
    ]
    got = {r.doc_id: bytes(r.kept) for r in repeated_text.cut_repeats(documents(spark, texts)).collect()}
    assert got == dict(enumerate(brute_repeats([(t or "").encode() for t in texts], 400)))
    left = repeated_text.drop_repeats(documents(spark, texts).withColumn("n_chars", common.F.lit(1).cast("long"))).collect()
    # Equal documents (14 and 15) have nothing left; texts that had no words before stay.
    assert {r.doc_id for r in left} == set(range(len(texts))) - {i for i in got if texts[i] and texts[i].strip() and not got[i].strip()}
    assert not {14, 15} & {r.doc_id for r in left}


def test_repeated_passages_of_more_than_50_words_are_cut(spark):
    short = lambda seed, n: " ".join(random.Random(seed).choices([a + b for a in "abcdefgh" for b in "xyz"], k=n))
    passage, fifty = short(50, 51), short(51, 50)
    own = [prose(60 + i, 40) for i in range(6)]
    texts = [f"{own[0]} {passage} end", passage.replace(" ", "\n") + " " + own[1], f"{own[2]} {fifty} x", f"{own[3]} {fifty} y", own[4] + "界" * 200, own[5] + "界" * 200, passage + "\n"]
    assert len(passage) < 200
    docs = documents(spark, texts).withColumn("n_chars", common.F.lit(1).cast("long"))
    left = {r.doc_id: r.text for r in repeated_text.drop_repeats(docs).collect()}
    assert left == {0: own[0] + " end", 1: own[1], 2: texts[2], 3: texts[3], 4: own[4], 5: own[5]}


def test_repeated_words_equal_brute_force(spark):
    rng = random.Random(8)
    pool = [prose(70 + i, 70).split() for i in range(12)]
    texts = []
    for _ in range(60):
        parts = [p[rng.randint(0, 15) : rng.randint(50, 70)] for p in rng.choices(pool, k=3)]
        texts.append([w for p in parts for w in [*p, *prose(rng.random(), rng.randint(0, 9)).split()]])
    where = {}
    for i, t in enumerate(texts):
        for at in range(len(t) - 50):
            where.setdefault(tuple(t[at : at + 51]), []).append((i, at))
    want = {(i, at + k) for places in where.values() if len(places) > 1 for i, at in places for k in range(51)}
    docs = spark.createDataFrame([(i, " ".join(t).encode()) for i, t in enumerate(texts)], "id long, text binary")
    got = repeated_text.repeated_starts(docs, 51, repeated_text.text_words).collect()
    runs = {i: repeated_text.covered_runs(np.array([r["at"] for r in got if r.id == i]), 51) for i in {r.id for r in got}}
    assert want and {(i, at) for i, own in runs.items() for a, z in own for at in range(a, z)} == want


@pytest.mark.parametrize("block", [100, 2])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "_BLOCK", block)  # small blocks spread each group over several
    rng = random.Random(3)
    texts = [*ODD, "a b c", "A b  c", "a b"]
    for seed in range(4):
        words = prose(20 + seed, 150).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common_grams = len(sets[a] & sets[b])
            if sets[a] and 100 * common_grams >= 80 * (len(sets[a]) + len(sets[b]) - common_grams):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(documents(spark, texts), words=4).collect()}
    assert got == {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (prose(80 + i, 90) for i in range(4))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (3, c), (3, d), (2, d), (4, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = near_duplicates.drop_near_duplicates(docs)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, a), (None, b), (3, c), (2, d), (4, None), (None, None)], key=str)
    # What is unique now is no repeat for the next stage.
    assert repeated_text.drop_repeats(left.withColumn("n_chars", common.F.lit(1).cast("long"))).count() == 6


def test_leaks_survive_substitutions_and_clean_texts_stay(spark):
    item = prose(40, 30).split()
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    texts = [*ODD, prose(41, 80), prose(42, 40) + " " + " ".join(item) + " end", " ".join(changed), " ".join(item[:9]) + " " + prose(43, 50)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (5, " ".join(item)), (2, None), (3, "too short"), (None, "")], "item_id long, text string")
    found = sorted(map(tuple, contamination.find_leaks(documents(spark, texts), benchmark).collect()))
    n = len(ODD)
    assert [f[:2] for f in found] == [(n + 1, 1), (n + 2, 1)] and found[0][2:] == (40, 30)
    kept = contamination.drop_contaminated(documents(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {n + 1, n + 2}


def test_leaks_name_every_item_of_the_same_words(spark, scratch):
    one, other = prose(46, 30), prose(47, 30)
    items = [(1, one), (5, one.replace(" ", ", ")), (1, other), (7, other), (9, prose(48, 30)), (None, prose(49, 30))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, one), (2, "x " + other), (3, items[-1][1])], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {tuple(r) for r in contamination.document_leaks(spark, scratch).collect()}
    assert found == {(1, 1, 0, 30), (1, 5, 0, 30), (2, 1, 1, 30), (2, 7, 1, 30), (3, None, 0, 30)}


def test_texts_are_not_shuffled_to_drop_a_few_contaminated_rows(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = documents(spark, [f"start {item} end", "clean text"])
    kept = contamination.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert kept.count() == 1


def test_contaminated_rows_go_whatever_their_id(spark):
    item, clean = prose(44, 30), prose(45, 60)
    docs = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, clean), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = contamination.drop_contaminated(docs, benchmark).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, clean), (1, clean), (2, None)], key=str)


def test_license_places_and_labels(spark):
    texts = [*ODD, "The MIT-License; mit license!", "Apache License, Version 2.0 and CC BY-NC", "permit licenses", "GNU General Public\nLicense 3", "cc by cc by"]
    got = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts), "text").collect()}
    n = len(ODD)
    assert [(got[n + i].n_base, got[n + i].first_word, got[n + i].last_word, got[n + i].base_labels, got[n + i].labels) for i in range(5)] == [
        (2, 1, 3, "mit", "mit"), (2, 0, 6, "apache,cc-by", "apache,apache-2.0,cc-by,cc-by-nc"), (0, None, None, "", ""),
        (1, 0, 0, "gpl", "gpl"), (2, 0, 2, "cc-by", "cc-by"),
    ]
    assert [got[i].n_words for i in range(n)] == [0, 0, 0, 0, 1, 0, 1, 2000] and all(0 <= r.score <= 1 for r in got.values())


def test_quality_ranks_unseen_texts(spark):
    good = [prose(s, 120) for s in range(60)]
    bad = [" ".join(w + "###" for w in prose(100 + s, 120).split()) for s in range(20)]
    docs = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 60), 9) for i in range(80) if i % 4] + [(999, 1, 9), (5, None, 9)], "doc_id long, quality int, text int")
    scores = {r.doc_id: r["_s"] for r in quality.with_quality(docs, "text", quality.learn_ranking(docs, labels), "_s").collect()}
    assert min(scores[i] for i in range(0, 60, 4)) > max(scores[i] for i in range(60, 80, 4))
    assert len(scores) == len(good + bad + ODD) and all(0 <= s <= 1 for s in scores.values())


def test_packing_bounds_are_optimal_and_batches_whole(spark):
    from itertools import combinations

    rng = np.random.default_rng(2)
    lengths, counts = np.arange(1, 12) * 3, rng.integers(1, 50, 11)
    padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    best = min(padded([*b, 33]) for b in combinations(lengths[:-1].tolist(), 3))
    assert padded(packing.optimal_bounds(lengths, counts, 4)) == best
    rows = spark.createDataFrame([(i, n) for i, n in enumerate([None, 0, 5, 5, 10, 64, 65, 700, *range(200)])], "doc_id long, n long")
    got = packing.pack(rows, "doc_id", "n", context=64, buckets=4, batch_tokens=256).toPandas()
    assert got["n_tokens"].sum() == 849 + sum(range(200)) and set(got["doc_id"]) == set(range(208))
    assert (got["n_tokens"] <= got["bucket"]).all() and (got.groupby("batch_id")["bucket"].sum() <= 256).all()


def test_empty_tables(spark):
    none = documents(spark, ["a"]).where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert near_duplicates.near_duplicate_groups(none).isEmpty()
    assert repeated_text.cut_repeats(none).isEmpty()
    assert contamination.find_leaks(none, benchmark).isEmpty()
    assert licenses.find_licenses(none, "text").isEmpty()
    assert packing.pack_documents(none).isEmpty()
    assert quality.with_quality(documents(spark, ["a"]), "text", quality.learn_ranking(none, labels), "s").count() == 1
