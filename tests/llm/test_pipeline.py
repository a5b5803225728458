"""The whole pipeline on made-up documents: junk, copies, shared passages and benchmark texts go, clean texts stay."""

import os
import random

import corpus_pipeline


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def test_pipeline(spark, tmp_path, scratch):
    shared, item = prose(1, 80), prose(2, 40)
    junk = ["$$$ !!! 111 @@@ ### " * 20 + str(i) for i in range(30)]
    good = [prose(100 + i) for i in range(30)]
    texts = [*good, good[0], good[1] + " more", prose(3) + " " + shared, prose(4) + " " + shared, prose(5) + " " + item + " " + prose(6), *junk]
    docs = [(i, t, "en", "web", len(t), "x") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, kept string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 35)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    batches = corpus_pipeline.run(spark, str(tmp_path), scratch)
    clean = {r.doc_id: r.text for r in spark.read.parquet(f"{scratch}/benchmark-decontamination").collect()}
    assert set(clean) == {*range(30), 32, 33}
    assert all(clean[i] == good[i] for i in range(30)) and not any(shared[:300] in t for t in clean.values())
    assert {r.doc_id for r in batches.select("doc_id").collect()} == set(clean)
    stamp = os.path.getmtime(f"{scratch}/packing/_SUCCESS")
    assert corpus_pipeline.run(spark, str(tmp_path), scratch).count() == batches.count()
    assert os.path.getmtime(f"{scratch}/packing/_SUCCESS") == stamp
