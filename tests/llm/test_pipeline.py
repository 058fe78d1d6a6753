"""The corpus pipeline as a whole, on a small corpus made for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    pick = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in ("a", "ei", "o") for c in ("nd", "r", "st", "l")]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    texts = {i: prose(120) for i in range(200)}
    item = prose(60)
    bad = set(range(0, 200, 8))
    for i in bad:
        texts[i] = "$$$ ".join(texts[i].split())
    texts |= {300: texts[1], 301: texts[2] + " end", 302: prose(30) + " " + item, 303: None, 304: ""}
    rows = [(i, text, "en", "ab"[i % 2], len(text or ""), "mine") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i not in bad), 0) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    clean = set(range(200)) - bad
    assert not kept & (bad | {300, 301, 302})
    # The mixture takes less than all of the source with the smaller weight.
    assert kept <= clean | {303, 304} and {i for i in clean if i % 2 == 0} <= kept
    assert all(r.copies == "mine" for r in found)
    assert {r.shard for r in found} == set(range(corpus_pipeline.SHARDS))
