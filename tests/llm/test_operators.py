"""The text operators on small rows made for these tests, odd ones included."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinarc.llm import (
    decontamination,
    jaccard_join,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    queries,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from clinarc.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=("a",)):
    rows = [(i, text, "en", sources[i % len(sources)], len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice("bcdfgklm") + pick.choice("aeiou") + pick.choice("nrst") + str(pick.randrange(40)) for _ in range(words))


# Sharding ---------------------------------------------------------------------------------


def test_shards_are_even_and_share_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else None if i % 2 else "rare", "x") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    placed = sharding.interleave_shards(docs, 7).collect()
    sizes = Counter(r.shard for r in placed)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(7):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sizes[shard]))
    for source in ("hot", "rare", None):
        counts = [sum(r.source == source for r in placed if r.shard == s) for s in range(7)]
        assert max(counts) - min(counts) <= 2
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.interleave_shards(docs.repartition(5), 7).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in placed}


def test_shards_place_repeated_and_null_rows(spark):
    docs = spark.createDataFrame([(None, None)] * 3 + [(1, "a")] * 5, "doc_id long, source string")
    placed = sharding.interleave_shards(docs, 4)
    assert sorted((r.shard, r.slot) for r in placed.collect()) == [(s, i) for s in range(4) for i in range(2)]
    assert sharding.interleave_shards(docs.limit(0), 4).count() == 0


# Mixing -----------------------------------------------------------------------------------


def test_targets_are_capped_and_shared_again():
    targets = mixing.targets_by_weight({"a": 10, "b": 100, None: 100})
    assert targets["a"] == 30
    assert targets["b"] == pytest.approx(120) and targets[None] == pytest.approx(60)


def test_flow_uses_overlap_to_fill_the_narrow_source():
    # The shared documents must go to b, as a can be filled by its own.
    taken = mixing.route_words({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100}, repeats=1)
    assert taken == {("a",): 100, ("a", "b"): 100}
    assert mixing.route_words({("a",): 10}, {"a": 25}, repeats=3) == {("a",): 25}


def test_mixture_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(i, "abc"[min(2, i // 400)] if i < 900 else None, i % 17) for i in range(1000)], "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs).collect()
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r.source == source]
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, abs=17)
        assert max(r.copies for r in own) <= 3
        assert own[0].source_size == sum(r["size"] for r in own)
    listed = docs.withColumn("source", F.expr("IF(doc_id % 2 = 0, array('x', source), array('x'))"))
    assert mixing.mix_sources(listed).count() == 1000


def test_taking_the_mix_repeats_rows(spark):
    docs = documents(spark, ["a b c", "d e", None, ""] * 30, ("s", None, "t"))
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    assert taken.exceptAll(docs.union(docs).union(docs)).count() == 0
    assert mixing.take_mix(docs.limit(0)).count() == 0


def test_taking_the_mix_keeps_columns_named_like_its_own(spark):
    docs = documents(spark, ["a b c", "d e"] * 20, ("s", "t")).selectExpr("*", "doc_id AS copies", "'x' AS target", "'y' AS size", "1 AS _order", "2 AS row")
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns and taken.count() >= 20
    assert taken.distinct().exceptAll(docs).count() == 0


# Licences ---------------------------------------------------------------------------------


def test_license_detections_and_suppression(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0 (the License)",
        "GNU Affero General Public License v3; see the MIT license. mit LICENSE",
        "no notice at all", None, "", "SPDX-License-Identifier: BSD-3-Clause",
    ]
    found = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    labels = [[d.label for d in r.detections] for r in found]
    assert labels == [["apache-2.0"], ["agpl-3.0", "mit", "mit"], [], [], [], ["bsd-3-clause"]]
    assert [(p.start, p.label) for p in found[1].phrases] == [(2, "gpl"), (8, "mit"), (10, "mit")]
    assert [r.n_words for r in found] == [10, 12, 4, 0, 0, 6]


def test_license_names_without_the_word_license(spark):
    texts = ["Available under Creative Commons Attribution 4.0", "released under BSD 3-Clause", "permit the vim and python limits"]
    found = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[d.label for d in r.detections] for r in found] == [["cc-by"], ["bsd-3-clause"], []]


def test_license_texts_without_their_title(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
    texts = {
        grant + ", subject to the following conditions:": "mit",
        grant + ".\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"": "mit-0",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that": "bsd",
        "Neither the name of the copyright holder nor the names of its\n * contributors may be used to endorse or promote products derived from\n * this software": "bsd-3-clause",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3.0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    }
    found = licenses.scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [[d.label for d in r.detections] for r in found] == [[label] for label in texts.values()]


def test_license_sentences_hold_their_keyword():
    for line in licenses.SENTENCES.strip().splitlines():
        _, _, keyword, sentence = line.split(" | ")
        assert keyword in sentence


def test_license_phrases_agree_with_a_word_scan(spark):
    pick = random.Random(1)
    pieces = ["MIT", "license", "Apache", "general", "public", "x", "É", ".", "-", "\n", "licensemit"]
    texts = [" ".join(pick.choice(pieces) for _ in range(pick.randrange(60))) for _ in range(200)]
    for row in licenses.scan_licenses(documents(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text))
        want = [i for i in range(len(words)) if words[i : i + 2] in (["mit", "license"], ["apache", "license"]) or words[i : i + 3] == ["general", "public", "license"]]
        assert row.n_words == len(words) and [p.start for p in row.phrases] == want


# URLs -------------------------------------------------------------------------------------


def test_url_policy_and_parts(spark):
    urls = ["https://A.example.org/es/1?x#y", "http://example.org/en/12", "ftp://b.example.org", "https://notexample.org/es/", None, "no scheme", "x://free-casino.example.net/"]
    model = url_filter.train_default(spark)
    policy = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id long, url string")
    found = url_filter.judge_urls(rows, model, policy).orderBy("id").collect()
    assert [r.rule for r in found] == ["example.org/es/", "example.org/en/1", None, "org/", None, None, None]
    assert (found[0].host, found[0].path) == ("a.example.org", "/es/1")
    assert (found[5].host, found[5].path) == ("", "")
    assert found[6].verdict == "block"
    assert all(r.verdict in ("allow", "block") for r in found)


def test_url_regression_on_held_out_words(spark):
    labelled = url_filter.labelled_urls()
    train = spark.createDataFrame([x for i, x in enumerate(labelled) if i % 5], "url string, label double")
    held = spark.createDataFrame([x for i, x in enumerate(labelled) if i % 5 == 0], "url string, label double")
    judged = url_filter.judge_urls(held, url_filter.train(train), [], threshold=0.5).collect()
    assert sum((r.verdict == "block") == (r.label == 1) for r in judged) >= 0.85 * len(judged)


# Quality rules ----------------------------------------------------------------------------


def test_ledger_policies_and_ablation(spark):
    texts = ["good words here make a long enough text for everyone", "short", None, "SHOUTING ALL OF THE TIME IS NOT GOOD AT ALL", "a b c d e " * 9]
    ledger = quality_rules.rule_ledger(documents(spark, texts))
    first, second = (
        [r.kept for r in quality_rules.apply_policy(ledger, version).orderBy("doc_id").collect()] for version in (1, 2)
    )
    assert first == [True, False, False, True, False] and second == [True, False, False, False, False]
    report = {r.rule: (r.failed, r.removed_alone) for r in quality_rules.ablation(ledger, 2).collect()}
    assert report["too_few_words"] == (2, 2) and report["mostly_upper_case"] == (1, 1) and report["symbol_heavy"] == (0, 0)


# Classifiers ------------------------------------------------------------------------------


def test_toxicity_on_held_out_documents(spark):
    # Invented texts; "vile rotten" stands for abuse.
    texts = [prose(i, 60) + (" you vile rotten thing" if i % 4 == 0 else " you kind old thing") for i in range(400)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 300"))
    scored = toxicity.score_toxicity(docs, model).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scored if 300 <= r.doc_id < 400) >= 95
    assert all(0 <= r.score <= 1 and r.toxic is not None for r in scored)


def test_toxicity_without_documents_to_learn_from(spark):
    docs = documents(spark, [prose(1, 20), None, ""])
    model = toxicity.train_toxicity(docs, spark.createDataFrame([(9, 1), (0, None)], "doc_id long, toxic int"))
    assert len({r.score for r in toxicity.score_toxicity(docs, model).collect()}) == 1
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_quality_on_held_out_documents(spark):
    texts = [prose(i, 80) if i % 5 else re.sub(" ", "%%% ", prose(i, 80)) for i in range(400)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 5 > 0).cast("int").alias("quality"))
    model = quality_classifier.train_quality(docs, labels.where("doc_id < 200"))
    scored = quality_classifier.score_quality(docs.withColumn("kept", F.lit("x")), model).collect()
    assert sum(r.kept == (r.doc_id % 5 > 0) for r in scored if 200 <= r.doc_id < 400) >= 190
    assert all(0 <= r.quality <= 1 for r in scored) and len(scored) == 402


def test_quality_without_documents_to_learn_from(spark):
    docs = documents(spark, [prose(1, 80), None])
    model = quality_classifier.train_quality(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.quality for r in quality_classifier.score_quality(docs, model).collect()} == {0.5}


def test_quality_learns_from_documents_without_a_label(spark):
    texts = [prose(i, 80) if i % 5 else "### ".join(prose(i, 80).split()) for i in range(300)]
    docs = documents(spark, texts)
    labels = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 5 > 0).cast("int").alias("quality"))
    model = quality_classifier.train_quality(docs, labels, handed_over=200)
    alone = quality_classifier.train_quality(docs, labels, rounds=1)
    assert (model.metadata != alone.metadata).any()


def test_good_documents_keep_their_columns(spark):
    docs = documents(spark, [prose(i, 40) for i in range(20)] + [None]).selectExpr("*", "'a' AS views", "'b' AS quality", "'c' AS kept")
    labels = spark.range(20).selectExpr("id AS doc_id", "1 AS quality")
    good = quality_classifier.keep_good(docs, quality_classifier.train_quality(docs, labels))
    assert good.columns == docs.columns and good.exceptAll(docs).count() == 0 and good.count() >= 20


# Decontamination --------------------------------------------------------------------------


def test_leaks_in_any_order(spark):
    item = [f"w{i}" for i in range(40)]
    texts = [" ".join(item), "x " * 9 + " ".join(item[20:]) + " y z " + " ".join(item[:20]), " ".join(item[:12]), None, "", prose(1, 300)]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {0, 1} and found[1].coverage == 1.0
    assert [t.words for t in found[1].tiles] == [20, 20]
    assert sorted(r.doc_id for r in decontamination.remove_leaks(docs, benchmark).collect()) == [2, 3, 4, 5]
    parts = decontamination.find_leaks(docs, benchmark.union(benchmark.selectExpr("item_id + 10", "text")), block_bytes=1)
    assert sorted((r.doc_id, r.item_id) for r in parts.collect()) == [(0, "17"), (0, "7"), (1, "17"), (1, "7")]


def tile_by_hand(one, two, least):
    """Greedy string tiling by trying every pair of positions."""
    one, two, tiles = list(one), list(two), []
    while True:
        best = (least - 1, 0, 0)
        for j in range(len(two)):
            for i in range(len(one)):
                n = 0
                while i + n < len(one) and j + n < len(two) and one[i + n] == two[j + n] is not None:
                    n += 1
                best = max(best, (n, -j, -i)) if n >= least else best
        n, j, i = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append((i, j, n))
        one[i : i + n], two[j : j + n] = [None] * n, [None] * n


def test_tiles_agree_with_a_search_by_hand():
    pick = random.Random(2)
    for turn in range(150):
        letters = "ab" if turn % 3 else "abcdef"
        one, two = ("".join(pick.choice(letters) for _ in range(pick.randrange(40))) for _ in range(2))
        hashed = [np.array([ord(c) * 7919 for c in text], np.uint64) for text in (one, two)]
        assert decontamination.greedy_tiles(*hashed, 3) == tile_by_hand(one, two, 3)


def test_leaks_into_a_very_long_text_of_equal_words(spark):
    docs = documents(spark, ["same " * 1_000_000, "same " * 150, "same " * 10])
    benchmark = spark.createDataFrame([(1, "same " * 200)], "item_id long, text string")
    found = {r.doc_id: r.coverage for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {0: 1.0, 1: 0.75}


def test_short_items_leak_as_whole_phrases(spark):
    docs = documents(spark, ["who wrote the Iliad?", "who wrote this", "the iliad", "x who, wrote the iliad x"])
    benchmark = spark.createDataFrame([(1, "Who wrote the Iliad"), (2, "... !")], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_leaks(docs, benchmark).collect()) == [0, 3]


def test_leaking_documents_without_an_id_are_removed(spark):
    item = prose(4, 50)
    docs = spark.createDataFrame([(None, item, 1), (None, "clean", 2), (3, item, 3), (3, "clean", 4)], "doc_id long, text string, tiles int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.tiles for r in decontamination.remove_leaks(docs, benchmark).collect()) == [2, 4]
    assert decontamination.remove_leaks(docs, benchmark.limit(0)).count() == 4
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


# Similar documents ------------------------------------------------------------------------


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_components_agree_with_all_pairs(spark, width, percent):
    pick = random.Random(width)
    texts = []
    for family in range(25):
        base = prose(family, pick.choice([3, 12, 30, 90, 400])).split()
        for _ in range(pick.randrange(1, 9)):
            copy = list(base)
            for _ in range(pick.randrange(0, max(1, len(base) // 25) + 1)):
                copy[pick.randrange(len(copy))] = "edited" + str(pick.randrange(9))
            texts.append(" ".join(copy))
    texts += [None, "", " \n", texts[0], texts[0].upper(), "one two", "one two"]
    order = list(range(len(texts)))
    pick.shuffle(order)
    texts = [texts[i] for i in order]
    found = {r.doc_id: r for r in jaccard_join.similar_documents(documents(spark, texts), width, percent).collect()}

    sets = []
    for text in texts:
        words = (text or "").lower().split()
        span = min(width, len(words))
        sets.append({tuple(words[i : i + span]) for i in range(len(words) - span + 1)} if words else set())
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(root))
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_key(percent):
    pick = np.random.default_rng(percent)
    pairs = 0
    for size in [*range(1, 41), 63, 64, 127, 128, 300]:
        for _ in range(400 if size <= 40 else 40):
            shared = int(pick.integers(-(-size * percent // 100), size + 1))
            most = shared * 100 // percent - size
            extra = int(pick.integers(0, most + 1))
            values = pick.integers(0, 1 << 64, size + extra, np.uint64)
            one, other = np.sort(values[:size]), np.sort(values[size - shared :])
            if shared == size and not extra:
                continue
            pairs += 1
            assert 100 * shared >= percent * (size + extra)
            assert np.intersect1d(jaccard_join.band_keys(one, percent), jaccard_join.band_keys(other, percent)).size, (size, len(other), shared)
    assert pairs > 1000


def test_sets_of_very_different_size_share_a_key():
    values = np.random.default_rng(3).integers(0, 1 << 64, 10_001, np.uint64)
    one, other = np.sort(values[:5_001]), np.sort(values)
    assert np.intersect1d(jaccard_join.band_keys(one, 30), jaccard_join.band_keys(other, 30)).size


def test_short_texts_that_differ_by_one_word_are_linked(spark):
    texts = [text for i in range(400) for text in (prose(1000 + i, 8), prose(1000 + i, 8) + " end")]
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(documents(spark, texts), 5, 80).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_one_of_each_group_stays(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 100)
    text = prose(5, 100)
    docs = documents(spark, [text, text, text + " end", prose(6, 50), None, None]).union(documents(spark, [text]))
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]
    assert jaccard_join.keep_one_of_each(docs.limit(0)).count() == 0


# WARC -------------------------------------------------------------------------------------


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://www.example.org/a", long), (2, "http://www.example.org/a", long), (3, None, None), (4, "odd \r\n url", "short"), (5, "http://b.example.org/", "short"), (6, "http://www.example.org/a", long)]
    rows += [(i, f"https://example.net/{i}", f"page {i}") for i in range(10, 40)]
    root = work_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), root)
    found = {r.page_id: r for r in warc.read_archives(spark, root).collect()}
    assert {i: r.url for i, r in found.items()} == {r[0]: r[1] for r in rows}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 6, 2: 6}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert found[page_id].payload_bytes == len(data)
        assert found[page_id].payload is None or bytes(found[page_id].payload) == data
    wanted = spark.createDataFrame([("http://www.example.org/a",), ("https://example.net/25",), ("http://missing/",), (None,), ("odd \r\n url",)], "url string")
    assert sorted(r.page_id for r in warc.look_up(wanted, root).collect()) == [1, 2, 4, 6, 25]


def test_records_follow_the_archive_format():
    page = "<p>é</p>".encode()
    digest = hashlib.sha1(page).hexdigest()
    record = warc.format_record(7, "http://example.org/a b", page, digest, len(page), "response", None)
    head, http, body = record.split(b"\r\n\r\n")[:3]
    assert b"WARC-Target-URI: http://example.org/a%20b" in head and b"Content-Type: application/http; msgtype=response" in head
    assert f"Content-Length: {len(http) + 4 + len(page)}".encode() in head
    assert http.startswith(b"HTTP/1.1 200 OK\r\n") and f"Content-Length: {len(page)}".encode() in http and body == page
    assert warc.parse_record(record)["url"] == "http://example.org/a b"
    again = warc.format_record(8, None, b"", digest, len(page), "revisit", 7)
    assert b"WARC-Profile: " in again and b"Content-Length: 0\r\n" in again
    assert warc.parse_record(again) | {"url": None, "payload": None} == warc.parse_record(again)


def test_store_addresses(spark):
    assert warc.arrow_address("s3a://bucket/pages") == "s3://bucket/pages"
    assert warc.arrow_address("wasbs://box@name.blob.core.windows.net/x") == "abfss://box@name.dfs.core.windows.net/x"
    assert warc.arrow_address("hdfs://host:8020/x") == "hdfs://host:8020/x"
    assert warc.shared_address(spark, "/data/x") == "file:/data/x"
    assert warc.shared_address(spark, "file:///data/x").startswith("file:/")


def test_empty_pages(spark):
    root = work_dir(spark, "warc-test")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, root)
    assert warc.read_archives(spark, root).count() == 0


# Queries over the shared tables -------------------------------------------------------------


@pytest.mark.parametrize("query", [
    queries.even_shards, queries.license_notices, queries.source_mixture, queries.similar_document_groups, queries.archived_pages,
    queries.url_verdicts, queries.quality_ledger, queries.toxicity_scores, queries.document_quality,
])
def test_queries_answer_for_every_row_of_odd_tables(spark, odd_root, query):
    found = query(spark, odd_root)
    key, table = ("page_id", "pages") if "page_id" in found.columns else ("doc_id", "documents")
    wanted = queries.read_table(spark, odd_root, table).select(key)
    ids = found.select(key).cache()
    assert ids.exceptAll(wanted).count() == 0 and wanted.exceptAll(ids).count() == 0


def test_unsigned_checksums(spark, odd_root):
    docs = queries.read_table(spark, odd_root, "documents").dropDuplicates(["doc_id"]).select("doc_id", "text")
    for row in queries.even_shards(spark, odd_root).join(docs, "doc_id").limit(50).collect():
        data = (row.text or "").encode()
        assert row["size"] >= 8 and (row.text_crc32 == zlib.crc32(data)) == (row["size"] == len(data) + 8)
