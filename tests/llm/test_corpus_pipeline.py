"""The stages from raw documents to shards, on small tables."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def tables(spark, folder, docs, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_odd_rows_and_clashing_names(spark, odd_docs, scratch):
    named = odd_docs.selectExpr("*", "1 AS _found", "2 AS _other", "3 AS size", "4 AS copies", "5 AS leaks", "6 AS _copy", "7 AS n_chars")
    got = corpus_pipeline.run(spark, tables(spark, scratch, named, [("a", None), ("b", ""), ("c", "no such words here")]))
    assert got.columns == [*named.columns, "shard", "slot"]
    rows = got.collect()
    assert {(r["_found"], r["_other"], r["size"], r["copies"], r["leaks"], r["_copy"]) for r in rows} == {(1, 2, 3, 4, 5, 6)}
    assert {r.doc_id for r in rows} <= {1, None, 4, 5} and 1 in {r.doc_id for r in rows}


def test_no_documents(spark, no_docs, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, no_docs, [])).count() == 0


def test_what_the_stages_decide(spark, scratch):
    """Made-up texts of two vocabularies, with a near copy, a benchmark passage and a text in no known language."""
    random.seed(2)
    vocabulary = {lang: ["".join(random.choices(letters, k=random.randint(3, 8))) for _ in range(300)] for lang, letters in (("aa", "abcdefgh"), ("bb", "mnopqrst"))}
    docs = [(i, " ".join(random.choices(vocabulary[lang], k=120)), lang, f"s{i % 3}") for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    passage = " ".join(random.choices(vocabulary["aa"], k=15))
    docs += [(500, docs[0][1] + " more", "aa", "s0"), (501, f"{docs[2][1][:300]} {passage} {docs[4][1][:300]}", "aa", "s1"), (502, "жук лес дом " * 60, None, "s2")]
    frame = spark.createDataFrame([(*d, len(d[1])) for d in docs], "doc_id long, text string, lang string, source string, n_chars long")
    folder = tables(spark, scratch, frame, [("item", passage)])
    stages = {}
    for name, stage in corpus_pipeline.STAGES:
        frame = stage(spark, frame, folder).cache()
        stages[name] = frame.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in stages.items()}
    assert ids["language ID"] == set(range(200)) | {500, 501}
    assert ids["n-gram Jaccard join"] == ids["benchmark decontamination"] == set(range(200)) | {501}
    cleaned = {r.doc_id: r for r in stages["benchmark decontamination"]}
    assert passage not in cleaned[501].text and cleaned[501].n_chars == len(cleaned[501].text) and cleaned[7].text == docs[7][1]
    shards = Counter(r.shard for r in stages["sharding"])
    assert len(stages["sharding"]) == len(stages["mixing sources to target weights"]) and max(shards.values()) - min(shards.values()) <= 1
    spark.catalog.clearCache()
