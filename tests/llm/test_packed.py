"""Packed tables of sums against plain counting. All keys and texts are made up."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickflow.llm import packed, quality


def test_packed_numbers_come_back():
    for values in ([], [0], [-1, 2**63 - 1, -(2**63), 7], range(1000)):
        assert packed.unpack(packed.pack(np.array(values, np.int64))).tolist() == list(values)


def test_sums_by_key_are_complete_and_small(spark):
    draw = np.random.default_rng(4)
    words = draw.integers(2, 1 << 32, 3000)
    parts, wanted = [], Counter()
    for _ in range(3):
        keys, n = np.unique(draw.choice(words, 60000) << 32 | draw.choice(words, 60000), return_counts=True)
        parts += packed.packed_rows(keys, n).to_pylist()
        wanted.update(dict(zip(keys.tolist(), n.tolist(), strict=True)))
    table = packed.summed(spark.createDataFrame([(r["range"], r["data"]) for r in parts], packed.PACKED)).cache()
    assert {r.key: r.n for r in packed.entries(table, "n").collect()} == wanted
    assert sum(len(c) for r in table.collect() for c in r["data"]) < 7 * len(wanted)
    bits = packed.key_bits(table, 24)
    assert packed.maybe_known(bits, np.array(list(wanted))).all()
    assert packed.maybe_known(bits, draw.integers(-(1 << 63), 1 << 63, 10000)).mean() < 0.05


def test_few_chosen_texts_stay_where_they_are(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, None), (4, "")], "doc_id bigint, text string")
    chosen = spark.createDataFrame([(1,), (1,), (None,), (3,), (4,)], "doc_id bigint")
    plans = []
    for limit in (0, 10):
        texts = quality.chosen_texts(docs, chosen, limit)
        assert sorted(r.text for r in texts.collect()) == ["a", "b"]
        plans.append(texts._jdf.queryExecution().executedPlan().toString())
    assert "SortMergeJoin" in plans[0] and "SortMergeJoin" not in plans[1]


def test_pairs_asked_by_many_texts_reach_each_of_them(spark):
    texts = ["red fox ran far", "red fox red fox red fox", "", None, "fox ran", "blue fish swam"]
    docs = spark.createDataFrame([(i % 5 or None, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    counts = quality.count_pairs(docs.where(F.col("text").like("%fox%")).select("text")).cache()
    found = []
    for common in (0, 1000):
        rows = quality.perplexities(docs, counts, quality.fit_words(counts, common_pairs=common)).collect()
        found.append(sorted((r["size"], r.doc_id or 0, round(r.perplexity or 0, 2)) for r in rows))
    assert found[0] == found[1] and len(found[0]) == len(texts)
