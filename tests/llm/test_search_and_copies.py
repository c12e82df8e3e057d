"""Vector search, components, SimHash and SpotSigs against brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from dealerpulse.llm import search, simhash, spotsigs
from dealerpulse.llm.components import connected_components


def best(vectors, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    for q in sorted(i for i in whole if i % 3 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1))


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=10).round(1).tolist()) for i in range(90)]
    vectors += [(100 + i, vectors[7][1]) for i in range(8)] + [(120, [1.0, 2.0]), (121, []), (123, [2.0**40, -(2.0**41)])]
    odd = [(200, None), (201, [1.0, None]), (204, [float("nan")] * 10), (207, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in [*vectors, *odd]], "vec_id long, embedding array<double>, score int")
    found = search.top_inner_products(table, F.col("vec_id") % 3 == 0, k=5, block_vectors=16, stripe_blocks=2, block_queries=7, step=3)
    assert sorted(map(tuple, found.collect())) == list(best(vectors, 5))
    assert search.top_inner_products(table.limit(0), F.col("vec_id") % 3 == 0).count() == 0


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i + 1, i) for i in range(1, 30)] + [(i, 100) for i in range(101, 120)] + [(201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 120)}, 200: 200, 201: 200}


def test_near_copies_equal_brute_force(documents):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    base = [list(rng.choice(words, 300)) for _ in range(12)]
    texts = [" ".join(w if rng.random() > 0.004 else "edit" for w in base[i % 12]) for i in range(80)]
    rows = [(i + 10, t) for i, t in enumerate([*texts, "", None, " \n", "One", "ONE", "one two"])]
    prints = {i: simhash.simhash(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3) for a in prints}
    found = simhash.near_copies(documents(rows)).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == group and len(found) == len(rows)
    assert {row["doc_id"]: int(row["fingerprint"], 16) for row in found} == {i: n % (1 << 64) for i, n in prints.items()}
    assert prints[10 + 80] == 0 and len(set(group.values())) < 60


def test_adjacent_cells_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("node")).write.parquet(f"{tmp_path}/nodes")
    simhash.near_fingerprints(spark.read.parquet(f"{tmp_path}/nodes")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_edits_follow_the_next_document(documents):
    texts = {5: "the quick fox and the lazy dog", 2: "", 9: None, 7: "naïve über the Straße of gold", 30: "the quick fox and the lazy dog"}
    found = {row["doc_id"]: row for row in spotsigs.edit_fingerprints(documents(list(texts.items()))).collect()}
    order = sorted(texts)
    for i, doc_id in enumerate(order):
        text, after = texts[doc_id] or "", texts[order[(i + 1) % len(order)]] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id]["n_chars"] == len(text)
    assert found[5]["fingerprint"] == found[30]["fingerprint"] != found[7]["fingerprint"]
    assert found[2]["near_edited"] == 1 and 0 < found[5]["near_edited"] < 1 and found[5]["near_next"] == 0


def test_similar_lists_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    lists = [sorted({*rng.integers(0, 60, 25).tolist()}) for _ in range(12)]
    lists += [sorted({*x[:-1], 99}) for x in lists] + [[], lists[0]]
    signed = spark.createDataFrame(list(enumerate(lists)), "doc_id long, chains array<long>")
    near = lambda a, b: len({*a} & {*b}) / len({*a} | {*b})
    want = {(a, b) for a in range(24) for b in range(a + 1, 24) if near(lists[a], lists[b]) >= 0.7}
    assert {(r["a"], r["b"]) for r in spotsigs.similar_documents(signed, 0.7).collect()} == want and want
    assert {r["doc_id"]: r["representative"] for r in spotsigs.list_members(signed).collect()}[25] == 0


def test_fingerprints_cover_texts_without_common_words(documents):
    # Made-up texts that begin alike: Russian, Chinese and rows of numbers.
    starts = [("первый второй", "слово{} дом{}", " "), ("第一", "{:c}{:c}", ""), ("10 20", "{} {}", " ")]
    for first, pattern, between in starts:
        number = (lambda i, k: 0x4E00 + 977 * i + 13 * k) if between == "" else (lambda i, k: 1000 * i + k)
        rows = [(i, between.join([first, *(pattern.format(number(i, k), number(i, k) + 7) for k in range(40))])) for i in (1, 2, 3)]
        for row in spotsigs.edit_fingerprints(documents(rows)).collect():
            assert row["near_next"] < 0.2 < row["near_edited"] < 0.8
