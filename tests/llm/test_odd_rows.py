"""Long strings, missing ids and repeated rows in surrogates, mixing and the pipeline's stages (all data made up for the tests)."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from dealerpulse.llm import mixing, surrogates

pipeline = pytest.importorskip("corpus_pipeline")


def test_surrogates_of_very_long_names_hosts_and_numbers(documents):
    long = ["Mr. A" + "b" * 5_000, "see me@" + "a." * 20_000 + "test", "Mrs. W" + "王" * 20_000, "Mr. " + "A. " * 9_000 + "Sun", "Dr. " * 9_000 + "Sun", "Mr. O" + "'N" * 9_000,
            "0" + "1" * 50_000, "1-" * 30_000, "x" * 2_000_000 + " Mr. Sun", "A" * 30_000 + "@b.test", "10." * 20_000, "Dr. " * 5 + "Sun"]
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_private(documents(list(enumerate(long))), "k").collect()}
    assert len(found) == len(long) and all("Sun" not in text for i, text in found.items() if i not in (3, 4))
    assert found[3].endswith("Sun") and found[4].endswith("Sun")  # the stated limit: five titles or initials in a row
    assert "bbb" not in found[0] and "王王" not in found[2] and found[9].endswith("@example.org")


def test_numbers_stay_valid_ones(documents):
    texts = ["card 4111 1111 1111 1111", "card 5500-0000-0000-0004", "call +1 (499) 555-6503", "call +351 912 345 678", "call +4930 1234567"]
    found = [r["text"] for r in surrogates.replace_private(documents(list(enumerate(texts))), "k").orderBy("doc_id").collect()]
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(texts, found))
    for text, issuer in zip(found[:2], ("41", "55")):
        digits = [int(d) for d in re.sub(r"\D", "", text)]
        assert text[5:7] == issuer and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    assert [text[5:].split(" ")[0][:4] for text in found[2:]] == ["+1", "+351", "+493"] or found[4].startswith("call +49")


@pytest.fixture(scope="module")
def odd_rows():
    words = lambda n, start=0: " ".join(f"w{i}" for i in range(start, start + n))
    return [(None, words(700), "a"), (None, words(700), "a"), (None, words(90, 5_000), None), (1, words(400, 9_000), "a"), (1, words(400, 9_000), "a"), (1, words(30, 20_000), "b"),
            (2, None, "b"), (3, "", None), (4, words(1_000, 30_000), "b"), (5, words(200, 40_000), None)]


def test_mix_takes_from_each_row_on_its_own(documents, odd_rows):
    table = documents(odd_rows)
    laid, taken = mixing.mix_sources(table, block_words=16, shards=4)
    expected = Counter(r["doc_id"] for r in mixing.taken_words(laid, taken).collect() for _ in range(r["taken"]))
    mixed = mixing.mixed_documents(table, laid, taken)
    assert mixed.columns == table.columns
    rows = mixed.collect()
    assert Counter(r["doc_id"] for r in rows for _ in r["text"].split()) == expected
    assert len(rows) <= len(odd_rows) and expected[None] > 1000


def test_mix_meets_targets_worked_out_by_hand(documents):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(100)), "a" if i < 2 else "b" if i < 52 else None) for i in range(92)]  # 200, 5000 and 4000 words
    laid, taken = mixing.mix_sources(documents(rows), block_words=10, shards=8)
    totals = Counter()
    for r in mixing.taken_words(laid, taken).collect():
        totals["a" if r["doc_id"] < 2 else "b" if r["doc_id"] < 52 else None] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    # 13,800 words by 5 : 2 : 1; a stops at 400, then b and null share the rest by 2 : 1, which b can take in part: 8933 of at most 10,000.
    assert {s: round(n / 10) for s, n in totals.items()} == {"a": 40, "b": 893, None: 447}


def test_stages_keep_rows_without_id_and_one_of_equal_rows(spark, documents, odd_rows):
    table = documents(odd_rows)
    kept = pipeline.drop_near_copies(spark, table, "").collect()
    assert Counter(r["doc_id"] for r in kept) == {None: 2, 1: 2, 2: 1, 4: 1, 5: 1}  # 2 and 3 are both empty; equal rows once
    assert pipeline.hide_private_data(spark, table, "").count() == len(odd_rows)
    assert pipeline.mix_to_weights(spark, table, "").columns == table.columns + ["n_chars"]
    packed = pipeline.pack_sequences(spark, table, "")
    assert packed.where("doc_id is null").count() >= 3 and packed.count() >= len(odd_rows)


@pytest.mark.parametrize("stage", [pipeline.drop_near_copies, pipeline.hide_private_data, pipeline.mix_to_weights, pipeline.pack_sequences])
def test_stages_take_empty_tables(spark, documents, stage):
    assert stage(spark, documents([]), "").count() == 0
