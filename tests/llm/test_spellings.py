"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dealerpulse.llm import queries, spellings


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, set()
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, counts[word], len(near[word]), counts[form] if form else None))
    return rows


def counted(documents: list[tuple]) -> dict[str, int]:
    counts = Counter()
    for doc_id, text, *_ in documents:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


@pytest.mark.parametrize("letters", ["ab", "abcdé𝒳"])
def test_index_finds_every_word_with_one_error(letters):
    for seed in range(40):
        rng = random.Random(seed)
        words = sorted({"".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(rng.randint(1, 60))})
        asked = words if seed % 3 else ["abzab", "zzzzz"]
        query, near = spellings.WordIndex(words).one_error(asked, np.array([len(q) - len(q) // 2 for q in asked]))
        expected = {(a, b) for a in asked for b in words if one_apart(a, b) and b.endswith(end := a[len(a) // 2:]) and one_apart(a[:len(a) // 2], b[:len(b) - len(end)])}
        assert sorted((asked[q], words[n]) for q, n in zip(query, near)) == sorted(expected)


@pytest.mark.parametrize("index_words", [100_000, 7])
def test_equals_comparing_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spellings, "INDEX_WORDS", index_words)  # 7: common halves are dealt to several indexes
    monkeypatch.setattr(spellings, "INDEX_CHARS", 400)
    rng = random.Random(index_words)
    counts = {"".join(rng.choices("abé", k=rng.randint(5, 8))): rng.randint(3, 90) for _ in range(400)}
    counts |= {"x" * n: 3 * 4**i for i, n in enumerate(range(5, 13))}  # a long chain of forms
    found = spellings.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(grouped(counts), key=str)


def test_whole_texts_of_odd_documents(spark, documents, tmp_path):
    rng = random.Random(5)
    words = ["Straße", "garden", "gardens", "gardén", "ÉCOLE", "école", "window", "windou", "x" * 300, "ship", "don't"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))), None) for i in range(60)]
    rows += [(1000, None, None), (1001, "", None), (1002, "1 2 3 …", None), rows[0], (None, "garden garden garden", None), (1003, "y" * 200_000 + " window" * 50_000, None)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(r) for r in queries.spelling_variants(spark, str(tmp_path)).collect()}
    assert found == grouped(counted([("" if i is None else i, t) for i, t, _ in rows]))
    documents([(1, None)]).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.spelling_variants(spark, f"{tmp_path}/none").count() == 0
