"""Encoding, token files and packing against the tokenizer itself and exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dealerpulse.llm.encoding import WordEncoder
from dealerpulse.llm.packing import closest_filling, pack_documents, plan_windows, sequences
from dealerpulse.llm.token_files import BATCH_SEQUENCES, TokenFile, TokenFileWriter, read_token_files, write_token_files
from dealerpulse.session import new_work_dir

# Made-up texts with white space, marks and letters that are hard to cut.
TEXTS = ["", " ", "\n", "a  b", " a ", "a\n\n\nb", "a \n b\t\tc", "x\x1cy .\x1c. z", "don't 's I'll", "<|endoftext|> a<|endoftext|>", "a <|endoftext|> b", "é ́a é", "ΑΣ ΑΣ. Σ",
         "日本 語　x", "word*** ***", "\t\nx \x85 y", "İ I ı", "ß, ẞ.", "a\n\nb c.\nD, e", "Ünï çà, ñ!!"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_tokenizers_ids(tokenizer_json, name):
    encoder, tokenizer = WordEncoder(tokenizer_json(name), limit=5), Tokenizer.from_str(tokenizer_json(name))
    for text in [*TEXTS, *TEXTS, "long text " * 150_000]:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want
    assert encoder.encode([None]) == [b""]


@pytest.mark.parametrize(("name", "want"), [("byte_bpe_50k.json", [64, 220, 50256, 275]), ("word_bpe_49k.json", [320, 49407, 321])])
def test_an_added_tokens_string_gives_its_id(tokenizer_json, name, want):
    assert np.frombuffer(WordEncoder(tokenizer_json(name)).encode(["a <|endoftext|> b"])[0], "<u4").tolist() == want


def test_a_token_file_gives_any_sequence(tmp_path):
    ids = np.arange(3 * BATCH_SEQUENCES * 4 + 5, dtype=np.uint16)
    writer = TokenFileWriter(f"file://{tmp_path}/a.arrow", 4, np.dtype(np.uint16))
    for part in np.split(ids, [1, 900, 2500]):
        writer.add(part)
    writer.close()
    file = TokenFile(f"file://{tmp_path}/a.arrow")
    assert len(file) == 3 * BATCH_SEQUENCES + 2
    assert file.sequence(BATCH_SEQUENCES + 1)[0].tolist() == ids[4 * BATCH_SEQUENCES + 4:][:4].tolist()
    assert file.sequence(len(file) - 1)[1].tolist() == [True, False, False, False]
    assert (file.tokens(3, 2900) == ids[3:2900]).all()


def test_token_files_round_trip(spark, documents, tokenizer_json):
    tokenizer = tokenizer_json("word_bpe_49k.json")
    rows = [(i * 3, text) for i, text in enumerate([*TEXTS, None, "b " * 5000])] + [(3, "again")]
    index = write_token_files(documents(rows), tokenizer, new_work_dir(spark, "test"), 1, length=64, file_tokens=500)
    ids = WordEncoder(tokenizer)
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        own = ids.encode([text])[0] + b"\1\0\0\0"
        want.append((doc_id, start, len(own) // 4, zlib.crc32(own)))
        start += len(own) // 4
    assert sorted(map(tuple, read_token_files(index).collect())) == sorted(want)


def test_no_documents(spark, documents, tokenizer_json):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    assert read_token_files(write_token_files(documents([]), tokenizer, new_work_dir(spark, "test"), 1)).count() == 0
    assert pack_documents(documents([]), tokenizer, 1).count() == 0


def test_closest_filling_is_the_best_sum():
    rng = np.random.default_rng(1)
    for _ in range(60):
        counts = {int(n): int(rng.integers(1, 4)) for n in rng.integers(1, 30, 4)}
        room = int(rng.integers(1, 60))
        sums = {0}
        for length, copies in counts.items():
            sums = {s + length * c for s in sums for c in range(copies + 1)}
        used = closest_filling(counts, room)
        assert sum(n * c for n, c in used.items()) == max(s for s in sums if s <= room)
        assert all(c <= counts[n] for n, c in used.items())


def test_plan_uses_every_piece_once():
    counts = {100: 7, 60: 5, 40: 9, 33: 4, 1: 3}
    used = dict.fromkeys(counts, 0)
    for times, filling in plan_windows(counts, 100):
        assert sum(n * c for n, c in filling.items()) <= 100
        for n, c in filling.items():
            used[n] += c * times
    assert used == counts


def test_packed_ids_are_the_documents(documents, tokenizer_json):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    rows = [(i, text) for i, text in enumerate([*TEXTS, None, "one two " * 300, "one two " * 300])]
    packed = pack_documents(documents(rows), tokenizer, 1, capacity=64, with_ids=True).cache()
    pieces = packed.orderBy("doc_id", "start").collect()
    encoder = WordEncoder(tokenizer)
    for doc_id, text in rows:
        own = [p for p in pieces if p["doc_id"] == doc_id]
        ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist() + [1]
        assert [n for p in own for n in p["ids"]] == ids
        assert [p["start"] for p in own] == list(range(0, len(ids), 64)) and own[0]["doc_tokens"] == len(ids)
    filled = {row["sequence_id"]: row for row in sequences(packed, 64).collect()}
    assert all(len(row["ids"]) == 64 for row in filled.values())
    for p in pieces:
        assert filled[p["sequence_id"]]["ids"][p["offset"]:p["offset"] + p["length"]] == p["ids"]
    assert sum(row["padding"] for row in filled.values()) < 2 * 64
