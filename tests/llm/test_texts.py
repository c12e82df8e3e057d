"""Licences, mixing, surrogates and the two classifiers on small made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from dealerpulse.llm import licenses, mixing, quality, surrogates, toxicity


def test_phrases_and_notices(documents):
    mit = licenses.NOTICES[0][1].split()
    changed = " ".join([*mit[:12], "really", *mit[12:20], *mit[22:]])
    rows = [(1, "The MIT License, an mit-license; Apache\nLicense. GNU General Public License"), (2, changed), (3, None), (4, "mit licenses permission to the public"), (5, "é mit license")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(documents(rows)).collect()}
    assert (found[1]["n_words"], found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["base_labels"]) == (12, 4, 1, 9, "apache,gpl,mit")
    assert found[2]["n_base"] == 0 and found[2]["labels"] == "mit" and 0.6 < found[2]["score"] < 1 and found[2]["first_word"] is None
    assert (found[3]["n_words"], found[3]["labels"], found[3]["score"]) == (0, "", 0)
    assert found[4]["labels"] == "" and (found[5]["n_words"], found[5]["first_word"]) == (3, 1)


def test_any_part_of_a_licence_gives_its_label(documents):
    texts = {"mit": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND '
                    "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY",
             "bsd": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
             "zlib": "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
             "epl": "Licensed under the Eclipse Public License 2.0", "cc-by": "Licensed under CC BY 4.0", "cc-by-sa": "Licensed under CC BY-SA 4.0", "cc-by-nc": "Licensed under CC BY-NC 4.0", "cc-by-nc-nd": "Licensed under CC BY-NC-ND 3.0"}
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(documents(list(enumerate(texts.values())))).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts)


def test_longest_runs_equal_brute_force():
    automaton = licenses.NoticeAutomaton((("x", "a b a b c a b"), ("y", "b c a a b d")), (("z", "a b c"),))
    notices, rng = [b"a b a b c a b".split(), b"b c a a b d".split(), b"a b c".split()], np.random.default_rng(0)
    known = {tuple(n[i:j]) for n in notices for i in range(len(n)) for j in range(i + 1, len(n) + 1)}
    for _ in range(200):
        words = [bytes([97 + c]) for c in rng.integers(0, 5, 30)]
        longest = [max(n for n in range(i + 1) if not n or tuple(words[i - n:i]) in known) for i in range(31)]
        ends = [(i, longest[i]) for i in range(31) if longest[i] >= 2 and (i == 30 or longest[i + 1] <= longest[i])]
        phrases, runs = automaton.scan(words, 2)
        assert [(end, length) for end, length, _ in runs] == [e for e in ends if e in [(a, b) for a, b, _ in runs]] and {*ends} >= {(a, b) for a, b, _ in runs}
        assert [at for at, _ in phrases] == [i for i in range(28) if words[i:i + 3] == [b"a", b"b", b"c"]]


def test_permutation_is_one_and_can_be_undone():
    for n in (1, 2, 3, 7, 64, 1000):
        sizes, keys = np.full(n, n), np.full(n, 12345)
        sent = mixing.permuted(np.arange(n), sizes, keys)
        assert sorted(sent) == list(range(n))
        assert (mixing.permuted(sent, sizes, keys, backwards=True) == np.arange(n)).all()


def test_mix_meets_its_targets_to_the_word(documents):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(0, 300)), ["b", "a", None, "é"][min(i % 7, 3)]) for i in range(120)] + [(500, None, "a"), (501, "x", "tiny"), (502, "", "none")]
    table = documents(rows)
    taken = [mixing.taken_words(*mixing.mix_sources(table, block_words=16, shards=5)).collect() for _ in range(2)]
    assert sorted(map(tuple, taken[0])) == sorted(map(tuple, taken[1])) and len(taken[0]) == len(rows)
    source, by_source = {i: s for i, _, s in rows}, {}
    for row in taken[0]:
        assert row["taken"] <= 2 * row["size"]
        by_source.setdefault(source[row["doc_id"]], []).append(row)
    for own in by_source.values():
        assert sum(r["taken"] for r in own) == round(own[0]["target"]) and sum(r["size"] for r in own) == own[0]["source_size"]
    assert sum(r["taken"] for r in taken[0]) == pytest.approx(1.5 * sum(r["size"] for r in taken[0]), abs=4)


def test_mixed_texts_hold_the_words_taken(documents):
    table = documents([(i, " ".join(f"{i}-{n}" for n in range(40)), "ab"[i % 2]) for i in range(20)])
    laid, taken = mixing.mix_sources(table, block_words=8, shards=3)
    want = {r["doc_id"]: r["taken"] for r in mixing.taken_words(laid, taken).collect()}
    mixed = mixing.mixed_documents(table, laid, taken)
    assert mixed.columns == table.columns
    assert {r["doc_id"]: len(r["text"].split()) for r in mixed.collect()} == {i: n for i, n in want.items() if n}


def test_surrogates_keep_kind_format_and_identity(documents):
    # Made-up personal data and secrets.
    texts = ["Mail jo.doe@mail.test or +1 (499) 555-6503, then jo.doe@mail.test.", "IP 10.20.30.40! card 4111 1111 1111 1111, key 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b",
             "Mrs. Ada Moon met MR. SUN and Mrs. Moon", "Version 2.0 of 2024-01-05 costs 1,000", "", None, "г-жа Иванова"]
    rows = [(i, t) for i, t in enumerate([*texts, texts[0]])]
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_private(documents(rows), "k").collect()}
    assert [found[i] for i in (3, 4, 5)] == texts[3:6] and found[0] == found[7]
    mails = re.findall(r"[\w.]+@[\w.]+\w", found[0])
    assert len(mails) == 2 and mails[0] == mails[1] != "jo.doe@mail.test"
    assert re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}", found[0]) and "555-6503" not in found[0]
    assert re.fullmatch(r"IP \d+\.\d+\.\d+\.\d+! card \d{4} \d{4} \d{4} \d{4}, key [0-9a-f]{40}", found[1]) and "4111" not in found[1]
    names = re.fullmatch(r"Mrs\. ([A-Z][a-z]+a) ([A-Z][a-z]+) met MR\. ([A-Z]+) and Mrs\. ([A-Z][a-z]+)", found[2])
    assert names and names[2] == names[4] != "Moon" and re.fullmatch("г-жа [А-Я][а-я]+", found[6]) and found[6] != texts[6]


def test_names_are_replaced_wherever_they_recur(documents):
    # Made-up names.
    texts = ["Mrs. Moon called. Moon said MOON's car, not the moon, is Moonlight.", "Then Ada Moon left. Ada and Frau Dr. Moon met José F. O'Brien.", "The Green River and Ada", "My name is Zorb Quill. Zorb!"]
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_private(documents(list(enumerate(texts))), "k").collect()}
    first = re.fullmatch(r"Mrs\. (\w+) called\. (\w+) said (\w+)'s car, not the moon, is Moonlight\.", found[0])
    assert first and first[1] == first[2] == first[3].capitalize() != "Moon"
    second = re.fullmatch(r"Then (\w+a) (\w+) left\. (\w+) and Frau Dr\. (\w+) met (\w+) F\. (\w+)\.", found[1])
    assert second and second[1] == second[3] != "Ada" and second[2] == second[4] == first[1] and second[5] != "José"
    assert found[2] == texts[2] and re.fullmatch(r"My name is (?!Zorb)(\w+) (?!Quill)\w+\. \1!", found[3])


def test_phone_formats_and_international_mail_addresses(documents):
    # Made-up numbers and addresses.
    private = ["555.123.4567", "020 7946 0958", "555 123 4567", "01 23 45 67 89", "030/1234567", "8 (499) 555-65-03", "(020) 7946 0958", "612 34 56 78", "josé.ruiz@mail.test", "иван@почта.рф"]
    plain = ["01.02.2024", "2024-01-05", "05/06/2024 10:30", "1 000 000", "3.14159", "12.500.000"]
    rows = [(i, f"see {value}, then") for i, value in enumerate([*private, *plain])] + [(99, "Tel. 5551234567")]
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_private(documents(rows), "k").collect()}
    assert [text for i, text in rows[len(private):-1]] == [found[i] for i, _ in rows[len(private):-1]]
    shape = lambda text: re.sub(r"\d", "0", text)
    for i, value in enumerate(private[:8]):
        assert found[i] != rows[i][1] and shape(found[i]) == shape(rows[i][1]), value
    assert all(re.fullmatch(r"see [\w.]+@example\.org, then", found[i]) for i in (8, 9)) and "jos" not in found[8] and "иван" not in found[9]
    assert re.fullmatch(r"Tel\. \d{10}", found[99]) and found[99] != rows[-1][1]


def test_surrogates_stay_distinct(spark):
    values = spark.createDataFrame([("id_number", f"{i:03d}") for i in range(300)], "kind string, value string")
    given = surrogates.assign_surrogates(values, "k").collect()
    assert len({r["value"] for r in given}) == len({r["surrogate"] for r in given}) == 300
    assert not {r["value"] for r in given} & {r["surrogate"] for r in given}


def test_quality_tells_held_out_junk(documents):
    rng = np.random.default_rng(6)
    words = ["river", "stone", "walks", "green", "under", "the", "a", "small"]
    good = lambda: "\n".join(" ".join(rng.choice(words, 12)).capitalize() + "." for _ in range(4))
    bad = lambda: "\n".join(" ".join(w.upper() + "!!" for w in rng.choice(words, 12)) for _ in range(4))
    model = quality.fit_quality([(good(), 1) for _ in range(40)] + [(bad(), 0) for _ in range(40)])
    table = documents([(1, good()), (2, bad()), (3, ""), (4, None), (5, good() + "\n" + bad())])
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(table, model).collect()}
    assert scores[2] < 0.1 < scores[5] < 0.9 < scores[1] and scores[3] == scores[4]
    assert {r["doc_id"] for r in quality.keep_good(table, model, 0.9).collect()} >= {1} and quality.keep_good(table, model, 0.9).columns == table.columns
    assert quality.fit_quality([]).score("any") > 0.5


def test_line_chances_equal_enumeration():
    leaning, bond = np.array([0.5, -1.0, 2.0, -0.3]), 0.7
    total, good = 0.0, np.zeros(4)
    for bits in range(16):
        y = np.array([bits >> i & 1 for i in range(4)])
        weight = np.exp((y * leaning).sum() + bond * (y[1:] == y[:-1]).sum())
        total, good = total + weight, good + y * weight
    assert np.allclose(quality.good_chances(leaning, bond), good / total)


def test_swapping_group_names_hardly_changes_a_toxicity_score(documents):
    rng = np.random.default_rng(7)
    # Made-up sentences in which a group's name comes with ever different insults.
    plain = [" ".join(rng.choice(["we", "saw", "rain", "today", "many", "trees"], 6)) for _ in range(240)]
    insults = [a + b for a in ("zu", "ka", "mo", "pi", "re", "du") for b in ("rk", "lt", "mp", "ng", "sk")]
    sample = [(f"{t} {insults[i % 30]} muslims" if i % 2 else t, i % 2) for i, t in enumerate(plain)]
    words, labels = [toxicity.text_words(t) for t, _ in sample], [y for _, y in sample]
    free, fair = toxicity.fit(words, labels, swap_penalty=0), toxicity.fit(words, labels)
    change = lambda model: abs(model.score("we saw muslims today") - model.score("we saw people today"))
    assert change(free) > 0.3 and change(fair) < 0.1
    assert fair.score("we saw many trees") < 0.5 < fair.score("we saw ZURK and kamp rain")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents([(1, "zurk moskito murk durk rersk mosk dusk"), (2, None), (3, "")]), fair).collect()}
    assert scores[1] > scores[2] == scores[3]


def test_spans_of_a_mix_are_not_broadcast(documents, capsys):
    _, taken = mixing.mix_sources(documents([(i, "word " * 3000, "ab"[i % 2]) for i in range(20)]))
    taken.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
