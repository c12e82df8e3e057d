"""Language of texts: held-out accuracy, features against plain counting, and odd texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from dealerpulse.llm import languages, queries

# Made-up texts from common words of each language.
WORDS = {
    "da": "og det at en til er som på de med han af for ikke der var mig sig men et har om vi min havde ham hun nu over da fra du ud sin dem os op man hans hvor eller hvad skal selv her alle vil blev",
    "el": "και το να του η της με που την από για είναι τον στο ότι τα οι σε δεν θα τη μας στην των μια αυτό ένα στη αν αλλά έχει πως μου κι όταν πολύ",
    "it": "di che la il un a per in una mi sono ho non ma lo ha le si ti i con cosa se io come da ci no questo qui e hai sei del bene tu sì me più al mio perché lei solo te era gli tutto",
}


def rows(n, seed=1):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(sorted(WORDS))
        yield i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(5, 60))).capitalize() + ".", lang


@pytest.fixture(scope="module")
def predicted(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("languages")
    odd = [(5000, None, "it"), (5001, "", "it"), (5002, "12 34 … !", "el"), (5003, "che cosa hai " * 150_000, None), (5004, "non", None), (None, "det er ikke", "da"), (5005, "́", "da")]
    table = [*rows(1200), *odd, *odd[-2:]]
    schema = "doc_id long, text string, lang string, score string, lang_pred int"
    spark.createDataFrame([(*row, "x", 1) for row in table], schema).write.parquet(f"{folder}/documents.parquet")
    return queries.document_languages(spark, str(folder)).toPandas(), table


def test_held_out_languages_are_found(predicted):
    found, table = predicted
    truth = {i: lang for i, _, lang in table if i is not None and i < 5000}
    tested = found[found["held_out"] & found["doc_id"].isin(truth.keys())]
    assert len(found) == len(table) and 300 < len(tested) < 500
    right = [truth[i] == lang for i, lang in zip(tested["doc_id"], tested["lang_pred"])]
    assert np.mean(right) > 0.98 and abs(tested["score"].mean() - np.mean(right)) < 0.05  # probabilities are honest


def test_texts_without_letters_are_undetermined(predicted):
    found = predicted[0].set_index("doc_id")
    assert {i: tuple(found.loc[i, ["lang_pred", "score"]]) for i in (5000, 5001, 5002)} == dict.fromkeys((5000, 5001, 5002), ("und", 0.0))
    assert found.loc[5003, "lang_pred"] == "it" and found["score"].between(0, 1).all()


def test_tables_without_known_languages(spark, tmp_path):
    schema = "doc_id long, text string, lang string"
    spark.createDataFrame([(1, "ciao", None)], schema).write.parquet(f"{tmp_path}/a/documents.parquet")
    assert [tuple(r)[2:] for r in queries.document_languages(spark, f"{tmp_path}/a").collect()] == [("und", 0.0)]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert queries.document_languages(spark, f"{tmp_path}/b").count() == 0


def test_features_count_every_gram_between_single_gaps():
    grams = lambda text: Counter(int(g) for part in languages.text_features(text) for g in part)
    assert grams("Ab, c!!") == grams("ab c") == grams(" AB\n\nC ")
    assert grams("ab c").total() == 3 + 5 + 4  # a b c; _a ab b_ _c c_; _ab ab_ b_c _c_
    assert grams("1 2") == Counter()


def test_document_frequencies_count_each_document_once(spark, monkeypatch):
    texts = [text for _, text, _ in rows(80)] + ["aaaa aaaa", "", "b"]
    expected = np.zeros(languages.FEATURES)
    for text in texts:
        expected[languages.feature_shares(text)[0]] += 1
    found = languages.document_frequencies(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert (found == expected).all()


def test_penalty_leaves_most_weights_zero():
    known = [(languages.feature_shares(text), lang) for _, text, lang in rows(300)]
    labels = [sorted(WORDS).index(lang) for _, lang in known]
    used = [int((languages.follow_leader([row for row, _ in known], labels, 3, l1=l1)[:-1] != 0).any(axis=1).sum()) for l1 in (0.0, 0.05, 1.0)]
    assert used[0] > used[1] > used[2]
