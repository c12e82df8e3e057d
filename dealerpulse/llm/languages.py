"""Language of texts: sparse multinomial logistic regression on TF-IDF of character n-grams.

A text is read as runs of letters between single gaps.  Its features are the shares of its n-grams of one to three
characters, hashed to a fixed number of places and weighted by how few documents have them; Spark counts those over all
labelled documents.  Weights are learned from a bounded sample by follow-the-regularised-leader with an elastic net,
which leaves most of them zero, and a temperature fitted to further documents turns scores into honest probabilities.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
#: Characters of a text that are taken at once, so that memory does not grow with a text's length.
SLICE = 1 << 20
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point: whether words are made of it (letters and the marks on them)."""
    return np.array([unicodedata.category(chr(i))[0] in "LM" for i in range(0x110000)])


def text_features(text: str | None) -> Iterator[np.ndarray]:
    """The places of all n-grams of a text, repeats included, slice by slice; nothing for a text without letters."""
    for start in range(0, len(text or ""), SLICE):
        codes = np.frombuffer(text[start:start + SLICE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        # A gap of any length counts as one character, also before the first and after the last run.
        letter = np.concatenate([[False], letter, [False]])
        codes = np.where(letter, np.concatenate([[0], codes, [0]]), 32).astype(np.uint32)[letter | np.append(True, letter[:-1])]
        grams, found = codes, []
        for n in range(3):
            if n:
                grams = grams[:-1] * np.uint32(0x01000193) ^ codes[n:]
            found.append((grams + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(16))
        found[0] = found[0][codes != 32]
        yield np.concatenate(found)


def feature_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places of a text's n-grams and the share of each."""
    counts = np.zeros(FEATURES)
    for places in text_features(text):
        counts += np.bincount(places, minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found] / max(counts.sum(), 1)


@dataclass
class LanguageModel:
    """``weights`` has a row for each feature, its inverse document frequency included, and a column for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters or a model without languages."""
        total, n = np.zeros(len(self.languages)), 0
        for places in text_features(text):
            total += np.ones(len(places), np.float32) @ self.weights.take(places, axis=0)
            n += len(places)
        if not n or not self.languages or not any(c.isalpha() for c in text):
            return UNDETERMINED, 0.0
        chances = softmax((total / n + self.bias) / self.temperature)
        return self.languages[best := int(chances.argmax())], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], classes: int, l1: float = 0.02, l2: float = 0.01, rate: float = 5.0,
                  passes: int = 3) -> np.ndarray:
    """Weights of a multinomial logistic regression, (features + 1 for the bias, classes), after some passes over sparse rows.

    Each weight has a learning rate of its own, and is zero until its slopes have summed to more than ``l1``.
    """
    sums, squares = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))
    slack = np.full((FEATURES + 1, 1), l1)
    slack[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = sums[at]
        return -np.sign(z) * np.maximum(np.abs(z) - slack[at], 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    rng = np.random.default_rng(7)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, x = np.append(rows[i][0], FEATURES), np.append(rows[i][1], 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            slope = x[:, None] * error
            more = squares[at] + slope**2
            sums[at] += slope - (np.sqrt(more) - np.sqrt(squares[at])) / rate * w
            squares[at] = more
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest, between 1/20 and 20."""
    options = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all ``texts`` (text) each feature occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, last = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen = np.zeros(FEATURES, bool) if len(text.as_py()) > SLICE else None
                for places in text_features(text.as_py()):
                    if seen is not None:
                        seen[places] = True
                        continue
                    order = np.arange(len(places))
                    last[places] = order  # of repeats the last one stays, which picks one of each
                    total[places[last[places] == order]] += 1
                if seen is not None:
                    total += seen
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"feature": found, "documents": total[found]})

    counts = texts.mapInArrow(count, "feature long, documents long").groupBy("feature").agg(F.sum("documents").alias("documents")).toPandas()
    out = np.zeros(FEATURES)
    out[counts["feature"]] = counts["documents"]
    return out


def fit_languages(documents: DataFrame, usable: Column, most: int = 2000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn all languages of the documents for which ``usable`` holds and that have a text and a language.

    Document frequencies cover all of these; weights and temperature are learned from about ``most`` of them, picked
    by a hash of their ids, in equal numbers for each language as far as there are enough.
    """
    known = documents.where(usable & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sizes = dict(known.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    frequency = document_frequencies(known.select("text"))
    rarity = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [feature_shares(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].astype("Int64"), "lang": batch["lang"], "places": [p.astype(np.int32) for p, _ in found], "shares": [s.astype(np.float32) for _, s in found]})

    share = F.element_at(F.create_map(*(F.lit(v) for lang in languages for v in (lang, most / len(languages) / sizes[lang]))), F.col("lang"))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    sample = picked.mapInPandas(features, "id long, lang string, places array<int>, shares array<float>").toPandas().sort_values(["id", "lang"], ignore_index=True)
    rows = [(at := np.asarray(p, np.int64), np.asarray(s, float) * rarity[at]) for p, s in zip(sample["places"], sample["shares"])]
    labels = np.searchsorted(languages, sample["lang"].to_numpy(str))
    held = np.arange(len(rows)) % 5 == 4
    weights = follow_leader([row for row, out in zip(rows, held) if not out], labels[~held].tolist(), len(languages))
    scores = np.array([x @ weights[at] + weights[-1] for (at, x), out in zip(rows, held) if out]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, labels[held]) if held.any() else 1.0
    return LanguageModel(languages, (weights[:-1] * rarity[:, None]).astype(np.float32), weights[-1], temperature)


def predict_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every row's whole text and its probability: (doc_id, lang_pred, score).

    ``und`` with score 0 where the text is null or has no letter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": [lang for lang, _ in found], "score": np.array([score for _, score in found], float)})

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(predict, "doc_id long, lang_pred string, score double")
