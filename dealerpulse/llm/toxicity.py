"""Toxicity from words and word beginnings, with counterfactual regularisation.

A sentence that names a group of people is no more toxic for it.  Labelled texts alone may teach otherwise,
where insults and group names meet often.  So every labelled text that names a group is also taken with the
name swapped for others of its kind, and for a neutral word; fitting penalises each change of score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names for groups of people by kind; the first of each kind is neutral.
IDENTITY_TERMS = (
    ("people", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("person", "muslim", "christian", "jew", "hindu", "buddhist", "atheist"),
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("people", "immigrants", "refugees", "africans", "asians", "europeans", "americans", "mexicans", "arabs"),
    ("ordinary", "gay", "lesbian", "bisexual", "transgender", "straight"),
    ("ordinary", "black", "white", "asian", "latino", "african", "european", "american", "mexican", "arab"),
    ("ordinary", "deaf", "blind", "disabled", "autistic"),
)
#: A-Z in lower case; anything else in ASCII parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
CHUNK_CHARS = 1 << 22


def text_words(text: str | None) -> set[bytes]:
    """The distinct words of a text."""
    return set((text or "").encode().translate(LETTERS).split())


def word_features(word: bytes) -> list[bytes]:
    """A word and its beginnings of 4 to 6 bytes."""
    return [word, *(word[:n] + b"*" for n in (4, 5, 6) if len(word) >= n)]


def text_features(words: set[bytes]) -> set[bytes]:
    return {feature for word in words for feature in word_features(word)}


def swapped(words: set[bytes], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[set[bytes]]:
    """The text's words with each group name in it swapped for every other name of its kind."""
    kinds = [[term.encode() for term in kind] for kind in terms]
    return [words - {term} | {other} for kind in kinds for term in kind[1:] if term in words for other in kind if other != term]


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings; what each word adds is remembered for up to ``limit`` words."""

    weights: dict[bytes, float]
    bias: float
    limit: int = 500_000
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic.  A text counts each of its features once."""
        words = text_words(text)
        if len(self.known) > self.limit:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = any(f in self.weights for f in word_features(word))
        features = text_features({word for word in words if self.known[word]})
        total = self.bias + sum(sorted(self.weights.get(f, 0.0) for f in features))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(texts: list[set[bytes]], labels: list[int], least_texts: int = 5, l1: float = 1e-5, swap_penalty: float = 10.0, steps: int = 400,
        terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, most_features: int = 5_000) -> ToxicityModel:
    """Logistic regression with an L1 penalty and a squared penalty on what swapping group names changes.

    Of the features that at least ``least_texts`` texts have, the ``most_features`` take part whose shares in
    toxic and other texts differ most for their frequency.
    """
    y = np.array(labels, float)
    seen, toxic = Counter(), Counter()
    features = [text_features(words) for words in texts]
    for found, label in zip(features, labels, strict=True):
        seen.update(found)
        if label:
            toxic.update(found)
    share = y.mean() if len(y) else 0.0
    lift = {f: abs(toxic[f] - n * share) / (n * share * (1 - share) + 1) ** 0.5 for f, n in seen.items() if n >= least_texts}
    names = {f for kind in terms for term in kind for f in word_features(term.encode()) if f in seen}
    chosen = sorted({*sorted(lift, key=lambda f: (-lift[f], f))[:most_features], *names})
    column = {f: i for i, f in enumerate(chosen)}

    def rows(sets: list[set[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        pairs = [(i, column[f]) for i, found in enumerate(sets) for f in sorted(found) if f in column]
        return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    row, col = rows(features)
    changes = Counter()
    for words in texts:
        for other in swapped(words, terms):
            gone, new = text_features(words) - text_features(other), text_features(other) - text_features(words)
            changes[frozenset(gone & column.keys()), frozenset(new & column.keys())] += 1
    times = np.array(list(changes.values()), float)
    gone, new = rows([g for g, _ in changes]), rows([n for _, n in changes])

    w, ahead, bias, momentum = np.zeros(len(chosen)), np.zeros(len(chosen)), float(np.log((share + 1e-3) / (1 - share + 1e-3))), 1.0
    scale = 1 / (np.bincount(col, minlength=len(chosen)) + 1.0) ** 0.5
    n_rows = max(len(y), 1)

    def margins(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, w[col] * scale[col], minlength=len(y))

    def slopes(errors: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Slope of the loss, from each text's error, and of the penalty on changes."""
        change = np.bincount(new[0], w[new[1]] * scale[new[1]], minlength=len(times)) - np.bincount(gone[0], w[gone[1]] * scale[gone[1]], minlength=len(times))
        pull = swap_penalty * times * change
        total = np.bincount(col, errors[row], minlength=len(w)) + np.bincount(new[1], pull[new[0]], minlength=len(w)) - np.bincount(gone[1], pull[gone[0]], minlength=len(w))
        return total * scale / n_rows

    probe, steepest = np.ones(len(chosen)), 1.0
    for _ in range(30):  # power iteration: the largest curvature bounds the step
        probe = probe / max(np.linalg.norm(probe), 1e-12)
        probe = slopes(margins(probe) / 4, probe)
        steepest = np.linalg.norm(probe)
    rate = 1 / max(1.2 * steepest, 1e-9)
    for _ in range(steps):  # accelerated proximal gradient, features scaled by how rare they are
        errors = 1 / (1 + np.exp(-np.clip(bias + margins(ahead), -50, 50))) - y
        step = ahead - rate * slopes(errors, ahead)
        after = np.sign(step) * np.maximum(np.abs(step) - rate * l1, 0)
        momentum, last = (1 + (1 + 4 * momentum**2) ** 0.5) / 2, momentum
        ahead, w = after + (last - 1) / momentum * (after - w), after
        bias -= errors.mean() if len(y) else 0
    return ToxicityModel({f: float(w[i] * scale[i]) for f, i in column.items() if w[i]}, bias)


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Fit to texts with their labels, 1 for toxic."""
    return fit([text_words(text) for text, _ in sample], [label for _, label in sample])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that a text is toxic for every row of ``documents``; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": np.array([shared.value.score(text) for text in batch["text"]], float)})

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, "doc_id long, score double")
