"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are the shares of its character-class pairs, how often a
word repeats the one before it, its length, and the same of the lines before and after; neighbouring labels
speak for each other.  A document's quality is the mean probability that its lines are good, weighted by length.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Classes of bytes: small letters, capitals, digits, spaces, sentence marks, other marks, beyond ASCII, line breaks.
CLASSES = np.full(256, 6, np.uint8)
CLASSES[:128] = 5
CLASSES[ord("a"):ord("z") + 1] = 0
CLASSES[ord("A"):ord("Z") + 1] = 1
CLASSES[ord("0"):ord("9") + 1] = 2
CLASSES[[9, 11, 12, 13, 32]] = 3
CLASSES[[ord(c) for c in ".,;:'"]] = 4
CLASSES[10] = 7
N_OWN = 66
CHUNK_BYTES = 1 << 22


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line that is not empty, with those of its neighbours, and the lines' lengths in bytes."""
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    own = np.zeros((len(lines) + 2, N_OWN), np.float32)
    for i, line in enumerate(lines, 1):
        pairs = np.zeros(64, np.int64)
        for start in range(0, len(line), CHUNK_BYTES):
            kinds = CLASSES[np.frombuffer(line[start:start + CHUNK_BYTES + 1], np.uint8)]
            pairs += np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64)
        words = line.split()
        own[i, :64] = np.sqrt(pairs / max(len(line) - 1, 1))
        own[i, 64] = sum(map(operator.eq, words, islice(words, 1, None))) / len(words)
        own[i, 65] = np.log(len(line)) / 10
    return np.hstack([own[1:-1], own[:-2], own[2:], np.ones((len(lines), 1), np.float32)]), np.array([len(x) for x in lines], float)


def good_chances(leaning: np.ndarray, bond: float) -> np.ndarray:
    """Probability that each line is good, by the forward-backward algorithm.

    ``leaning`` holds each line's log-odds by itself; ``bond`` is what two equal neighbouring labels add.
    """
    def passed(odds: float) -> float:
        return float(np.logaddexp(odds + bond, 0) - np.logaddexp(odds, bond))

    forward, backward = np.zeros(len(leaning)), np.zeros(len(leaning))
    for i in range(1, len(leaning)):
        forward[i] = passed(forward[i - 1] + leaning[i - 1])
        backward[-1 - i] = passed(backward[-i] + leaning[-i])
    return 1 / (1 + np.exp(-np.clip(leaning + forward + backward, -50, 50)))


@dataclass
class LineLabeller:
    """A fitted field: weights of the features and the bond between neighbours."""

    weights: np.ndarray
    bond: float

    def score(self, text: str | None) -> float:
        """Mean chance that a line is good, weighted by length; a text without lines scores as one line would without features."""
        features, lengths = line_features(text)
        if not len(lengths):
            return float(1 / (1 + np.exp(-self.weights[-1])))
        return float(np.average(good_chances(features @ self.weights, self.bond), weights=lengths))


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: list[int], steps: int = 300, l2: float = 1e-4) -> LineLabeller:
    """Fit the field by its pseudo-likelihood, from document labels.

    Lines first take their document's label.  Then the lines of bad documents that look good by themselves are
    relabelled, all but the longest, and the field is fitted again, now with the bond.
    """
    x = np.vstack([f for f, _ in documents]).astype(np.float32)
    size = np.concatenate([n for _, n in documents])
    doc = np.repeat(np.arange(len(documents)), [len(n) for _, n in documents])
    bad = np.array(labels)[doc] == 0
    y = np.where(bad, 0.0, 1.0)
    longest = size == np.maximum.reduceat(size, np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]))[doc]
    same = np.r_[False, doc[1:] == doc[:-1]]
    share = np.where(bad, 0.5 / max(bad.sum(), 1), 0.5 / max((~bad).sum(), 1))
    for bonded in (False, True):
        signs = 2 * y - 1
        pull = np.where(same, np.r_[0, signs[:-1]], 0) + np.where(np.r_[same[1:], False], np.r_[signs[1:], 0], 0)
        all_x = np.hstack([x, pull[:, None].astype(np.float32) * bonded])
        w, first, second = np.zeros(all_x.shape[1]), 0.0, 0.0
        for t in range(1, steps + 1):  # Adam
            chance = 1 / (1 + np.exp(-np.clip(all_x @ w.astype(np.float32), -50, 50)))
            slope = all_x.T @ (share * (chance - y)).astype(np.float32) + l2 * w
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            w = w - 0.1 * first / (1 - 0.9**t) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
        y = np.where(bad & ~longest & (all_x[:, :-1] @ w[:-1] > 0), 1.0, y)
    return LineLabeller(w[:-1], float(w[-1]))


def fit_quality(sample: list[tuple[str, int]]) -> LineLabeller:
    """Fit the field to texts with their labels, 1 for good.  Without both labels every line counts as good."""
    found = [(line_features(text), label) for text, label in sample]
    found = [(features, label) for features, label in found if len(features[1])]
    if len({label for _, label in found}) < 2:
        return LineLabeller(np.r_[np.zeros(3 * N_OWN), 3.0], 0.0)
    return fit([features for features, _ in found], [label for _, label in found])


def score_quality(documents: DataFrame, model: LineLabeller, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The quality of every whole text between 0 and 1, one row per row of ``documents``; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": np.array([shared.value.score(text) for text in batch["text"]], float)})

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, "doc_id long, score double")


def keep_good(documents: DataFrame, model: LineLabeller, least: float, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose quality is at least ``least``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype=float)

    return documents.where(score(F.col(text_col)) >= least)
