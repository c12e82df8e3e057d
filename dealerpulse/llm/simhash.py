"""Near copies by SimHash fingerprints that differ in a few bits.

A fingerprint is mapped to the number of set bits in each of its 32 two-bit segments.  The Manhattan distance
of two such vectors is never more than the number of differing bits, so fingerprints within ``max_bits`` lie
close in this grid, and in at least one of ``max_bits // 2 + 1`` parts of the grid at most one step apart.
Each part is joined on equal or adjacent cells, and what is found there is checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerpulse.llm.components import connected_components
from dealerpulse.llm.storage import materialise

SEGMENTS = 32
CHUNK_SHINGLES = 1 << 16


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text's word shingles: a bit is set if more than half of their hashes set it.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  Repeated shingles count each
    time; fewer words than a shingle's make one shingle, and no words give zero.
    """
    words = (text or "").encode().lower().split()
    n, ones = max(len(words) - shingle + 1, min(len(words), 1)), np.zeros(64, np.int64)
    for start in range(0, n, CHUNK_SHINGLES):
        part = words[start:min(start + CHUNK_SHINGLES, n) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(x, seed) for x in joined], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of every whole text as a signed long."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [simhash(text, shingle) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": np.array(found, np.int64)})

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(compute, "doc_id long, fingerprint long")


def near_fingerprints(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a`` > ``b`` between rows (node, fingerprint) of different fingerprints within ``max_bits``.

    Both sides are shuffled: every node has dozens of adjacent cells, so a small table of nodes makes one that is too
    large to broadcast, which Spark's estimate by file sizes does not show.
    """
    parts = max(2, max_bits // 2 + 1)
    cells, near = [], []
    for part in range(parts):
        first, last = SEGMENTS * part // parts, SEGMENTS * (part + 1) // parts
        lower = F.lit(0x5555555555555555 >> 64 - 2 * (last - first)).cast("long")
        cell = F.shiftrightunsigned("fingerprint", 2 * first).bitwiseAND(lower) + F.shiftrightunsigned("fingerprint", 2 * first + 1).bitwiseAND(lower)
        cells.append(F.struct(F.lit(part).alias("part"), cell.alias("cell")))
        steps = [0, *(1 << 2 * i for i in range(last - first))] if max_bits else [0]
        near += [F.struct(F.lit(part).alias("part"), (cell + F.lit(step).cast("long")).alias("cell"), F.lit(step == 0).alias("same")) for step in steps]
    here = nodes.select(F.col("node").alias("x"), F.col("fingerprint").alias("fx"), F.inline(F.array(*cells)))
    there = nodes.select(F.col("node").alias("y"), F.col("fingerprint").alias("fy"), F.inline(F.array(*near)))
    close = (F.bit_count(F.col("fx").bitwiseXOR(F.col("fy"))) <= max_bits) & (~F.col("same") | (F.col("x") > F.col("y")))
    found = here.join(there.hint("merge"), ["part", "cell"]).where(close)
    return found.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))


def near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's fingerprint, in 16 hexadecimal digits, and the smallest id it is linked to.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and ``component_id`` is the
    smallest id reachable over links, a document's own included.  Texts without words have fingerprint zero and
    are linked like all others.  Rows that repeat an id get a row each; rows without an id take no part.  Equal
    fingerprints meet as one node, so groups of copies cost no links.
    """
    prints = materialise(fingerprints(documents.where(F.col(id_col).isNotNull()), shingle, id_col, text_col), "fingerprints")
    nodes = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    joined = connected_components(near_fingerprints(nodes, max_bits))
    reached = nodes.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(reached, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
