"""Exact search for the vectors with the highest inner products, over all vectors.

Vectors lie in blocks, one dimension after the other.  Scores grow by a few dimensions at a time for all
vectors of a block; after each step a vector whose score cannot reach the query's k-th best any more, by what
length it and the query have left (Cauchy-Schwarz), is dropped, and the rest move together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PACKED = "block long, n long, dims long, kind string, ids binary, data binary"


class VectorBlock:
    """Whole-number vectors by dimension, with the length that each has left after every step of dimensions."""

    def __init__(self, row: pd.Series | dict, step: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.values = np.frombuffer(row["data"], row["kind"]).reshape(row["dims"], row["n"])
        squares = np.add.reduceat(np.square(self.values.astype(float)), range(0, row["dims"], step), axis=0) if row["dims"] else np.zeros((0, row["n"]))
        self.rest = np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, row["n"]))]))

    def largest(self) -> int:
        return int(np.abs(self.values.astype(float)).max(initial=0))


def scan_block(query: np.ndarray, query_rest: np.ndarray, own_id: int, block: VectorBlock, floor: float, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the block's vectors but ``own_id`` that may reach ``floor``."""
    alive = np.flatnonzero(block.ids != own_id)
    scores, dims = np.zeros(len(alive), query.dtype), min(len(query), len(block.values))
    for k, start in enumerate(range(0, dims, step)):
        stop = min(start + step, dims)
        scores = scores + query[start:stop] @ block.values[start:stop, alive].astype(query.dtype)
        if floor > -np.inf:
            most = scores.astype(float) + query_rest[k + 1] * block.rest[k + 1][alive] * (1 + 1e-9)
            reaching = most >= floor - 1e-9 * abs(floor)
            if not reaching.all():
                scores, alive = scores[reaching], alive[reaching]
    return scores, block.ids[alive]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    if scores.dtype == object:
        return np.array(sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:k], int)
    return np.lexsort((ids, -scores))[:k]


def _packed(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """One row per block of vectors; of rows that repeat an id, the smallest vector counts."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        kept = {}
        for key, vector in zip(rows["id"], rows["vector"], strict=True):
            kept[key] = min(kept.get(key, tuple(vector)), tuple(vector))
        dims, ids = max(map(len, kept.values())), sorted(kept)
        values = np.array([(*kept[i], *[0] * (dims - len(kept[i]))) for i in ids], np.int64).reshape(len(ids), dims)
        low, high = values.min(initial=0), values.max(initial=0)
        kind = next(t for t in ("i1", "i2", "i4", "i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
        data = np.ascontiguousarray(values.T.astype(kind))
        return pd.DataFrame([(rows["block"].iloc[0], len(ids), dims, kind, np.array(ids, np.int64).tobytes(), data.tobytes())], columns=["block", "n", "dims", "kind", "ids", "data"])

    blocks = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    return blocks.groupBy("block").applyInPandas(pack, PACKED)


def top_inner_products(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding",
                       block_vectors: int = 4096, stripe_blocks: int = 16, block_queries: int = 256, step: int = 16) -> DataFrame:
    """The ``k`` vectors with the highest whole-number inner product for every row where ``is_query`` holds.

    Components count as floor(scale * x), within 64 bits.  A query's own id is no candidate; equal scores rank
    by smaller id, and a query with fewer candidates gets them all.  A shorter vector's missing components
    count as zero.  Rows without an id, and vectors that are null or hold null or non-finite components, take
    no part.  Each block of queries meets each stripe of vectors once, and passes on ``k`` rows per query.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    n_vectors = vectors.count()
    n_blocks = -(-max(n_vectors, 1) // block_vectors)
    queries = rows.where(is_query).select(F.col(id_col).cast("long").alias("id"), whole)
    n_query_blocks = -(-max(queries.count(), 1) // block_queries)
    n_stripes = -(-n_blocks // stripe_blocks)

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        blocks, found = [VectorBlock(row, step) for row in offered.to_dict("records")], []
        largest = max((b.largest() for b in blocks), default=0)
        for row in asked.to_dict("records"):
            block = VectorBlock(row, step)
            # Sums within 53 bits are exact as doubles; beyond them Python's own integers take over.
            exact = float if largest * block.largest() * row["dims"] < 1 << 53 else object
            for i, own_id in enumerate(block.ids):
                query = block.values[:, i].astype(np.int64).astype(exact)
                scores, ids, floor = np.empty(0, exact), np.empty(0, np.int64), -np.inf
                for other in blocks:
                    more = scan_block(query, block.rest[:, i], own_id, other, floor, step)
                    scores, ids = np.concatenate([scores, more[0]]), np.concatenate([ids, more[1]])
                    best = _best(scores, ids, k)
                    scores, ids = scores[best], ids[best]
                    floor = float(scores[-1]) if len(best) == k else -np.inf
                found += [(own_id, i, int(np.clip(s, -(1 << 63), (1 << 63) - 1))) for i, s in zip(ids, scores, strict=True)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    number = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = _packed(queries, n_query_blocks).withColumns({"query_block": F.col("block"), "stripe": number(n_stripes)})
    offered = _packed(rows.select(F.col(id_col).cast("long").alias("id"), whole), n_blocks).withColumns({"query_block": number(n_query_blocks), "stripe": F.pmod("block", F.lit(n_stripes).cast("long"))})
    keys = ["query_block", "stripe"]
    partial = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
