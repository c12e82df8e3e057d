"""Mixing sources to target weights, in blocks of words drawn without bias and without a global shuffle.

The words of a source, document after document, form one row of fixed-length blocks.  Every output shard
draws how many blocks it takes from each source; a pseudorandom permutation of the source's block numbers
says which, so that a source is used up evenly before any of it repeats.  Only block numbers are drawn and
joined; texts stay where they are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerpulse.llm.storage import materialise

WORD = re.compile(r"[^ \t-\r]+")
#: Each source's documents are laid out in this many parts, so that no task holds a whole source.
PARTS = 1024


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words by weight, at most ``most`` times a source's own.

    Sources take the weights in turn, by code point with null last.  What a source cannot take is shared again
    by weight among the others, until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), list(order), {}
    while open_:
        part = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if part * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: part * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def permuted(number: np.ndarray, size: np.ndarray, key: np.ndarray, backwards: bool = False) -> np.ndarray:
    """Where a keyed permutation of 0 .. size - 1 sends each number: four Feistel rounds, walked until within size."""
    half = np.array([(int(n - 1).bit_length() + 1) // 2 for n in size], np.uint64)
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), number.astype(np.uint64), np.ones(len(number), bool)
    while todo.any():
        bits, low, salt = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> bits, out[todo] & low
        for turn in reversed(range(4)) if backwards else range(4):
            mixed = ((left if backwards else right) + salt + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(32)) & low
            left, right = (right ^ mixed, left) if backwards else (right, left ^ mixed)
        out[todo] = left << bits | right
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


@dataclass
class SourcePlan:
    """How one source is used: its blocks, the slots they fill, and the words taken from the last slot."""

    blocks: int
    slots: int
    last_words: int
    key: int


def plan_source(name: str | None, size: int, target: float, block_words: int, seed: int) -> SourcePlan:
    """Slots that take exactly the target, to the word: whole passes over the source, then a part of one more.

    A pass takes all words but for how short the last block is, so it matters where that block comes in the
    last pass.
    """
    key = xxhash.xxh64_intdigest(repr(name), seed) >> 8
    blocks, (passes, words) = -(-size // block_words), divmod(round(target), max(size, 1))
    if not words:
        return SourcePlan(blocks, passes * blocks, block_words, key)
    missing = blocks * block_words - size
    one = lambda n: np.array([n], np.int64)
    short = int(permuted(one(blocks - 1), one(blocks), one(key + passes), backwards=True)[0])
    taken = lambda slots: slots * block_words - missing * (short < slots)
    slots = -(-words // block_words)
    slots += taken(slots) < words
    return SourcePlan(blocks, passes * blocks + slots, words - taken(slots - 1), key)


def draw_shards(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """How many slots each shard takes from each source: multinomial draws from what the sources have left."""
    rng, left, rows = np.random.default_rng(seed), np.array(slots, np.int64), []
    for shard in range(shards):
        row, wanted = np.zeros_like(left), -(-int(left.sum()) // (shards - shard))
        while wanted:
            drawn = np.minimum(rng.multinomial(wanted, (left - row) / (left - row).sum()), left - row)
            row, wanted = row + drawn, wanted - int(drawn.sum())
        left, rows = left - row, [*rows, row]
    return np.array(rows)


def driver_table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """A table of a few rows, handed over as Arrow: Spark would turn a plain list into rows in extra Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)))


def n_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = 256,
                shards: int = 256, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Draw a mix of all sources: a table of documents and one of what the mix takes from them.

    The first has (doc_id, text_hash, size, source, source_size, target, place); the second has (place, shard, slot, pass,
    first_word, last_word), a row for each run of a document's words in a block of a shard.  ``place`` tells rows
    apart that repeat an id.  Empty texts have no rows in the second.  The same input gives the same mix.  The
    driver holds a few numbers for each source and shard.
    """
    spark = documents.sparkSession
    sizes = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), n_words(F.col(text_col)).alias("size"),
                             F.xxhash64(text_col).alias("text_hash"), F.pmod(F.xxhash64(id_col), F.lit(PARTS)).cast("int").alias("part"))
    sizes = materialise(sizes, "sizes")
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    totals = {row["source"]: row["n"] for row in parts.groupBy("source").agg(F.sum("part_size").alias("n")).collect()}
    targets = source_targets(totals, weights, share, most)
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    plans = [plan_source(s, totals[s], targets[s], block_words, seed) for s in order]
    numbers = driver_table(spark, [(s, i, totals[s], float(targets[s])) for i, s in enumerate(order)],
                           source=pa.string(), source_no=pa.int32(), source_size=pa.int64(), target=pa.float64())

    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part", F.coalesce(F.sum("part_size").over(earlier("source").orderBy("part")), F.lit(0)).alias("part_start"))
    starts = starts.join(numbers, starts["source"].eqNullSafe(numbers["source"])).drop(numbers["source"])
    within = F.coalesce(F.sum("size").over(earlier("source", "part").orderBy("doc_id", "size", "text_hash")), F.lit(0))
    nth = F.row_number().over(Window.partitionBy("source", "part").orderBy("doc_id", "size", "text_hash"))
    laid = sizes.withColumns({"within": within, "nth": nth}).alias("d").join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.part") == F.col("s.part")))
    place = F.struct("source_no", F.col("d.part").alias("part"), "nth").alias("place")
    laid = materialise(laid.select("doc_id", "text_hash", "size", F.col("d.source").alias("source"), "source_size", "target", "source_no", (F.col("part_start") + F.col("within")).alias("start"), place), "laid-out")

    drawn = draw_shards([p.slots for p in plans], shards, seed)
    firsts = np.cumsum(drawn, axis=0) - drawn
    takes = [(shard, i, int(firsts[shard, i]), int(n), p.blocks, p.slots, p.last_words, p.key) for shard, row in enumerate(drawn) for i, (n, p) in enumerate(zip(row, plans, strict=True)) if n]
    takes = driver_table(spark, takes, shard=pa.int32(), source_no=pa.int32(), first=pa.int64(), n=pa.int64(),
                         blocks=pa.int64(), slots=pa.int64(), last_words=pa.int64(), key=pa.int64())

    @F.pandas_udf("long")
    def block_of(slot: pd.Series, blocks: pd.Series, key: pd.Series) -> pd.Series:
        passes, number = np.divmod(slot.to_numpy(), blocks.to_numpy())
        return pd.Series(permuted(number, blocks.to_numpy(), key.to_numpy() + passes))

    slots = takes.select("*", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("slot"))
    slots = slots.select("shard", "source_no", "slot", F.floor(F.col("slot") / F.col("blocks")).alias("pass"), block_of("slot", "blocks", "key").alias("block"),
                         F.when(F.col("slot") == F.col("slots") - 1, F.col("last_words")).otherwise(block_words).alias("take"))
    slots = materialise(slots, "slots")  # a few rows made many: only once stored is its size known where joins are planned
    end = F.col("start") + F.col("size")
    spans = laid.where("size > 0").select("place", "source_no", "start", end.alias("end"), F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    edge = F.col("block") * block_words
    # Shuffled: a small table of documents has many spans, too many to broadcast, and their number is not known here.
    taken = spans.hint("merge").join(slots, ["source_no", "block"]).select(
        "place", "shard", "slot", "pass", (F.greatest("start", edge) - F.col("start")).alias("first_word"), (F.least(F.col("end"), edge + F.col("take")) - F.col("start")).alias("last_word"))
    return laid.drop("source_no", "start"), taken.where("last_word > first_word")


def taken_words(laid: DataFrame, taken: DataFrame) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    counts = taken.groupBy("place").agg(F.sum(F.col("last_word") - F.col("first_word")).alias("taken"))
    return laid.join(counts, "place", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The words of a text in the given spans, in order, with the white space between them; all spans that meet become one."""
    joined: list[list[int]] = []
    for first, last in sorted(spans):
        if joined and joined[-1][1] >= first:
            joined[-1][1] = max(last, joined[-1][1])
        else:
            joined.append([first, last])
    words = [found.span() for found in WORD.finditer(text)]
    if joined == [[0, len(words)]]:
        return text
    return "\n".join(text[words[first][0]:words[last - 1][1]] for first, last in joined)


def mixed_documents(documents: DataFrame, laid: DataFrame, taken: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents as the mix takes them, with all their columns: each text is what every pass takes of it, pass after pass.

    Documents of which the mix takes nothing go.  Every row counts for itself, also without an id or where rows repeat
    an id or a text.
    """
    spans = F.collect_list(F.struct("pass", "first_word", "last_word")).alias("spans")
    spans = taken.groupBy("place").agg(spans).join(laid.select("place", F.coalesce("doc_id", F.lit(-1)).alias("mixed_id"), F.col("text_hash").alias("mixed_hash")), "place")
    # Equal rows share what the mix takes of each of them: the first row gets the first list, and so on.
    spans = spans.groupBy("mixed_id", "mixed_hash").agg(F.array_sort(F.collect_list(F.struct("place", "spans"))).alias("mixed_rows"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, rows in zip(texts, spans, strict=True):
            passes: dict[int, list[tuple[int, int]]] = {}
            for row in rows:
                passes.setdefault(row["pass"], []).append((row["first_word"], row["last_word"]))
            out.append("\n".join(cut_words(text, passes[n]) for n in sorted(passes)))
        return pd.Series(out, dtype=object)

    keyed = documents.withColumns({"row_id_": F.coalesce(F.col(id_col).cast("long"), F.lit(-1)), "row_hash_": F.xxhash64(text_col)})
    joined = keyed.join(spans, (keyed["row_id_"] == spans["mixed_id"]) & (keyed["row_hash_"] == spans["mixed_hash"]))
    nth = F.row_number().over(Window.partitionBy("row_id_", "row_hash_").orderBy("row_id_"))
    own = joined.withColumn("mixed_spans", F.get("mixed_rows", nth - 1)["spans"]).where("mixed_spans is not null")
    return own.withColumn(text_col, cut(text_col, "mixed_spans")).select(*documents.columns)
