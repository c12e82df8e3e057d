"""Packing documents into fixed windows by minimum bin slack.

Lengths are whole numbers up to the window's, so all that packing needs to know of a corpus is how many
pieces have each length.  From these counts a subset-sum over the bits of one integer finds the set of
lengths that fills a window closest to its capacity; that filling is repeated while its lengths last.  The
plan has a few thousand fillings for any number of documents, and every piece finds its place in it from its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse.llm.encoding import worker_encoder
from dealerpulse.llm.storage import materialise

#: Pieces are passed on after so many documents, which bounds what a task holds of their ids.
BATCH_DOCUMENTS = 250
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, nth long"
PIECE_TYPES = (*[pa.int64()] * 5, pa.int32(), pa.int64())


def closest_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, given how many there are.

    Bit n of ``reach`` is set if some of the pieces add up to n.  Copies of a length join in groups of 1, 2,
    4, ..., each of which shifts the bits once; going back through the groups gives the counts used.
    """
    reach, within, groups = 1, (2 << room) - 1, []
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0:
            copies = min(copies, left)
            groups.append((length, copies, reach))
            reach |= reach << length * copies & within
            left, copies = left - copies, copies * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(groups):
        if not before >> total & 1:
            total -= length * copies
            used[length] += copies
    return dict(used)


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings that use up all pieces, and how often each is repeated.

    Every filling holds the longest piece left and the closest filling of the rest of its window.
    """
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        filling = closest_filling({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(left[n] // c for n, c in filling.items())
        plan.append((times, filling))
        for n, c in filling.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
    return plan


def piece_places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, tuple[list[int], list[tuple[int, int, int, int]]]]:
    """Per length: ranks at which a filling starts to use it, and that filling's (rank, first window, copies, offset)."""
    places: dict[int, tuple[list[int], list[tuple[int, int, int, int]]]] = defaultdict(lambda: ([], []))
    used, window = defaultdict(int), 0
    for times, filling in plan:
        offset = 0
        for length in sorted(filling, reverse=True):
            places[length][0].append(used[length])
            places[length][1].append((used[length], window, filling[length], offset))
            used[length] += filling[length] * times
            offset += filling[length] * length
        window += times
    return dict(places)


def cut_documents(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 2048, with_ids: bool = False,
                  remembered_words: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and cut its ids into pieces of at most ``capacity``.

    ``task`` and ``nth`` number the pieces of one length within the task that cut them.  A worker remembers the
    ids of up to ``remembered_words`` words, some 170 MB for a million.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = worker_encoder(tokenizer.value, remembered_words), TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), BATCH_DOCUMENTS):
                part, rows, encoded = batch.slice(first, BATCH_DOCUMENTS), [], []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = encoder.encode([text])[0] + end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at:at + 4 * capacity]
                        length = len(piece) // 4
                        rows.append((doc_id, at // 4, length, zlib.crc32(piece), len(ids) // 4, task, seen[length]))
                        seen[length] += 1
                    if with_ids:
                        encoded.append(ids)
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)]
                if with_ids:
                    ends = np.cumsum([0, *(row[2] for row in rows)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth", *["ids"] * with_ids])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA + ", ids array<int>" * with_ids)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece of a stored table of cut documents its sequence and its offset there.

    Only the number of pieces of each length, at most ``capacity`` numbers, reaches the driver.  The counts per
    task are stored first, so that Spark knows their size when it plans the join: it broadcasts them while they
    are below its threshold, which leaves the pieces and their ids where they are, and shuffles both beyond it.
    """
    per_task = materialise(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = piece_places(plan_windows(counts, capacity))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(first, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = []
        for size, at in zip(length, rank, strict=True):
            starts, fillings = places[size]
            start, window, copies, offset = fillings[bisect_right(starts, at) - 1]
            repeat, copy = divmod(at - start, copies)
            out.append((window + repeat, offset + copy * size))
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    return ranked.withColumn("place", place("length", "rank")).select(*kept, "place.*")


def pack_documents(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 2048, with_ids: bool = False,
                   remembered_words: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids: one row per piece of a document.

    Null and empty texts are packed as their end id alone.  Rows that repeat an id are packed as documents of
    their own.  Each id of a document lies in exactly one piece, and pieces lie in their sequence without gaps.
    """
    pieces = cut_documents(documents, tokenizer_json, end_id, capacity, with_ids, remembered_words, id_col, text_col)
    return pack_pieces(materialise(pieces, "pieces"), capacity)


def sequences(packed: DataFrame, capacity: int = 2048, pad_id: int = 0) -> DataFrame:
    """Sequences of exactly ``capacity`` ids from pieces packed with their ids, and how many of the ids are padding."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))
    padding = capacity - F.size("ids")
    return joined.select("sequence_id", F.concat("ids", F.array_repeat(F.lit(pad_id), padding)).alias("ids"), padding.alias("padding"))
