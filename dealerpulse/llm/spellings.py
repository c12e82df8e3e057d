"""Spelling variants grouped under the commonest spelling: words that differ by one character, found in a full-text index.

Two words with one difference agree exactly in their first or in their last half.  So the vocabulary is indexed in both
reading directions, and every word is searched twice: one half exactly, then on across the other half with one error
allowed.  An index is a Burrows-Wheeler transform of delimited words; a search narrows a range of ranks in it.  Words
are dealt to indexes by the half that must agree, so each search needs one index only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerpulse.llm.storage import materialise

#: Characters that one index holds on average, words sharing a half that it takes (more are dealt to several indexes),
#: and words searched at once.
INDEX_CHARS, INDEX_WORDS, SEARCHES = 1_000_000, 100_000, 20_000


class WordIndex:
    """An index of distinct words, each between delimiters, searched from the words' last characters to their first.

    ``words`` must be in code-point order: then a range of ranks that begin with a delimiter is a range of words.
    """

    def __init__(self, words: list[str]):
        self.words = words
        lengths = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        self.alphabet, text = np.unique(np.append(codes, np.uint32(0)), return_inverse=True)
        text = text[:-1]
        ends = np.cumsum(lengths + 1) - 1
        n, self.symbols = len(text), len(self.alphabet)
        # Order of what follows each place up to its word's end, doubling the length compared; ties stay in word order.
        left, rank, step = np.repeat(ends, lengths + 1) - np.arange(n), text.astype(np.int64), 1
        while step <= lengths.max(initial=0):
            after = np.zeros(n, np.int64)
            after[:-step] = np.where(left[:-step] >= step, rank[step:] + 1, 0)
            _, rank = np.unique(rank * (n + self.symbols + 2) + after, return_inverse=True)
            step *= 2
        order = np.argsort(rank, kind="stable")
        before = np.where(np.isin(order, np.append(0, ends[:-1] + 1)), 0, text[order - 1])
        # A delimiter's rank is its word's number, and the words' first places come in the same order.
        self.before, self.size = before, n
        self.places = np.sort(before.astype(np.int64) * n + np.arange(n))

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the places one character earlier, where that character is ``symbol``."""
        return np.searchsorted(self.places, symbol * self.size + low), np.searchsorted(self.places, symbol * self.size + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every character that comes before a range of ranks: (number of the range, character), delimiters left out."""
        wide = high - low > self.symbols
        number = np.flatnonzero(wide)
        pairs = [(np.repeat(number, self.symbols - 1), np.tile(np.arange(1, self.symbols), len(number)))]
        number = np.flatnonzero(~wide)
        sizes = (high - low)[number]
        rows = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low[number], sizes)
        found = np.unique(np.repeat(number, sizes) * self.symbols + self.before[rows])
        found = found[found % self.symbols > 0]
        pairs.append((found // self.symbols, found % self.symbols))
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])

    def one_error(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that differ from a query by one character before its last ``exact`` ones: (query, word) numbers, each pair once."""
        lengths = np.array([len(q) for q in queries], np.int64)
        codes = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32)
        known = np.searchsorted(self.alphabet, codes).clip(max=self.symbols - 1)
        codes, ends = np.where(self.alphabet[known] == codes, known, self.symbols), np.cumsum(lengths)  # an unknown character is never found
        number = np.arange(len(queries))
        # A search: its query, how many of the query's characters are done, its range of ranks; all begin at the delimiters.
        clean = (number, np.zeros_like(number), np.zeros_like(number), np.full_like(number, len(self.words)))
        wrong, found = tuple(np.empty(0, np.int64) for _ in range(4)), []
        keep = lambda state, where: tuple(part[where] for part in state)
        join = lambda *states: tuple(np.concatenate(parts) for parts in zip(*states))

        def match(state):
            query, done, low, high = state
            low, high = self.extend(low, high, codes[ends[query] - done - 1])
            return keep((query, done + 1, low, high), low < high)

        while len(clean[0]) or len(wrong[0]):
            branch = keep(clean, clean[1] >= exact[clean[0]])
            query, done, low, high = branch
            at, symbol = self.choices(low, high)
            new_low, new_high = self.extend(low[at], high[at], symbol)
            more = (query[at], done[at], new_low, new_high)  # the word has a character more
            left = done < lengths[query]
            less = keep((query, done + 1, low, high), left)  # the word lacks this one
            other = left[at]
            other[other] = codes[(ends[query] - done - 1)[at[other]]] != symbol[other]
            swapped = keep((query[at], done[at] + 1, new_low, new_high), other)
            # Matched before branches of this character join, which have dealt with it already.
            wrong = match(keep(wrong, wrong[1] < lengths[wrong[0]]))
            wrong = join(wrong, more, less, swapped)
            complete = wrong[1] == lengths[wrong[0]]
            query, _, low, high = keep(wrong, complete)
            low, high = self.extend(low, high, np.zeros_like(low))
            found.append(np.stack([query, low])[:, low < high])
            wrong = keep(wrong, ~complete)
            clean = match(keep(clean, clean[1] < lengths[clean[0]]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.int64)
        return pairs[0], pairs[1]


def count_words(documents: DataFrame, typos: int = 97, least_length: int = 5, least_times: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of Latin letters with how often they occur: (word, n), of at least ``least_length`` letters and ``least_times`` places.

    Only A-Z are lower-cased.  Of every document's words about one in ``typos`` loses a letter, which a checksum of id
    and word chooses, so that even clean texts hold misspellings to group; 0 leaves all words as they are.
    """
    letters = r"[A-Za-zÀ-ÿ]+"
    runs = F.regexp_extract_all(F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(letters), F.lit(0))
    words = documents.select(F.col(id_col).cast("string").alias("id"), F.explode(runs).alias("word"))
    if typos:
        sum_ = F.crc32(F.encode(F.concat_ws(":", F.coalesce("id", F.lit("")), "word"), "utf-8"))
        words = words.withColumn("sum", sum_)
        at = F.pmod("sum", F.length("word")).cast("int")
        cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(F.col("sum") % typos == 0, cut).otherwise(F.col("word")).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_times)


def _half(word: Column, length: Column, first: bool) -> Column:
    """The half of a word that a search takes exactly: the first floor(length / 2) characters, or the other ones."""
    first_half = F.floor(length / 2).cast("int")
    return F.substring(word, F.lit(1), first_half) if first else F.substring(word, F.length(word) - (length - first_half) + 1, length)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character, both ways round: (word, near, near_n).

    ``words`` has (word, n), every word once.
    """
    length, sides = F.length("word"), []
    for first in (True, False):
        # A word can be near to queries a character shorter or longer, whose halves may be shorter or longer.
        halves = F.array_distinct(F.array(*(_half(F.col("word"), length + d, first) for d in (-1, 0, 1))))
        indexed = words.select("word", "n", F.lit(first).alias("first"), F.explode(halves).alias("half"), F.lit(False).alias("query"))
        asked = words.select("word", "n", F.lit(first).alias("first"), _half(F.col("word"), length, first).alias("half"), F.lit(True).alias("query"))
        sides.append(indexed.union(asked))
    placed = materialise(sides[0].union(sides[1]), "word-halves")
    chars = placed.where("not query").agg(F.sum(F.length("word") + 1)).first()[0] or 0
    tasks = 1 + chars // INDEX_CHARS
    # A half that very many words share gets several indexes; its queries go to each.
    shared = placed.where("not query").groupBy("first", "half").count().where(F.col("count") > INDEX_WORDS)
    shared = shared.select("first", "half", F.ceil(F.col("count") / INDEX_WORDS).cast("int").alias("parts"))
    split = placed.join(shared, ["first", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.when(F.col("query"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("word"), "parts").cast("int")))
    dealt = split.withColumn("part", F.explode(part)).withColumn("task", F.pmod(F.xxhash64("first", "half", "part"), F.lit(tasks)))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        first = bool(group["first"].iloc[0])
        turned = (lambda w: w[::-1]) if first else (lambda w: w)  # the index reads words backwards
        texts = group[~group["query"]].drop_duplicates("word")
        texts = texts.assign(turned=[turned(w) for w in texts["word"]]).sort_values("turned", ignore_index=True)
        queries = group.loc[group["query"], "word"].drop_duplicates().tolist()
        index, known, times, parts = WordIndex(texts["turned"].tolist()), texts["word"].to_numpy(object), texts["n"].to_numpy(np.int64), [(np.empty(0, object), np.empty(0, object), np.empty(0, np.int64))]
        for i in range(0, len(queries), SEARCHES):
            some = queries[i:i + SEARCHES]
            lengths = np.array([len(q) for q in some])
            query, near = index.one_error([turned(q) for q in some], lengths // 2 if first else lengths - lengths // 2)
            if not first:  # pairs that agree in the first half as well are found there
                new = np.array([some[q][:len(some[q]) // 2] != known[n][:len(some[q]) // 2] for q, n in zip(query, near)], bool)
                query, near = query[new], near[new]
            parts.append((np.array(some, object)[query], known[near], times[near]))
        word, near, near_n = (np.concatenate(columns) for columns in zip(*parts))
        return pd.DataFrame({"word": pd.Series(word, dtype=object), "near": pd.Series(near, dtype=object), "near_n": near_n})

    return dealt.groupBy("first", "task").applyInPandas(search, "word string, near string, near_n long").distinct()


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """Every word of ``words`` (word, n) with the spelling it is a variant of: (word, form, root, n, n_near, form_n).

    A word's form is the commonest of its near words (ties: the first in code-point order) if that is at least
    ``times`` as common, else null.  Its root is where following forms ends, the word itself where it has none.
    """
    words = materialise(words.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    form = F.when(-F.col("best.minus_n") >= times * F.col("n"), F.col("best.near"))
    formed = words.join(near, "word", "left").select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                     F.when(form.isNotNull(), -F.col("best.minus_n")).alias("form_n"))
    formed = materialise(formed, "spellings")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Forms grow commoner by ``times`` at each step, which bounds the steps; every turn doubles those taken.
    steps = int(np.log(max(words.agg(F.max("n")).first()[0] or 1, 2)) / np.log(times)) + 1
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialise(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
