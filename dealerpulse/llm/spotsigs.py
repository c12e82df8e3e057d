"""SpotSigs fingerprints: short chains of content words at the places where common words stand.

Common words are spread over running text and rare in menus and lists, so what follows them tells texts
apart and survives edits elsewhere.  Where they are rare or unknown, as in other languages and in tables of
numbers, words picked by their hash take their place, so that signatures cover every text to its end.  A text's signatures are hashes of these chains, its fingerprint their
sorted list.  All of this is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = ("a an and are as at be by for from has have in is it its of on or that the this to was were will with "
           "als auch auf aus bei das dem den der des die ein eine einer es für im ist mit nicht sich sie sind und von war wie zu "
           "au aux avec ce dans du elle en est et il la le les leur mais ne ou par pas pour que qui se sur un une "
           "como con del el ella los las más no para pero por su una y").split()

#: Characters of scripts written without spaces, each of which counts as a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}]"
#: One in so many words starts a chain by its hash, and after so many words without a start the next one does.
HASH_SHARE, LONGEST_GAP = 4, 4


def signatures(text: Column) -> Column:
    """The distinct chain hashes of a text, ascending; none for a text without content words, or null.

    A chain is two content words in a row, with a sign where a common word stands between them.  It starts after a
    run of common words, at the start of the text, at a word whose hash falls in a fixed share, and after
    ``LONGEST_GAP`` words without another start.  Only hashes and common words decide where the next chains start
    after an edit, so it changes few of them.
    """
    # The wide range first: it rules out most characters in one step.
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), rf"(?=[\u0E00-\x{{3FFFF}}])({UNSPACED})", " $1 ")
    plain = F.regexp_replace(spaced, r"[^\p{L}\p{M}\p{N}]+", " ")
    marked = F.regexp_replace(F.concat(F.lit("^ "), plain, F.lit(" ")), rf" (?:{'|'.join(dict.fromkeys(ANCHORS))})(?= )", " ^")
    picked = F.transform(F.split(marked, " +"), lambda word: F.when((word != "^") & (word != "") & (F.pmod(F.hash(word), F.lit(HASH_SHARE)) == 0), F.concat(F.lit("^ "), word)).otherwise(word))
    joined = F.regexp_replace(F.array_join(picked, " "), r"\^[ ^]*\^", "^")
    joined = F.regexp_replace(joined, rf"((?:(?<= )[^ ^]+ ){{{LONGEST_GAP}}})(?=[^ ^])", "$1^ ")
    chains = F.regexp_extract_all(joined, F.lit(r"\^(?=( +[^ ^]+(?: \^)?(?: [^ ^]+)?))"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda chain: F.crc32(F.encode(F.trim(chain), "utf-8")))))


def fingerprint(chains: Column) -> Column:
    """A list of signatures as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(chains, lambda n: F.lpad(F.lower(F.hex(n)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two lists of signatures; 1 for two empty ones.

    The shorter list's share of the longer one bounds it, so pairs that cannot reach ``least`` are not compared
    and get 0.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(longer == 0, 1.0).when((shorter == 0) | (shorter < longer * least), 0.0).otherwise(common / (shorter + longer - common))


def similar_documents(signed: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``a`` < ``b`` of different signature lists with a likeness of at least ``least``, and who has each list.

    ``signed`` has (doc_id, chains).  Returns (a, b, likeness) between the smallest ids of equal lists; join
    ``list_members`` for the rest.  Lists are put into classes by length, each wide enough that similar lists
    lie in the same or in neighbouring classes, and meet only at one of their rarest signatures, of which similar
    lists must share one.
    """
    lists = signed.where(F.size("chains") > 0).groupBy("chains").agg(F.min("doc_id").alias("id"))
    length = F.size("chains")
    group = F.floor(-F.log(length.cast("double")) / F.log(F.lit(least))).cast("int")
    needed = length - F.ceil(length * least).cast("int") + 1
    entries = lists.select("id", F.explode("chains").alias("key"))
    counts = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = entries.join(counts, "key").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("rarest"))
    keyed = lists.join(rarest, "id").select("id", "chains", group.alias("class"), F.explode(F.slice("rarest.key", F.lit(1), needed)).alias("key"))
    near = keyed.withColumn("class", F.explode(F.array(F.col("class") - 1, "class", F.col("class") + 1)))
    x, y = keyed.alias("x"), near.alias("y")
    met = x.join(y, (F.col("x.class") == F.col("y.class")) & (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id")))
    scored = met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), likeness(F.col("x.chains"), F.col("y.chains"), least).alias("likeness"))
    return scored.where(F.col("likeness") >= least).distinct()


def list_members(signed: DataFrame) -> DataFrame:
    """Every document and the smallest id with its signature list: rows (doc_id, representative)."""
    lists = signed.groupBy("chains").agg(F.min("doc_id").alias("representative"))
    return signed.join(lists, "chains").select("doc_id", "representative")


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each row with ``columns`` of the next row by ``doc_id`` as ``next_<column>``; the first row follows the last.

    Rows go to ranges of ids, each with a copy of the row that follows it, so no task sees more than its range.
    """
    spark = rows.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", [i / n for i in range(1, n)], F.lit(20 * n)).alias("cuts")).first()
    bounds = sorted({found["first"], *(found["cuts"] or [])} - {None}) or [0]
    starts, steps = F.lit(bounds), [1 << i for i in reversed(range(len(bounds).bit_length()))]
    # Binary search: how many ranges start at or before the id.
    after = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    ranged = rows.withColumn("range", after - 1)
    before = F.when(F.col("range") == 0, len(bounds) - 1).otherwise(F.col("range") - 1)
    own = F.struct(F.col("range"), F.lit(0).alias("copy"))
    copies = F.when(F.get(starts, F.col("range")) == F.col("doc_id"), F.array(own, F.struct(before.alias("range"), F.lit(1).alias("copy")))).otherwise(F.array(own))
    dealt = ranged.select(*rows.columns, F.inline(copies.alias("c")).alias("range_no", "copy"))
    order = Window.partitionBy("range_no").orderBy("copy", "doc_id", *columns)
    return dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("copy = 0").drop("range_no", "copy")


def edit_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of the text with its second half overwritten by the next document's start.

    The last floor(n / 2) of a text's n characters give way to as many of the next text by id, or to all of it;
    ``near_edited`` and ``near_next`` are the text's likeness to the edited text and to the next one.  Null texts
    count as empty, rows without an id take no part, and rows that repeat an id follow each other by text.
    """
    rows = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    paired = with_next(rows.withColumn("chains", signatures(F.col("text"))), ["text", "chains"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = paired.withColumns({"n_chars": n.cast("long"), "edited": F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))})
    edited = edited.withColumn("edited_chains", signatures(F.col("edited")))
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"), fingerprint(F.col("chains")).alias("fingerprint"),
        fingerprint(F.col("edited_chains")).alias("edited_fingerprint"), likeness(F.col("chains"), F.col("edited_chains")).alias("near_edited"),
        likeness(F.col("chains"), F.col("next_chains")).alias("near_next"))
