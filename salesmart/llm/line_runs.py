"""Deduplicate runs of lines that repeat within or across documents.

Each document is a sequence of line ids (hashes of its lines with a word).  Prefix doubling
names the runs of 1, 2, 4, ... lines that start at each line; since a name is a hash of
content, it is comparable over the whole corpus without ranking all suffixes anew in every
step.  Suffixes that begin with lines of the same name form an interval of the suffix array
with that common prefix.  All but the earliest member of an interval are later copies, and
overlapping copies join into maximal repeated runs.

Prefixes are named if they hold ``min_words`` words and would not without their first or
without their last line.  Any longer run is covered by such prefixes up to both of its ends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.quality import words


def line_sequences(documents: DataFrame) -> DataFrame:
    """One row per line with a word: doc_id, line (its place in the text), id and words."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    ids = lines.select(
        "doc_id", "line", F.xxhash64("content").alias("id"), F.size(words(F.col("content"))).alias("words")
    )
    return ids.filter("words > 0").repartition("doc_id").dropDuplicates(["doc_id", "line"])


def named_prefixes(lines: DataFrame, min_words: int) -> DataFrame:
    """Each suffix with names for its prefixes that just hold ``min_words`` words.

    These are the shortest one and those that would hold fewer words without their first line.
    Returns doc_id, line and last (first and last line of the prefix) and name.  A suffix
    with fewer words has no such prefix and is left out.
    """
    order = Window.partitionBy("doc_id").orderBy("line")
    ahead = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = lines.select(
        "doc_id",
        "line",
        "id",
        F.row_number().over(order).alias("at"),
        (F.sum("words").over(ahead) - F.col("words")).alias("before"),
        F.sum("words").over(Window.partitionBy("doc_id")).alias("total"),
    )
    # Every line has a word, so the words before it grow from line to line and the lines
    # that begin within the next min_words words are the prefix.
    order = Window.partitionBy("doc_id").orderBy("before")
    within = order.rangeBetween(Window.currentRow, min_words - 1)
    named = placed.withColumn("shortest", F.count("*").over(within)).withColumn("run0", F.col("id"))
    # Without its first line, a prefix holds fewer words as long as it ends before the next
    # suffix's shortest one, or anywhere if that suffix has too few words.
    next_before = F.lead("before").over(order)
    next_is_short = (F.col("total") - next_before < min_words).cast("int")
    longest = F.greatest("shortest", F.lead("shortest").over(order) + next_is_short)
    named = named.withColumn("longest", longest)
    levels = range(min_words.bit_length())
    for k in levels[1:]:
        half = F.col(f"run{k - 1}")
        named = named.withColumn(f"run{k}", F.xxhash64(half, F.lead(half, 1 << (k - 1)).over(order)))
    # Two runs of the largest power of two that fits, one from either end, cover a prefix.
    tails = named.select(
        F.col("doc_id").alias("tail_doc"),
        F.col("at").alias("tail_at"),
        F.col("line").alias("last"),
        F.array(*(F.lag(f"run{k}", (1 << k) - 1).over(order) for k in levels)).alias("tails"),
    )
    heads = named.filter(F.col("total") - F.col("before") >= min_words)
    heads = heads.withColumn("length", F.explode(F.sequence("shortest", "longest")))
    level = reduce(lambda c, k: F.when(F.col("length") >= (1 << k), k).otherwise(c), levels, F.lit(0))
    heads = heads.select(
        "doc_id", "line", "at", "length", level.alias("level"), F.array(*(f"run{k}" for k in levels)).alias("heads")
    )
    met = (F.col("doc_id") == F.col("tail_doc")) & (F.col("at") + F.col("length") - 1 == F.col("tail_at"))
    name = F.xxhash64("length", F.get("heads", F.col("level")), F.get("tails", F.col("level")))
    return heads.join(tails, met).select("doc_id", "line", "last", name.alias("name"))


def repeated_line_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Maximal runs of lines that are later copies: doc_id, first_line and last_line.

    A copy is later if the same lines also start in a document with a smaller doc_id, or
    earlier in the same one.  Lines are counted from 0.
    """
    prefixes = named_prefixes(line_sequences(documents), min_words)
    intervals = (
        prefixes.groupBy("name")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("earliest"))
        .filter("n > 1")
        .select("name", "earliest")
    )
    copies = prefixes.join(intervals, "name").filter(F.struct("doc_id", "line") > F.col("earliest"))
    order = Window.partitionBy("doc_id").orderBy("line")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.coalesce(F.col("line") > F.max("last").over(earlier) + 1, F.lit(True))
    return (
        copies.withColumn("fresh", fresh.cast("int"))
        .withColumn("run", F.sum("fresh").over(order))
        .groupBy("doc_id", "run")
        .agg(F.min("line").alias("first_line"), F.max("last").alias("last_line"))
        .drop("run")
    )


def drop_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Each document without the line runs of ``min_words`` words or more that are later copies.

    ``documents`` has doc_id and text.  Returns doc_id, text, n_lines and n_removed_lines for
    every document; one that only repeats others keeps its row with an empty text.  Lines
    without a word belong to the run around them.  A NULL text stays NULL and has no lines.
    Other columns are ignored and rows with a NULL doc_id are left out.  Rows that repeat a
    doc_id are taken for copies and give one result.
    """
    documents = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    runs = repeated_line_runs(documents, min_words)
    gone = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first_line", "last_line")).alias("gone"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("gone", lambda r: i.between(r["first_line"], r["last_line"])))
    removed = F.aggregate("gone", F.lit(0), lambda n, r: n + r["last_line"] - r["first_line"] + 1)
    return (
        documents.dropDuplicates(["doc_id"])
        .join(gone, "doc_id", "left")
        .select(
            "doc_id",
            F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed_lines"),
        )
    )
