"""Mixing sources to target weights by weighted sampling without replacement.

Every source has a target number of words. It is met by whole epochs of the
source first; the rest comes from the documents with the smallest exponential
keys, -ln(u) / quality, where u is a hash of the document (Efraimidis and
Spirakis). Sorting a whole source is not needed: words are summed by ranges of
the key, and only the one range in which the budget ends is ordered row by row.
That gives one limit per source, and a document is taken if its key is not
above it. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.staging import BROADCAST_IDS, staged

KEY_RANGES = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "|#$%&*!"


def text_quality(text: Column) -> Column:
    """Weight from 0.1 to 1 that falls with the share of symbols in a text; 1 for no text."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    share = F.coalesce(F.try_divide(symbols, F.length(text)), F.lit(0.0))
    return F.greatest(F.lit(0.1), 1 - 4 * share)


def document_weight(quality: Column | None) -> Column:
    """The given quality, 0.01 at least so that no key is infinite; a missing one counts as 0.5."""
    if quality is None:
        return text_quality(F.col("text"))
    return F.greatest(F.lit(0.01), F.coalesce(quality.cast("double"), F.lit(0.5)))


def measure(documents: DataFrame, quality: Column, seed: int = 0) -> DataFrame:
    """Add each document's number of words (``mix_size``) and its sampling key (``mix_key``)."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    return documents.withColumns({
        "mix_size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "mix_key": -F.log(uniform) / quality})


def source_targets(measured: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """One row per source: its size and its target in words.

    Sources in code point order, null last, take the weights in turn. Together
    they get ``share`` of all words, split by weight; none gets more than
    ``most_epochs`` times its size, and what is above goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = measured.groupBy("source").agg(F.sum("mix_size").alias("source_size")).withColumns({
        "weight": F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")),
        "most": F.col("source_size") * float(most_epochs)})
    # Sources reach their limit in the order of limit / weight; the first that does not sets the level for the rest.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(
        F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = sizes.withColumn("level", level)
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                         F.struct(F.col("most") / F.col("weight"), (-F.col("level")).alias("level")))).over(everything)
    return levels.withColumn("common", -first.level).select("source", "source_size", F.least(
        "most", F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias("target"))


def source_limits(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's whole epochs and the largest key that its last, partial epoch takes."""
    key_range = F.floor(F.col("mix_key") / (1 + F.col("mix_key")) * KEY_RANGES).cast("int")
    ranged = measured.select("source", "mix_size", "mix_key", key_range.alias("key_range"))
    budget = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))) \
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    upto = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("source", "key_range").agg(F.sum("mix_size").alias("words")) \
        .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    ends = sums.alias("s").join(budget.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source"))) \
        .where("before < rest and before + words >= rest") \
        .select(F.col("s.source").alias("end_source"), F.col("key_range").alias("end_range"), "before", "rest")
    within = Window.partitionBy("source").orderBy("mix_key").rowsBetween(Window.unboundedPreceding, -1)
    last = ranged.join(ends, F.col("source").eqNullSafe(F.col("end_source")) & (F.col("key_range") == F.col("end_range"))) \
        .withColumn("so_far", F.col("before") + F.coalesce(F.sum("mix_size").over(within), F.lit(0))) \
        .groupBy("source", "end_range").agg(
            F.max(F.when(F.col("so_far") + F.col("mix_size") / 2 <= F.col("rest"), F.col("mix_key"))).alias("key"))
    # Without a key within the range, everything below the range is taken.
    below = F.col("end_range") / F.lit(float(KEY_RANGES))
    limit = last.select(F.col("source").alias("limit_source"),
                        F.coalesce("key", below / (1 - below) * (1 - 1e-12)).alias("key_limit"))
    return budget.join(limit, F.col("source").eqNullSafe(F.col("limit_source")), "left").select(
        F.col("source").alias("mix_source"), "source_size", "target", F.col("epochs").alias("mix_epochs"),
        F.col("key_limit").alias("mix_limit"))


def add_copies(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add to each document how often the mix takes it (``mix_copies``), with its source's size and target."""
    limits = staged(limits, "mix-limits")
    if limits.count() <= BROADCAST_IDS:  # one row per source; a source may hold a third of all documents
        limits = F.broadcast(limits)
    taken = F.when(F.col("mix_key") <= F.col("mix_limit"), 1).otherwise(0)
    return measured.join(limits, F.col("source").eqNullSafe(F.col("mix_source"))) \
        .withColumn("mix_copies", (F.col("mix_epochs") + taken).cast("int"))


def mix_plan(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_epochs: float = 2,
             seed: int = 0, quality: Column | None = None) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every document.

    ``documents`` needs doc_id, source and text; other columns are ignored. A
    null or empty text has no words. ``quality`` is a number from 0 to 1 per document,
    such as a classifier's score; of two documents with the same number of words the
    better one is likelier to be taken. By default it is judged by the text's symbols. Null counts as a source of its own. Equal
    rows get the same decision, and the same input gives the same mix each time.
    """
    measured = staged(measure(documents.select("doc_id", "source", "text", document_weight(quality).alias("mix_weight")),
                              F.col("mix_weight"), seed).drop("text", "mix_weight"), "mix-sizes")
    limits = source_limits(measured, source_targets(measured, weights, share, most_epochs))
    return add_copies(measured, limits).select(
        "doc_id", "source", F.col("mix_size").alias("size"), "source_size", "target", F.col("mix_copies").alias("copies"))


def mix_documents(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  most_epochs: float = 2, seed: int = 0, quality: Column | None = None) -> DataFrame:
    """The mix itself: each document as often as ``mix_plan`` takes it, with its own columns."""
    measured = measure(documents, document_weight(quality), seed)
    sizes = staged(measured.select("source", "mix_size", "mix_key"), "mix-sizes")
    limits = source_limits(sizes, source_targets(sizes, weights, share, most_epochs))
    mixed = add_copies(measured, limits.select("mix_source", "mix_epochs", "mix_limit")).where("mix_copies > 0")
    return mixed.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*documents.columns)
