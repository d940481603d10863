"""How text filters interact: what each would remove at every place of every order of filters.

Filters form a lattice: a state is the set of filters applied so far, an edge
applies one more. Documents are counted once per part and set of filters that
they fail, so at most 2^n counts per part remain, and each edge's removals follow
from them. Counting the orders that reach an edge's first state and those that
leave its second one tells how many orders take the edge. These numbers weight
removals for the Shapley totals, and every order reads its steps from the same
edges instead of filtering the documents again.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.source_mix import WORD

MOST_FILTERS = 7


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders): every edge as bit sets, with the number of orders that take it."""
    full = (1 << filters) - 1
    bits = [1 << i for i in range(filters)]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):  # a state's number is above those of all its subsets
        for bit in bits:
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | bit] for bit in bits if not state & bit)
    return [(state, bit, reaching[state] * leaving[state | bit])
            for state in range(full + 1) for bit in bits if not state & bit]


def order_steps(names: list[str]) -> list[tuple[str, int, int, int]]:
    """(order, step, state, filter) for every step of every order."""
    rows = []
    for order in permutations(range(len(names))):
        state = 0
        for step, place in enumerate(order, 1):
            rows.append(("".join(names[i] for i in order), step, state, 1 << place))
            state |= 1 << place
    return rows


def text_print(text: Column) -> Column:
    """Digest by which equal texts are known; a null text equals an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def mark_repeats(prints: DataFrame) -> DataFrame:
    """Replace ``text_print`` by ``repeated``: whether a row with a smaller doc_id has the same text.

    A missing id counts as the smallest. A text's first document is matched by its
    id, so thousands of copies of one text never meet in one task.
    """
    first = prints.groupBy("text_print").agg(F.min(F.struct("doc_id")).alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("text_print").alias("first_print"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_print") == F.col("first_print"))
    return prints.join(first, is_first, "left").withColumn("repeated", F.col("first_print").isNull()) \
        .drop("text_print", "first_id", "first_print")


def text_failures(text: Column) -> dict[str, Column]:
    """Signs of poor text: few words, few different words, many capitals, symbols of markup."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_count(text, F.lit(WORD))
    different = F.size(F.array_remove(F.array_distinct(F.split(text, r"[\x20\x09-\x0D]+")), ""))
    return {"short": words < 200, "repetitive": 100 * different < 50 * words,
            "shouting": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
            "symbols": text.rlike("[#$%&*|]")}


def audit_filters(documents: DataFrame, failures: Mapping[str, Column], part: Column, marks: Mapping[str, Column]) -> DataFrame:
    """One row per part, order of filters and step, with what that step does to the part's documents.

    ``failures`` gives each filter's failure condition under its name; an unknown
    (null) condition is no failure. ``part`` splits the documents. Columns: part,
    filter_order (the names joined), step, kept (left after the step), removed
    (by it), redundant (failing its filter but gone already), unique_fails (failing
    no other filter), a count of the removed documents per condition in ``marks``,
    and shapley: what the step's filter removes, summed over all orders. Steps that
    remove nothing have zeros. Every row counts as a document; without rows the
    result is empty.
    """
    names = list(failures)
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"an audit takes 1 to {MOST_FILTERS} filters")
    spark = documents.sparkSession
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures.values())), F.lit(0))
    counts = documents.select(part.alias("part"), failed.alias("failed"),
                              *(F.coalesce(c.cast("int"), F.lit(0)).alias(f"mark_{i}") for i, c in enumerate(marks.values()))) \
        .groupBy("part", "failed").agg(F.count("*").alias("n"), *(F.sum(f"mark_{i}").alias(f"mark_{i}") for i in range(len(marks))))

    bits = F.array(*(F.lit(1 << i) for i in range(len(names))))
    on_edges = counts.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1)))) \
        .withColumn("bit", F.explode(bits)).where(F.col("state").bitwiseAND(F.col("bit")) == 0)
    fails, gone = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("state")) != 0

    def total(condition: Column, name: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    edges = on_edges.groupBy("part", "state", "bit").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        *(total(fails & ~gone, f"mark_{i}").alias(name) for i, name in enumerate(marks)))
    orders = spark.createDataFrame(lattice_edges(len(names)), "state int, bit int, orders long")
    steps = spark.createDataFrame(order_steps(names), "filter_order string, step int, state int, bit int")
    weighted = edges.join(F.broadcast(orders), ["state", "bit"]).withColumn(
        "shapley", F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "bit")))
    return weighted.join(F.broadcast(steps), ["state", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks, "shapley")
