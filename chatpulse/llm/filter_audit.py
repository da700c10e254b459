"""What each quality filter removes, alone and after every order of the others.

Filters that run one after another hide each other's effect: a document that two of them reject
is counted by whichever runs first.  The states of a run are the sets of filters applied so far,
2**k for k filters, and each step of an order is an edge from one set to the next.  Every order is
a path through these edges, so the documents that an edge removes are counted once and serve all
orders that take it.

The number of orders that take an edge is the number of paths that reach its start times the
number that leave its end.  Both are counted along the edges, forward and backward; they weigh the
removals in a filter's Shapley sum.

The documents are read once.  What the edges need of them is one count per part and combination
of failed filters.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.joins import join_keys_null_safe

MAX_FILTERS = 7  # 5,040 orders; the report has a row for each step of each order

_SPACE = r"[\x20\x09-\x0D]+"


def failures(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails filters A to D; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def repeats_earlier_text(docs: DataFrame, digest: str, doc_id: str, name: str) -> DataFrame:
    """Add whether a row with a smaller id has the same `digest`.

    The smallest id of each digest is looked up by digest and id together, so a text that a third
    of all rows share is spread over all tasks.  Rows without an id count as the last.
    """
    first = docs.groupBy(digest).agg(F.min(doc_id).alias(doc_id)).withColumn(name, F.lit(False))
    marked = join_keys_null_safe(docs, first, [digest, doc_id], "left")
    return marked.withColumn(name, F.coalesce(name, F.lit(True)))


def lattice(filters: str) -> list[tuple[int, int, int]]:
    """Each edge (filters applied before, as bits; the next filter's bit; orders that take it)."""
    full = 2 ** len(filters) - 1
    bits = [1 << i for i in range(len(filters))]
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ bit] for bit in bits if state & bit)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | bit] for bit in bits if not state & bit)
    return [(s, b, reaching[s] * leaving[s | b]) for s in range(full) for b in bits if not s & b]


def _steps(filters: str) -> list[tuple[str, int, int, int]]:
    """Each step of each order: (order, number of the step, filters before as bits, its bit)."""
    rows = []
    for order in permutations(filters):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << filters.index(letter)
            rows.append(("".join(order), step, before, bit))
            before |= bit
    return rows


def interactions(checked: DataFrame, filters: str, losses: dict[str, str]) -> DataFrame:
    """What every filter does at every place in every order, for each `part` of the documents.

    `checked` has `part`, one boolean column per letter of `filters` that is true where a document
    fails that filter, and the boolean columns that `losses` maps result names to.  Returned, per
    part, filter_order and step: documents kept after the step, removed in it, redundant (failing
    its filter, but gone before), unique_fails (failing no other filter), one count per loss (those
    removed here that have the loss's flag), and shapley, the filter's removals summed over all
    orders.  Nulls in flags count as false.  No documents give no rows.
    """
    if len(filters) > MAX_FILTERS:
        raise ValueError(f"at most {MAX_FILTERS} filters")
    failed = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    flags = [F.coalesce(F.col(flag), F.lit(False)).alias(name) for name, flag in losses.items()]
    counts = checked.groupBy("part", failed.alias("failed"), *flags).agg(F.count(F.lit(1)).alias("n"))

    spark = checked.sparkSession
    edges = F.array(*[F.struct(*map(F.lit, edge)) for edge in lattice(filters)])
    edges = edges.cast("array<struct<before:int,bit:int,orders:bigint>>")
    on_edge = counts.select("*", F.inline(edges))
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    present = F.col("failed").bitwiseAND(F.col("before")) == 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    per_edge = on_edge.groupBy("part", "before", "bit", "orders").agg(
        total(present & ~fails).alias("kept"),
        total(present & fails).alias("removed"),
        total(~present & fails).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        *[total(present & fails & F.col(name)).alias(name) for name in losses],
    )
    over_orders = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit"))
    per_edge = per_edge.withColumn("shapley", over_orders)
    steps = spark.createDataFrame(_steps(filters), "filter_order string, step int, before int, bit int")
    numbers = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    return per_edge.join(F.broadcast(steps), ["before", "bit"]).select("part", "filter_order", "step", *numbers)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters on documents, by language.

    A: fewer than 100 words.  B: under 80% of the words are distinct.  C: over 10% of the
    characters are capitals A-Z.  D: one of # $ % & * | occurs.  E: a document with a smaller id
    has the same text.  `docs` has doc_id, text and lang (null: the part named ''); other columns
    are not read.  `labels` (doc_id, quality, toxic) tells which removed documents were good or
    toxic; a document without labels is neither, and one labelled twice is what either row says.
    Repeated rows count one by one.  A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    checks = failures(F.col("text"))
    rows = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        *[failed.alias(letter) for letter, failed in checks.items()],
    )
    rows = repeats_earlier_text(rows, "digest", "doc_id", "E")
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic")
    )
    rows = rows.join(marks, "doc_id", "left")
    return interactions(rows, "ABCDE", {"good_lost": "is_good", "toxic_lost": "is_toxic"})
