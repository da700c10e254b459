"""A manifest of a dataset as a tree of hashes, with a short proof for every row.

Each row is a leaf.  The leaves of a group (such as a source) stand in order; every three
neighbours are hashed into a parent, the parents likewise, until one hash is left for the group,
and the groups' hashes are joined in the same way to one root for the whole dataset.  Who knows
the root can check any row from its proof alone: the hashes beside its way up.

A row's place in its group, written in base three, says which parents it has.  The digits are
grouped away one after another, lowest first, each time nesting the children in their parent.
This happens inside blocks of 729 leaves, so a nested row stays near 200 KB however many rows a
group has; the blocks' hashes are the leaves of the next tier.  On the way back one expression
unfolds a block into its rows, each with its proof.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.joins import join_keys_null_safe
from chatpulse.sources.store import detach

RUN = 3
LEVELS = 6
BLOCK = RUN**LEVELS

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

_NO_PATH = "struct<steps:array<struct<before:string,after:string>>,subroot:string,root:string>"


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of some values; lengths stand before them, so no two rows can spell the same."""

    def spelled(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, values)), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with `place`, their number from 0 within `tree`, and `size`, the rows of that tree.

    The rows are sorted over all tasks by range, so a tree with most of them is no bottleneck; the
    places of earlier tasks are added from one count per task and tree.
    """
    keys = ["tree", *order]
    spread = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = detach(spread.withColumn("at", F.monotonically_increasing_id())).withColumn("task", F.shiftright("at", 33))
    counts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "tree",
        "task",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    placed = join_keys_null_safe(rows, counts, ["tree", "task"])
    return placed.select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "item")


def _nodes(level: int) -> Column:
    """How many nodes a tree of `size` leaves has `level` levels above them."""
    return F.ceil(F.col("size") / F.lit(RUN**level))


def _roll_up(leaves: DataFrame) -> DataFrame:
    """One row per block of leaves: its hash, and everything below it nested in `below`."""
    digits = [(F.floor(F.col("place") / RUN**level) % RUN).alias(f"digit{level}") for level in range(LEVELS)]
    block = F.floor(F.col("place") / BLOCK).alias("block")
    rows = leaves.select("tree", "size", block, *digits, "digest", F.col("item").alias("below"))
    # All levels group within (tree, block), so this is the only shuffle.
    rows = rows.repartition("tree", "block")
    for level in range(LEVELS):
        above = ["tree", "size", "block", *(f"digit{k}" for k in range(level + 1, LEVELS))]
        child = F.struct(F.col(f"digit{level}").alias("digit"), "digest", "below")
        rows = rows.groupBy(*above).agg(F.sort_array(F.collect_list(child)).alias("below"))
        joined = F.sha2(F.array_join("below.digest", ""), 256)
        # A hash that is alone on its level already stands for the whole tree.
        digest = F.when(_nodes(level) > 1, joined).otherwise(F.col("below")[0]["digest"])
        rows = rows.select(*above, digest.alias("digest"), "below")
    return rows


def _unfold(below: Column, level: int, above: Column) -> Column:
    """All leaves under a node as an array, each with the steps from it to the top."""

    def child(node: Column, at: Column) -> Column:
        beside = F.struct(
            F.array_join(F.slice(below["digest"], F.lit(1), at), "").alias("before"),
            F.array_join(F.slice(below["digest"], at + 2, F.lit(RUN)), "").alias("after"),
        )
        steps = F.when(_nodes(level) > 1, F.concat(F.array(beside), above)).otherwise(above)
        if level == 0:
            return F.array(F.struct(node["digest"].alias("digest"), node["below"].alias("item"), steps.alias("steps")))
        return _unfold(node["below"], level - 1, steps)

    return F.flatten(F.transform(below, child))


def _climb(leaves: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each leaf (tree, digest, item) with its `path`: the steps to the root and the roots.

    `finish` gets one row (tree, digest) per tree and returns (tree, block 0, path above it).
    """
    blocks = detach(_roll_up(leaves))
    if (blocks.agg(F.max("size")).first()[0] or 0) > BLOCK:
        tier = blocks.select(
            "tree", F.col("block").alias("place"), _nodes(LEVELS).alias("size"), "digest", F.struct("block").alias("item")
        )
        higher = _climb(tier, finish).select("tree", "item.block", "path")
    else:
        higher = finish(blocks.select("tree", "digest"))
    # A block and the path above it meet in a group of two rows.
    met = (
        blocks.select("tree", "block", "size", "below")
        .unionByName(higher, allowMissingColumns=True)
        .groupBy("tree", "block")
        .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "below", "path")])
    )
    leaf = F.inline(_unfold(F.col("below"), LEVELS - 1, F.col("path.steps")))
    path = F.struct("steps", "path.subroot", "path.root").alias("path")
    return met.select("tree", "path", leaf).select("tree", "digest", "item", path)


def _join_trees(tops: DataFrame) -> DataFrame:
    """The trees' hashes, in the order of their names, as leaves of one last tree."""

    def root(top: DataFrame) -> DataFrame:
        path = F.struct(F.array().alias("steps"), F.lit(None).alias("subroot"), F.col("digest").alias("root"))
        return top.select("tree", F.lit(0).cast("long").alias("block"), path.cast(_NO_PATH).alias("path"))

    leaves = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest", F.struct("tree").alias("item"))
    path = F.struct("path.steps", F.col("digest").alias("subroot"), "path.root")
    joined = _climb(_ranked(leaves, ["name"]), root)
    return joined.select("item.tree", F.lit(0).cast("long").alias("block"), path.alias("path"))


def manifest(leaves: DataFrame) -> DataFrame:
    """Prove the place of each leaf in a tree of hashes.

    `leaves` has `tree` (the group, null allowed), `rank` (the order within it), `digest` (as
    `leaf_digest` gives it) and `item`, a struct that is handed through.  Returned: tree, digest,
    item, steps (the hashes `before` and `after` it on each level), subroot and root.  Leaves with
    equal ranks stand in the order of their digests; no leaves give no rows.
    """
    # Hashed once; the sort by range would read its input twice.
    leaves = detach(leaves.select("tree", "rank", "digest", "item"))
    # Rows equal in everything still get places of their own, in any order.
    leaves = leaves.withColumn("row", F.monotonically_increasing_id())
    return _climb(_ranked(leaves, ["rank", "digest", "row"]), _join_trees).select("tree", "digest", "item", "path.*")


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the steps of a proof."""
    return F.aggregate(steps, digest, lambda low, step: F.sha2(F.concat(step["before"], low, step["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """One hash over all hashes of a proof, from the leaf up and from left to right."""
    beside = F.transform(steps, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(beside, ""), 256)


def check_texts(docs: DataFrame, found: str) -> DataFrame:
    """Build the manifest of `docs` and hold the texts in column `found` against it.

    `docs` has doc_id, source, lang, n_chars and text; other columns are not read.  A leaf covers
    all five.  `found` is the text as another copy of the dataset has it; `folded_root` is what it
    leads to with the document's proof, and `verified` says whether that is the root.  Any column
    may be null: documents without a source form the first group, and null is not an empty text.
    Repeated ids each have a leaf and a row; an empty table gives no rows.
    """
    digest = leaf_digest([F.col(c) for c in FIELDS])
    copy = leaf_digest([F.col(found if c == "text" else c) for c in FIELDS])
    leaves = docs.select(
        F.col("source").alias("tree"),
        F.col("doc_id").alias("rank"),
        digest.alias("digest"),
        F.struct("doc_id", F.when(~F.col(found).eqNullSafe(F.col("text")), copy).alias("copy")).alias("item"),
    )
    folded = fold(F.coalesce("item.copy", "digest"), F.col("steps"))
    return (
        manifest(leaves)
        .select(
            "item.doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            proof_digest(F.col("steps")).alias("proof_sha256"),
            folded.alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
