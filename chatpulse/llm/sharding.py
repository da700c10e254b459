"""Split documents into shards that are even in bytes, tokens and rows at once.

Equal texts stay together, so a group of copies can be dropped or re-weighted in one shard.  The
documents are summed up into a bounded number of units: small groups fall into units by hash, a
group larger than a unit has units of its own.  Vector bin packing places the units, largest
first, each in the shard where the dot product of its needs with the free capacity is highest, among
those with room for its bytes.
Only the units' totals reach Spark's driver.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.sources.store import detach

SHARDS = 40
UNITS_PER_SHARD = 256
ROW_BYTES = 16  # what a row takes besides its text
_KEY = ["large", "unit", "piece"]
_PART = 0.25  # of a shard: size of the items that a group larger than a shard is split into
# Letters of scripts written without spaces: Thai to Burmese, Khmer, kana, Chinese characters.
_ALONE = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# Such a letter counts as a token, and so does any other word, or each 20 characters of a longer one.
TOKEN = rf"[{_ALONE}]|[^\s\p{{Z}}{_ALONE}]{{1,20}}+"


def place(needs: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; `needs` has a row per item and a column per resource, bytes first."""
    share = needs / np.maximum(needs.sum(axis=0), 1) * shards
    free = np.ones((shards, needs.shape[1]))
    chosen = np.zeros(len(needs), np.int64)
    for item in np.argsort(-share.max(axis=1), kind="stable"):
        room = free[:, 0] >= share[item, 0] - 1e-9
        if not room.any():
            room = free[:, 0] == free[:, 0].max()
        chosen[item] = np.argmax(np.where(room, free @ share[item], -np.inf))
        free[chosen[item]] -= share[item]
    return chosen


def _items(units: list, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Needs of the items to place, and the item of each unit.

    The pieces of a large group form one item, or several if they do not fit in one shard.
    """
    needs = np.array([[u.bytes, u.tokens, u.rows] for u in units], float).reshape(-1, 3)
    share = needs / np.maximum(needs.sum(axis=0), 1) * shards
    groups = [(unit.large, unit.unit) for unit in units]
    whole = defaultdict(lambda: np.zeros(3))
    for group, part in zip(groups, share, strict=True):
        whole[group] += part
    item, items, filled, before = -1, [], 0.0, None
    for group, part in zip(groups, share.max(axis=1).tolist(), strict=True):
        if group != before or (whole[group].max() > 1 and filled + part > _PART):
            item, filled = item + 1, 0.0
        filled, before = filled + part, group
        items.append(item)
    totals = np.zeros((item + 1, 3))
    np.add.at(totals, np.array(items, int), needs)
    return totals, np.array(items, int)


def shard_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shards: int = SHARDS,
    units_per_shard: int = UNITS_PER_SHARD,
) -> DataFrame:
    """One row per document: `size` in bytes, `text_crc32`, `shard`, and `slot`, its place there.

    Slots count from 0 without gaps.  Null texts count as empty.  Repeated or missing ids take
    slots like any other row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = detach(
        docs.select(
            F.col(doc_id).alias("id"),
            (F.octet_length(body) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.regexp_count(body, F.lit(TOKEN)).cast("long").alias("tokens"),
            F.xxhash64(body).alias("text_hash"),
        )
    )
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    units = shards * units_per_shard
    # At most 2 * units groups can exceed a unit in bytes or in rows, so this table is bounded.
    sizes = rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    parts = F.greatest(F.col("bytes") * units / (total.bytes or 1), F.col("rows") * units / (total.rows or 1))
    large = sizes.filter((F.col("rows") > 1) & (parts > 1)).select("text_hash", F.ceil(parts).alias("pieces"))
    keyed = rows.join(F.broadcast(large), "text_hash", "left").select(
        "id",
        "size",
        "text_crc32",
        "tokens",
        F.col("pieces").isNotNull().alias("large"),
        F.when(F.col("pieces").isNull(), F.pmod("text_hash", F.lit(units))).otherwise(F.col("text_hash")).alias("unit"),
        F.coalesce(F.pmod(F.xxhash64("id"), F.col("pieces")), F.lit(0)).cast("long").alias("piece"),
    )
    summed = keyed.groupBy(*_KEY).agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    found = sorted(summed.collect(), key=lambda u: (u.large, u.unit, u.piece))
    needs, items = _items(found, shards)
    shard_of, taken, placed = place(needs, shards), [0] * shards, []
    for unit, item in zip(found, items.tolist(), strict=True):
        shard = int(shard_of[item])
        placed.append((unit.large, unit.unit, unit.piece, shard, taken[shard]))
        taken[shard] += unit.rows
    plan = docs.sparkSession.createDataFrame(placed, "large boolean, unit long, piece long, shard int, before long")
    place_in_unit = F.row_number().over(Window.partitionBy(*_KEY).orderBy("id", "text_crc32"))
    return (
        keyed.withColumn("place", place_in_unit)
        .join(F.broadcast(plan), _KEY)
        .select(F.col("id").alias(doc_id), "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )


def balanced_shards(docs: DataFrame, **options) -> DataFrame:
    """`shard_documents` with the law it keeps: near equal bytes, so growing by a shard moves rows."""
    shards = shard_documents(docs, **options)
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
