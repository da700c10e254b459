"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark `df` for a broadcast join only when it holds at most `max_rows` rows.

    The count runs once on the small side (a lexicon, a member list, a list of days); beyond the
    bound the frame is returned unmarked and Spark plans a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_keys_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` where null matches null (a null team is a group of its own).

    The result has one column per key, like a join on column names.
    """
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer"):
        key_cols = [F.col(f"_r_{k}").alias(k) for k in keys]
    elif how in ("full", "full_outer", "outer"):
        key_cols = [F.coalesce(left[k], F.col(f"_r_{k}")).alias(k) for k in keys]
    else:
        key_cols = [left[k] for k in keys]
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [F.col(c) for c in renamed.columns if not c.startswith("_r_")]
    return joined.select(*key_cols, *rest_left, *rest_right)
