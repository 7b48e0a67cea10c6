"""Table-agnostic merge primitives: one row per key, absent rows, surrogate keys.

They are written so that a hot key (one channel may own a large share of all rows) never lands
whole in one task: picking a row per key is an aggregate with a partial, map-side step
(``max_by``/``min_by`` over a struct), not a window that sorts each key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipmart.session import ensure_checkpoint_dir


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def pick_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str | Column],
    latest: bool = True,
) -> DataFrame:
    """One row per key: the row with the largest (``latest``) or smallest ``order`` tuple.

    Ties of the whole tuple pick an arbitrary one of the tied rows, so callers put a unique column
    last in ``order``. The result keeps ``df``'s columns and order.
    """
    keys = _cols(keys)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    value = F.struct(*[F.col(c) for c in payload])
    rank = F.struct(*order_cols)
    agg = F.max_by(value, rank) if latest else F.min_by(value, rank)
    picked = df.groupBy(*keys).agg(agg.alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*df.columns)


def absent_rows(df: DataFrame, target: DataFrame, on: str | Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key is not in ``target`` (NOT EXISTS), as a left anti join.

    With ``null_safe`` a NULL key matches a NULL key (IS NOT DISTINCT FROM), which Spark still
    plans as a hash join.
    """
    on = _cols(on)
    if not null_safe:
        return df.join(target.select(*on), on=on, how="left_anti")
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in on])
    cond = None
    for c in on:
        e = F.col(c).eqNullSafe(F.col(f"_t_{c}"))
        cond = e if cond is None else cond & e
    return df.join(t, on=cond, how="left_anti")


def assign_keys(
    new_members: DataFrame,
    key: str,
    batch_col: str,
    order: Sequence[str | Column],
    current_max: DataFrame | None = None,
) -> DataFrame:
    """Give new members consecutive integer keys: by run, then by ``order`` within the run.

    Each run's new members get ``max+1, max+2, ...`` where ``max`` is the largest key given so far,
    which is what loading the runs one at a time into the dimension does. ``current_max`` is a
    one-row frame with column ``max_key`` (the existing dimension's largest key, NULL when empty).

    Members are dealt over tasks by ranges of run and order, so that a first run of any size is numbered by many tasks.
    Each task numbers its own range, and the ranges' sizes, one small row each, give every range its offset. The dealt
    members are written to the checkpoint folder first, since ranges that were drawn anew could differ.
    """
    ensure_checkpoint_dir(new_members.sparkSession)
    by = [F.col(batch_col), *[F.col(o) if isinstance(o, str) else o for o in order]]
    dealt = new_members.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id())
    # monotonically_increasing_id() holds the partition in its upper bits and the row's place in the lower 33
    dealt = dealt.checkpoint().select("*", F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_pos"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    if current_max is None:
        start = F.lit(0)
    else:
        start = F.lit(int(current_max.first()["max_key"] or 0))
    keyed = dealt.join(F.broadcast(offsets), "_part").withColumn(key, (start + F.col("_off") + F.col("_pos") + 1).cast("int"))
    return keyed.drop("_part", "_pos", "_id", "_off")


def first_batch(df: DataFrame, keys: str | Sequence[str], batch_col: str = "batch_id", name: str = "first_batch") -> DataFrame:
    """Smallest run per key (a partial aggregate)."""
    keys = _cols(keys)
    return df.groupBy(*keys).agg(F.min(batch_col).alias(name))
