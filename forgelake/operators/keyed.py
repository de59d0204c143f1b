"""Keyed-table operators: pick one row per key, and find keys not stored yet.

``pick_first`` keeps, per key, the row that sorts first by an ordering.  It is a
``min`` over a struct whose leading fields are the ordering, so Spark runs it as
an aggregate with a map-side partial step: repeated copies of one hot key are
collapsed inside each input partition before the shuffle, and no single task
has to hold every copy of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER = "__order"
_ROW = "__row"


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    ``order`` columns compare left to right (nulls first).  ``payload`` names the
    columns to keep besides the keys (default: all other columns).
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordered = F.struct(
        F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)]).alias(_ORDER),
        F.struct(*[F.col(c) for c in payload]).alias(_ROW),
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(ordered).alias("__best"))
        .select(*keys, *[F.col(f"__best.{_ROW}.{c}").alias(c) for c in payload])
    )


def pick_first_or_tied(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """As ``pick_first``, with ``tied``: whether rows with other payloads are equally first.

    Two minima tell: by order and payload hash, and by order and the hash's complement.  They
    end at the same hash exactly when all first rows carry the same payload.
    """
    values = [F.col(c) for c in payload]
    same = F.xxhash64(*values, *[v.isNull() for v in values])
    by = F.struct(*order)
    best = F.min(F.struct(by.alias(_ORDER), same.alias("same"), F.struct(*payload).alias(_ROW))).alias("__best")
    other = F.min(F.struct(by.alias(_ORDER), F.bitwise_not(same).alias("other"))).alias("__other")
    return df.groupBy(*keys).agg(best, other).select(
        *keys, *[F.col(f"__best.{_ROW}.{c}").alias(c) for c in payload],
        (F.col("__best.same") != F.bitwise_not(F.col("__other.other"))).alias("tied"))


def require_keys(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise when any key column is null: a keyed table cannot store such a row."""
    cond = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else (cond | F.col(k).isNull())
    if not df.where(cond).isEmpty():
        raise ValueError(f"{table}: rows with a null key ({', '.join(keys)})")


def new_keys(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``stored`` (insert-if-absent).

    Written as two joins so the large side never has to be shuffled for a small
    batch: first the stored keys that the batch also has (a semi join whose build
    side is the batch's keys, which adaptive execution broadcasts when it
    measures them small), then the batch minus those hits (an anti join against
    a result no larger than the batch).  A plain ``batch LEFT ANTI stored``
    could only build on the stored side and would shuffle every stored key on
    every load.
    """
    keys = list(keys)
    hits = stored.select(*keys).join(batch.select(*keys).distinct(), on=keys, how="left_semi")
    return batch.join(hits, on=keys, how="left_anti")
