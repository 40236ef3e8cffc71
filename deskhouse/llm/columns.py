"""Keeps the columns of an input apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def beside_others(docs: DataFrame, needed: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` applied to the ``needed`` columns; all others come back as they were, whatever their names.

    They travel in one struct. ``work`` must keep the columns that it gets and
    may drop, change or repeat rows.
    """
    used = [c for c in docs.columns if c in needed]
    others = [c for c in docs.columns if c not in needed]
    if not others:
        return work(docs).select(*used)
    quoted = lambda name: f"`{name.replace('`', '``')}`"
    packed = docs.select(*used, F.struct(*(F.col(quoted(c)) for c in others)).alias("_others"))
    return work(packed).select(*(F.col(c) if c in needed else F.col("_others").getField(c).alias(c)
                                 for c in docs.columns))
