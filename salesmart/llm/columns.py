"""Keep the columns that documents bring along apart from those that operators add."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame


def passing_others(docs: DataFrame, used: Collection[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, which sees columns outside ``used`` under neutral names.

    Afterwards they have their own names again, so whatever ``work`` adds and
    drops on the way cannot clash with them.
    """
    neutral = {c: f"passed_{i}" for i, c in enumerate(docs.columns) if c not in used}
    done = work(docs.toDF(*(neutral.get(c, c) for c in docs.columns)))
    own = {new: old for old, new in neutral.items()}
    return done.toDF(*(own.get(c, c) for c in done.columns))
