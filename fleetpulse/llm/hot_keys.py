"""Joins with one row per key that stay even when a few keys hold much of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.frames import join_keys


def join_totals(rows: DataFrame, totals: DataFrame, keys: Sequence[str], count: str, share: float = 1 / 20_000) -> DataFrame:
    """Inner join of ``rows`` with ``totals``, which has one row per key; NULL matches NULL.

    ``totals[count]`` is the number of ``rows`` that bear the key.  Keys with
    more than ``share`` of all rows are fewer than ``1 / share``, so they are
    broadcast; the others are joined by a shuffle, in which none fills a task.
    ``rows`` is read twice and should be a written table.
    """
    many = int((totals.agg(F.sum(count)).first()[0] or 0) * share)
    hot = F.broadcast(totals.where(F.col(count) > many))
    rest = join_keys(rows, hot, keys, "left_anti")
    return join_keys(rows, hot, keys).unionByName(join_keys(rest, totals.where(F.col(count) <= many), keys))
