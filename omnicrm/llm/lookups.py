"""Joining a corpus with a table that is usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.storage import durable

#: A table of at most so many numbers is sent to every executor.
BROADCAST_VALUES = 1_000_000


def join_small(docs: DataFrame, table: DataFrame, key: str, of: str, how: str, *, values: str = "1") -> DataFrame:
    """Join where ``key`` of ``docs`` equals ``of`` of ``table``: without shuffling
    ``docs`` if ``table`` turns out small, else as Spark sees fit.

    ``values`` is an expression for how many numbers a row of ``table`` holds.
    """
    table = durable(table)
    size = table.agg(F.sum(F.expr(values))).first()[0] or 0
    on = docs[key] == table[of]
    return docs.join(F.broadcast(table) if size <= BROADCAST_VALUES else table, on, how)
