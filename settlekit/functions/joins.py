"""Lookup joins against dimension tables of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped to every task instead of
# shuffling the fact side. Mapping and cost sheets stay far below it; a
# larger table falls back to a shuffled join, where adaptive execution
# splits skewed keys.
MAX_BROADCAST_ROWS = 1_000_000

# A key with at least this share of the rows is joined on its own. There are
# at most 1 / HOT_SHARE such keys, which bounds what is broadcast for them.
HOT_SHARE = 0.001


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after proving it has at most
    ``max_rows`` rows. The check reads at most ``max_rows + 1`` rows."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def lookup(fact: DataFrame, dim: DataFrame, on: str | list[str],
           max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join ``fact`` to a dimension with a unique key; never changes
    the number of fact rows."""
    return fact.join(broadcast_if_small(dim, max_rows), on=on, how="left")


def join_counted(rows: DataFrame, facts: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Join each row to the one fact of its key, where the fact's ``count``
    says how many rows have the key and ``total`` how many rows there are.

    Rows of the few keys with a large share stay where they are and meet
    their facts by broadcast; the others go through a shuffled join, in which
    no key is large. ``key`` is never null and every key has a fact."""
    hot = F.col(count) >= max(2, total * HOT_SHARE)
    common = F.broadcast(facts.where(hot))
    rest = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(rest.join(facts.where(~hot).hint("merge"), key))
