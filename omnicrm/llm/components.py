"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.storage import durable


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the given links connect: every node
    of a component with the component's smallest node."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            break
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (columns ``a``, ``b``) with the smallest node
    it can reach: columns ``node``, ``component``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Links turn
    into stars around each component's smallest node in a logarithmic number of
    rounds.  Neighbours are only ever reduced to a minimum, so a node with very
    many links needs no more memory than another.  Without links the result is
    empty.
    """
    stars = durable(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = stars.union(stars.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(nearest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = durable(narrow.union(nearest).distinct())
