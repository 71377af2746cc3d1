"""Exact k best inner products by reading sorted lists without random access.

Every block of vectors has one sorted list per dimension.  The lists are read
step by step from the end that suits the sign of the query's component.  What
has been read bounds every vector's score from below and above; once no vector
outside a small set can reach the k-th best lower bound, reading stops and the
scores of that set are resolved.

Each vector is sent to one block, whose lists are sorted once.  Only queries
travel to every block, and they pass through it a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block: at least so many if the cluster would have more blocks than cores, and at most.
LEAST_VECTORS, MOST_VECTORS = 4_096, 32_768
#: Scores bounded at once.
PAIRS = 4_000_000


def whole_numbers(vector: str | Column, scale: int = 256) -> Column:
    """The vector with each component x as floor(scale * x); null if the vector
    or a component is null, NaN or infinite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


@dataclass
class SortedLists:
    """A block's vectors of one length (``rows``) with their ``ids``, and each dimension's values in order."""

    rows: np.ndarray
    ids: np.ndarray

    def __post_init__(self) -> None:
        self.values = self.rows.astype(float)
        self.lists = np.sort(self.values, axis=0)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: SortedLists, k: int) -> list[tuple]:
    """For each query its number, and the numbers and scores of the ``k`` rows
    with the highest inner products, itself excepted; ties go to the smaller id."""
    rows, ids, values, lists = block.rows, block.ids, block.values, block.lists
    n = len(rows)
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    own = query_ids[:, None] == ids
    wanted = min(k + 1, n)
    waiting, found, depth = np.arange(len(queries)), [], n // 8
    while len(waiting):
        depth = min(max(depth, 1), n)
        high, low = lists[n - depth], lists[depth - 1]  # the last values read from each end
        upper = up[waiting] @ np.maximum(high, np.minimum(values, lists[-1])).T + down[waiting] @ np.minimum(low, values).T
        lower = (
            up[waiting] @ np.where(values >= high, values, lists[0]).T + down[waiting] @ np.where(values <= low, values, lists[-1]).T
        )
        lower[own[waiting]] = -np.inf
        # One more than k, as the query's own row may be among them.
        bound = -np.partition(-lower, min(k, n) - 1, axis=1)[:, min(k, n) - 1]
        possible = (upper >= bound[:, None]) & ~own[waiting]
        done = (possible.sum(axis=1) <= max(8 * wanted, n // 16)) | (depth == n)
        for row, query in zip(np.flatnonzero(done), waiting[done]):
            kept = np.flatnonzero(possible[row])
            scores = rows[kept] @ queries[query]
            order = np.lexsort((ids[kept], -scores))[:k]
            found.append((query, kept[order], scores[order]))
        waiting, depth = waiting[~done], depth * 2
    return found


def top_inner_products(queries: DataFrame, vectors: DataFrame, *, k: int = 5, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each query's ``k`` highest inner products among all ``vectors``.

    Both tables hold ``id`` and ``vector`` (whole numbers).  Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``.  Ties go to the
    smaller id; a query is never compared with the row of its own id, and only
    with vectors of its own length.  Rows without a vector take no part; a query
    with fewer than ``k`` partners returns them all, one without any none.
    What repeated ids among the queries find is ranked together.
    """
    queries, vectors = (t.select(F.col(id).alias("id"), F.col(vector).alias("vector")).where("vector is not null") for t in (queries, vectors))
    n = vectors.count()
    blocks = 1 + max(n // MOST_VECTORS, min(n // LEAST_VECTORS, vectors.sparkSession.sparkContext.defaultParallelism))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sent = vectors.select("id", "vector", own.alias("block"), F.lit(False).alias("asks")).union(queries.select("id", "vector", every, F.lit(True)))

    def by_length(batches: list[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The vectors of each length, and their ids."""
        table = pa.Table.from_batches(batches)
        vectors, ids = table["vector"].combine_chunks(), table["id"].to_numpy()
        sizes, flat = pc.list_value_length(vectors).to_numpy(zero_copy_only=False), vectors.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            chosen = np.flatnonzero(sizes == size)
            yield int(size), flat[starts[chosen][:, None] + np.arange(size)], ids[chosen]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, lists = [], None
        for batch in batches:
            n_vectors = len(batch) - (pc.sum(batch.column("asks")).as_py() or 0)
            if n_vectors:  # they come before all queries
                pieces.append(batch.slice(0, n_vectors))
            asking = batch.slice(n_vectors)
            if not pieces or not len(asking):
                continue
            if lists is None:
                lists = {size: SortedLists(rows, ids) for size, rows, ids in by_length(pieces)}
            for size, asked, asked_ids in by_length([asking]):
                if size not in lists:
                    continue
                step = max(1, PAIRS // len(lists[size].rows))
                for start in range(0, len(asked), step):
                    query, found, scores = zip(*best_in_block(asked[start : start + step], asked_ids[start : start + step], lists[size], k))
                    ids = np.repeat(asked_ids[start + np.array(query)], [len(rows) for rows in found])
                    yield pa.RecordBatch.from_pydict({"query_id": ids, "id": lists[size].ids[np.concatenate(found)], "score": np.concatenate(scores)})

    best = sent.repartitionById(blocks, F.col("block")).sortWithinPartitions("asks").mapInArrow(search, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = best.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")
