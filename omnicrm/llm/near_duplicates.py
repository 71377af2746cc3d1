"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; documents whose fingerprints differ in few
bits are near duplicates.  To find all such pairs without comparing everything
with everything, fingerprints are split again and again by their Hamming
distance to a vantage point.  By the triangle inequality a pair within the
radius can only be parted by a split if both lie close to its boundary, so
besides its own shard a fingerprint visits just the shards whose boundary it is
near.  The same tree, grown deeper, prunes the search inside each shard.

Distances between unrelated fingerprints crowd around 32, so with the whole
radius nearly every one would be close to nearly every boundary.  The bits are
therefore dealt into parts with a tree each: two fingerprints at most ``radius``
bits apart differ in at most ``radius // parts`` bits of some part, and that
small radius keeps the overlap of shards small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.llm.arrow import blocks, texts
from omnicrm.llm.components import connected_components, spanning_links
from omnicrm.llm.lookups import join_small
from omnicrm.storage import durable

SEED = 42
#: Fingerprints in a shard, in a leaf of its tree, and in the sample that sets the thresholds.
SHARD_SIZE, LEAF_SIZE, SAMPLE_SIZE = 16_384, 256, 20_000
MIN_SHARDS = 32
BLOCK_BYTES = 4 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of the text's word shingles; 0 if it has no words."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    if not width:
        return 0
    shingles = zip(*(words[k:] for k in range(width)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), ">u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def simhash_fingerprints(docs: DataFrame, *, shingle_words: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a long) of every document.

    ASCII letters are lower-cased and words end at ASCII white space.  A text of
    fewer words than a shingle is one shingle; a null or wordless text has
    fingerprint 0.  Other columns of ``docs`` are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            prints = np.fromiter((fingerprint(t, shingle_words) for t in texts(batch, "text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, fingerprint long").withColumnRenamed("id", id)


@dataclass
class VantageTree:
    """A complete tree over one part of the fingerprints' bits.

    Node ``n`` has children ``2n + 1`` (within its threshold) and ``2n + 2``.
    ``radius`` is the distance on these bits up to which pairs are kept together.
    """

    bits: np.uint64
    radius: int
    nodes: list[tuple[np.uint64, int]]

    def distance(self, points: np.ndarray, to: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ to) & self.bits).astype(np.int16)

    def walk(self, points: np.ndarray, *, guests: bool = False) -> Iterator[tuple[int, np.ndarray, bool]]:
        """Where points go: (leaf, positions in ``points``, whether they visit).

        Each point lives in one leaf.  It visits every later leaf that may hold
        a point within the radius, so the points of such a pair meet.
        ``guests`` live elsewhere and only visit.
        """
        stack = [(0, np.arange(len(points)), guests)]
        while stack:
            node, rows, visit = stack.pop()
            if not len(rows):
                continue
            if node >= len(self.nodes):
                yield node - len(self.nodes), rows, visit
                continue
            vantage, threshold = self.nodes[node]
            apart = self.distance(points[rows], vantage)
            inner, near_outer = apart <= threshold, apart > threshold - self.radius
            if visit:
                stack += [(2 * node + 1, rows[apart <= threshold + self.radius], True), (2 * node + 2, rows[near_outer], True)]
            else:
                stack += [(2 * node + 1, rows[inner], False), (2 * node + 2, rows[~inner], False)]
                stack.append((2 * node + 2, rows[inner & near_outer], True))


def grow_tree(points: np.ndarray, depth: int, bits: np.uint64, radius: int, seed: int = SEED) -> VantageTree:
    """A tree of the given depth with random vantage points and median distances as thresholds."""
    tree = VantageTree(bits, radius, [])
    parts = [points]
    for node, vantage in enumerate(np.random.default_rng(seed).integers(0, 2**64, 2**depth - 1, np.uint64)):
        apart = tree.distance(parts[node], vantage)
        threshold = int(np.median(apart)) if len(apart) else int(np.bitwise_count(bits)) // 2
        tree.nodes.append((vantage, threshold))
        parts += [parts[node][apart <= threshold], parts[node][apart > threshold]]
    return tree


def parts_of_bits(radius: int) -> list[np.uint64]:
    """Masks that deal the 64 bits into enough parts for a radius of one bit, or none, in some part."""
    parts = radius // 2 + 1
    return [np.uint64(sum(1 << bit for bit in range(first, 64, parts))) for first in range(parts)]


def close_links(home: np.ndarray, guests: np.ndarray, names: np.ndarray, radius: int, bits: np.uint64, part_radius: int) -> tuple:
    """Link all points within the radius of each other, as a spanning forest.

    ``home`` points are compared with each other and with the ``guests``;
    ``names`` labels home points, then guests.  The seed of the tree differs
    from that of the tree that dealt the points into shards.
    """
    depth = max(0, int(np.ceil(np.log2(max(len(home), 1) / LEAF_SIZE))))
    tree = grow_tree(home, depth, bits, part_radius, seed=SEED + 1)
    points = np.concatenate([home, guests])
    leaves: dict[int, tuple[list, list]] = {}
    for leaf, rows, visit in tree.walk(home):
        leaves.setdefault(leaf, ([], []))[visit].append(rows)
    for leaf, rows, _ in tree.walk(guests, guests=True):
        leaves.setdefault(leaf, ([], []))[1].append(rows + len(home))
    left, right, waiting = [], [], 0
    for own, visiting in leaves.values():
        if not own:
            continue
        own = np.concatenate(own)
        others = np.concatenate([own, *visiting])
        step = max(1, 4_000_000 // len(own))
        for start in range(0, len(others), step):
            rows = others[start : start + step]
            a, b = np.nonzero(np.bitwise_count(points[rows][:, None] ^ points[own]) <= radius)
            linked = rows[a] != own[b]
            left.append(rows[a[linked]])
            right.append(own[b[linked]])
            waiting += len(left[-1])
            if waiting > 1_000_000:
                left, right = ([x] for x in spanning_links(np.concatenate(left), np.concatenate(right)))
                waiting = len(left[0])
    if not left:
        return names[:0], names[:0]
    a, b = spanning_links(np.concatenate(left), np.concatenate(right))
    return names[a], names[b]


def fingerprint_components(prints: DataFrame, *, radius: int = 4, id: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Takes ``id`` and ``fingerprint``; adds ``component``, the smallest id
    reachable, the document's own included.  Equal fingerprints are searched
    once, so large groups of copies cost one row.  Rows repeated in the input
    stay repeated; an empty table gives an empty table.
    """
    prints = durable(prints.select(F.col(id).alias("id"), "fingerprint"))
    points = durable(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    depth = max(0, math.ceil(math.log2(max(MIN_SHARDS, points.count() / SHARD_SIZE))))
    sample = points.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_SIZE).toPandas()
    sampled = sample["fingerprint"].to_numpy(np.int64).view(np.uint64)
    masks = parts_of_bits(radius)
    part_radius = radius // len(masks)
    trees = [grow_tree(sampled, depth, bits, part_radius) for bits in masks]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for part, tree in enumerate(trees):
                for leaf, rows, visit in tree.walk(found):
                    shard = pa.array(np.full(len(rows), part << depth | leaf, np.int32))
                    columns = [shard, pa.array(np.full(len(rows), visit)), *batch.take(pa.array(rows)).columns]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "visit", "fingerprint", "id"])

    def search(shard: pa.Table) -> pa.Table:
        visit = shard["visit"].to_numpy()
        order = np.argsort(visit, kind="stable")
        found = shard["fingerprint"].to_numpy().view(np.uint64)[order]
        n_home = len(found) - int(np.count_nonzero(visit))
        bits = masks[shard["shard"][0].as_py() >> depth]
        a, b = close_links(found[:n_home], found[n_home:], order, radius, bits, part_radius)
        return pa.table({"a": shard["id"].take(pa.array(a)), "b": shard["id"].take(pa.array(b))})

    kind = prints.schema["id"].dataType.simpleString()
    links = (
        points.select("fingerprint", "id")
        .mapInArrow(route, f"shard int, visit boolean, fingerprint long, id {kind}")
        .groupBy("shard")
        .applyInArrow(search, f"a {kind}, b {kind}")
    )
    groups = connected_components(links)
    labels = points.join(groups, points["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component")
    )
    return prints.join(labels, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component")


def without_near_duplicates(docs: DataFrame, *, shingle_words: int = 4, radius: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest ``id``.

    All columns of ``docs`` stay as they are; a null ``id`` counts as a
    document of its own and is kept.
    """
    groups = fingerprint_components(simhash_fingerprints(docs.where(F.col(id).isNotNull()), shingle_words=shingle_words, id=id, text=text), radius=radius, id=id)
    dropped = groups.where(F.col(id) != F.col("component")).select(F.col(id).alias("dropped")).distinct()
    return join_small(docs, dropped, id, "dropped", "left_anti")
