"""Removal of long byte strings that occur more than once in a corpus.

Sorting every suffix of a corpus is out of reach, and needless: a string can only
repeat where a part of it does.  Of the 128-byte strings in each window of the
minimum length, the one with the smallest hash is its anchor.  Equal windows have
equal anchors, so only windows whose anchor stands in more than one place are
looked at further.  Stretches of text around such anchors are gathered by anchor,
equal ones once, and each group of them is searched by its Burrows-Wheeler
transform: common prefixes of neighbouring suffixes are derived breadth first, by
increasing length, and the search stops at the minimum length.

A passage that much of the corpus holds, each time with other text around it, puts
more text around one anchor than a task can search.  The windows of such crowded
anchors are hashed and counted one by one instead, which spreads them evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.llm.arrow import blocks, texts
from omnicrm.storage import durable

#: A power of two; long enough that common lines and phrases don't make candidates.
ANCHOR_BYTES = 128
#: Text that is scanned at a time, and text in a group that is searched together.
BLOCK_BYTES, GROUP_BYTES = 2 << 20, 1 << 19
#: Neighbouring windows around a crowded anchor that are ruled out together if what they share is unique.
STEP = 16
#: A byte that no UTF-8 text holds.
END = b"\xff"


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` from each place on."""
    odd = np.uint64(0x9E3779B97F4A7C15)
    parts = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * odd
    width = 8
    while width < ANCHOR_BYTES:
        parts = (parts[:-width] ^ (parts[:-width] >> np.uint64(29))) * odd + parts[width:]
        width *= 2
    parts = (parts ^ (parts >> np.uint64(32))) * odd
    return parts ^ (parts >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    whole = np.append(values, np.full(-len(values) % width, values[-1]))
    rows = whole.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    since = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[:n], upto[width - 1 : width - 1 + n])


def anchored_stretches(docs: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Split the windows of each document into runs with the same anchor.  ``length`` exceeds ``ANCHOR_BYTES``.

    Returns for each run its document, first window, number of windows, anchor
    hash, and a digest of the text that its windows cover.
    """
    sizes = np.array([len(d) for d in docs], np.int64)
    joined = b"".join(docs)
    n = len(joined) - length + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = anchor_hashes(np.frombuffer(joined, np.uint8))
    # The place breaks ties, so that equal windows choose alike: the leftmost.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (sliding_minimum(ranked, length - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(sizes)
    cuts = np.concatenate([np.flatnonzero(np.diff(anchor)) + 1, (ends - sizes), np.maximum(ends - length + 1, ends - sizes)])
    first = np.unique(cuts[cuts < n])
    count = np.diff(first, append=n)
    doc = np.searchsorted(ends, first, side="right")
    inside = first + length <= ends[doc]
    first, count, doc = first[inside], count[inside], doc[inside]
    digest = np.fromiter(
        (xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(first.tolist(), (first + count + length - 1).tolist())), np.uint64, len(first)
    )
    return doc, first - (ends - sizes)[doc], count, hashes[anchor[first]].view(np.int64), digest.view(np.int64)


def sorted_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Where the rotations of a text start, in the order of their first ``depth`` bytes."""
    n = len(data)
    around = np.concatenate([data, np.resize(data, 8)])
    key = np.ndarray(n, ">u8", around, strides=(1,)).astype(np.uint64)
    order = np.argsort(key)
    rank = np.empty(n, np.int64)  # the place in the order where rotations that are equal so far begin
    places, sorted_key, rotation, width = np.arange(n), key[order], order, 8
    while True:
        starts = np.flatnonzero(np.append(True, sorted_key[1:] != sorted_key[:-1]))
        sizes = np.diff(starts, append=len(places))
        rank[rotation] = np.repeat(places[starts], sizes)
        if width >= depth or len(starts) == len(places):
            return order
        # Double the length by which rotations are sorted, where some are still equal.
        equal = np.repeat(sizes > 1, sizes)
        places, rotation = places[equal], rotation[equal]
        key = rank[rotation] * n + rank[(rotation + width) % n]
        again = np.argsort(key)
        rotation, sorted_key = rotation[again], key[again]
        order[places] = rotation
        width *= 2


def repeated_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place on also start elsewhere in a (circular) text.

    Works on the Burrows-Wheeler transform.  A boundary of depth d parts
    neighbours in the sorted order that have just d bytes in common.  Put the same
    byte before both sides of it, and the boundary between the two longer strings
    has depth d + 1, unless a shallower one has set it before.
    """
    order = sorted_rotations(data, length)
    before = data[order - 1]  # the transform
    extended = np.argsort(before, kind="stable")  # rotation k is a byte followed by rotation extended[k]
    head = before[extended]
    deep = np.append(False, head[1:] == head[:-1])  # boundaries not reached yet
    reached = np.flatnonzero(~deep)
    onto = np.empty(len(data), np.int64)
    onto[extended] = np.arange(len(data))
    # Where both sides of a boundary follow the same byte it extends to just one other.
    low = np.append(-1, extended[:-1])
    single = deep & (extended == low + 1)
    waiting = np.flatnonzero(deep & ~single)
    for _ in range(length - 1):
        if not len(reached):
            break
        straight = onto[reached]
        straight = straight[single[straight] & deep[straight]]
        between = np.searchsorted(reached, low[waiting], side="right") < np.searchsorted(reached, extended[waiting], side="right")
        reached = np.sort(np.concatenate([straight, waiting[between]]))
        waiting = waiting[~between]
        deep[reached] = False
    repeated = np.empty(len(data), bool)
    repeated[order] = deep | np.append(deep[1:], False)
    return repeated


def runs_of(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def anchor_places(cuts: list[bytes], anchors: np.ndarray) -> np.ndarray:
    """Where in each stretch its anchor starts: the first string with that hash."""
    sizes = np.array([len(cut) for cut in cuts], np.int64)
    starts = np.cumsum(sizes) - sizes
    hashes = anchor_hashes(np.frombuffer(b"".join(cuts), np.uint8)).view(np.int64)
    found = np.flatnonzero(hashes == np.repeat(anchors, sizes)[: len(hashes)])
    return found[np.searchsorted(found, starts)] - starts


def crowded_windows(cuts: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``digest`` and ``spans`` of repeated windows, without gathering the stretches of an anchor.

    Equal windows have their anchor at the same place.  So windows are first taken
    in runs of ``STEP`` such places: if no other stretch has the text that a run's
    windows share, none of them is repeated.  The others are compared whole.
    """

    def strings(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else ((), (), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "digest", "place", "key"])

    def signed(text: bytes, seed: int = 0) -> int:
        return (xxhash.xxh3_64_intdigest(text, seed) ^ 1 << 63) - (1 << 63)

    def shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "bytes", BLOCK_BYTES):
            data, anchors = texts(batch, "bytes"), batch.column("anchor").to_numpy()
            found = []
            for cut, anchor, digest, at in zip(data, anchors.tolist(), batch.column("digest").to_pylist(), anchor_places(data, anchors).tolist()):
                for run in range((at - len(cut) + length) // STEP, at // STEP + 1):
                    place = at - run * STEP
                    found.append((anchor, digest, place, signed(cut[place : place + length - STEP + 1], run)))
            yield strings(found)

    def whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "bytes", BLOCK_BYTES):
            found = []
            for cut, anchor, digest, places in zip(texts(batch, "bytes"), *(batch.column(c).to_pylist() for c in ("anchor", "digest", "places"))):
                for place in places:
                    for start in range(max(0, place - STEP + 1), min(place, len(cut) - length) + 1):
                        found.append((anchor, digest, start, signed(cut[start : start + length])))
            yield strings(found)

    def repeated(strings: DataFrame) -> DataFrame:
        common = durable(strings.groupBy("anchor", "key").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "key"))
        return strings.join(common, ["anchor", "key"], "left_semi").groupBy("anchor", "digest").agg(F.array_sort(F.collect_list("place")).alias("places"))

    kind = "anchor long, digest long, place long, key long"
    likely = repeated(cuts.select("anchor", "digest", "bytes").mapInArrow(shared_parts, kind))
    left = durable(cuts.select("anchor", "digest", "bytes").join(likely, ["anchor", "digest"]))
    places = durable(repeated(left.mapInArrow(whole_windows, kind)))
    edge = lambda step: F.filter("places", lambda place, at: F.coalesce(F.get("places", at + step) != place + step, F.lit(True)))
    span = lambda first, last: F.struct(first.alias("start"), (last + length).alias("end"))
    return places.select("anchor", "digest", F.zip_with(edge(-1), edge(1), span).alias("spans"))


def repeated_spans(docs: DataFrame, *, length: int = 400, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``spans``: where a document's bytes lie in a string of ``length`` that starts more than once.

    A span has ``start`` and ``end``, in bytes; spans may overlap.  Documents
    without any are left out.  ``id`` has to tell documents apart.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            doc, *columns = anchored_stretches(texts(batch, "text"), length)
            ids = batch.column("id").take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "first", "count", "anchor", "digest"])

    stretches = durable(rows.mapInArrow(scan, f"id {kind}, first long, count long, anchor long, digest long"))
    kinds = stretches.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("id", "first", "count")).alias("place"))
    text_size = F.sum(F.col("place.count") + length - 1)
    shared = kinds.groupBy("anchor").agg(F.sum("copies").alias("n"), (text_size > GROUP_BYTES).alias("crowded")).where("n > 1").drop("n")
    wanted = (
        kinds.join(shared, "anchor")
        .groupBy(F.col("place.id").alias("of"))
        .agg(F.collect_list(F.struct("place.first", "place.count", "anchor", "digest", "copies", "crowded")).alias("places"))
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            places = batch.column("places")
            doc = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
            first, count, anchor, digest, copies, crowded = places.flatten().flatten()
            data = texts(batch, "text")
            cut = [data[d][a : a + n + length - 1] for d, a, n in zip(doc.tolist(), first.to_pylist(), count.to_pylist())]
            yield pa.RecordBatch.from_arrays([anchor, digest, copies, crowded, pa.array(cut, pa.binary())], ["anchor", "digest", "copies", "crowded", "bytes"])

    with_places = rows.join(wanted, F.col("id") == F.col("of")).select("text", "places")
    cuts = durable(with_places.mapInArrow(cut_out, "anchor long, digest long, copies long, crowded boolean, bytes binary"))
    sizes = {r.crowded: r.size for r in cuts.groupBy("crowded").agg(F.sum(F.length("bytes")).alias("size")).collect()}
    groups = 1 + sizes.get(False, 0) // GROUP_BYTES

    def search(group: pa.Table) -> pa.Table:
        found = group["bytes"].to_pylist()
        marked = repeated_windows(np.frombuffer(END.join([*found, b""]), np.uint8), length)
        sizes = np.array([len(cut) + 1 for cut in found])
        spans = []
        for end, size, copies in zip(np.cumsum(sizes).tolist(), sizes.tolist(), group["copies"].to_pylist()):
            # A stretch that stands here for several equal ones is repeated as a whole.
            starts, ends = runs_of(marked[end - size : end - length] | (copies > 1))
            spans.append([{"start": a, "end": b + length - 1} for a, b in zip(starts.tolist(), ends.tolist())])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"anchor": group["anchor"], "digest": group["digest"], "spans": pa.array(spans, kind)})

    found = (
        cuts.where("not crowded")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)))
        .applyInArrow(search, "anchor long, digest long, spans array<struct<start: long, end: long>>")
        .where("size(spans) > 0")
    )
    if True in sizes:
        crowded = cuts.where("crowded")
        whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.length("bytes").cast("long").alias("end")))
        found = found.union(crowded.where("copies > 1").select("anchor", "digest", whole)).union(crowded_windows(crowded, length))
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("first")).alias("start"), (s["end"] + F.col("first")).alias("end")))
    return stretches.join(found, ["anchor", "digest"]).groupBy(F.col("id").alias(id)).agg(F.flatten(F.collect_list(moved)).alias("spans"))


def remove_spans(docs: DataFrame, spans: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes of each text outside its spans.

    Overlapping and touching spans count as one.  A null text counts as empty.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            out = []
            for data, spans in zip(texts(batch, "text"), batch.column("spans").to_pylist()):
                removed, kept, at, n_spans = 0, [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > at or not n_spans:
                        kept.append(data[at:start])
                        n_spans += 1
                    removed += max(0, end - max(start, at))
                    at = max(at, end)
                out.append((len(data), removed, n_spans, b"".join([*kept, data[at:]])))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans.select(F.col(id).alias("of"), "spans"), F.col("id") == F.col("of"), "left")
    out = joined.select("id", "text", "spans").mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id)
