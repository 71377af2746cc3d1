"""Conversations from messages that quote each other.

Mail and forum archives rarely say which message answers which, but replies quote
what they answer.  Quoted passages are hashed and joined to the messages that
wrote them, which gives every reply its original and so the conversations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnicrm.llm.arrow import blocks
from omnicrm.operators.quantiles import global_rank
from omnicrm.storage import durable

MARKS = re.compile(r"(?:[ \t]*>)+")
#: A line that only introduces a quotation.
INTRODUCTION = re.compile(r"(?:On|Am|Le|El) .* (?:wrote|schrieb.*|a écrit|escribió) ?:\s*")
BLANK_LINES = re.compile(r"\n\s*\n")
#: Bytes of text parsed before they are handed on.
BLOCK_BYTES = 4 << 20


def quoted_lines(text: str) -> list[tuple[int, str]]:
    """The lines of a message, each with how deep it is quoted, but for those that introduce a deeper quotation."""
    lines = []
    for line in text.replace("\r", "").split("\n"):
        marks = MARKS.match(line)
        level = marks.group().count(">") if marks else 0
        if lines and level > lines[-1][0] and INTRODUCTION.fullmatch(lines[-1][1]):
            lines.pop()
        lines.append((level, line[marks.end() if marks else 0 :].removeprefix(" ")))
    return lines


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def passage_keys(lines: list[tuple[int, str]], level: int) -> list[int]:
    """Hashes of what is said at a level and below: first all of it with its inner
    quotations, then with only the next level of them and without any, as many
    quotations are shortened, then each paragraph of that level alone.  Blank ones have none."""
    said = [(depth - level, normal(line)) for depth, line in lines if depth >= level]
    said = [(depth, line) for depth, line in said if line]
    deepest = max((depth for depth, _ in said), default=0)
    passages = ["\n".join([f"{depth}>{line}" for depth, line in said if depth <= most]) for most in (deepest, 1, 0)]
    same = "\n".join([line for depth, line in lines if depth == level])
    passages += map(normal, BLANK_LINES.split(same))
    # The kind of a passage is its hash's seed: all, next level, own level, paragraph.
    return [xxhash.xxh3_64_intdigest(passage.encode(), min(kind, 3)) - (1 << 63) for kind, passage in enumerate(passages) if passage]


def parsed_messages(messages: DataFrame) -> DataFrame:
    """``id``, ``sent``, the message's own ``text`` without quoted lines, and the keys
    of the passages that it ``wrote`` and that it ``quoted``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            own, wrote, quoted = [], [], []
            for text in batch.column("text").to_pylist():
                lines = quoted_lines(text or "")
                own.append("\n".join([line for level, line in lines if level == 0]).strip(" \n"))
                wrote.append(passage_keys(lines, 0))
                quoted.append(passage_keys(lines, 1))
            keys = [pa.array(k, pa.list_(pa.int64())) for k in (wrote, quoted)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("sent"), pa.array(own, pa.string()), *keys], ["id", "sent", "text", "wrote", "quoted"])

    kind = {c: messages.schema[c].dataType.simpleString() for c in ("id", "sent")}
    return messages.mapInArrow(scan, f"id {kind['id']}, sent {kind['sent']}, text string, wrote array<long>, quoted array<long>")


def reply_links(messages: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of each message that quotes an earlier one.

    Takes the rows of :func:`parsed_messages`.  A quotation belongs to the last message
    before it that wrote the passage, as others may have written the same long
    ago.  A quotation of a whole message counts before one of a paragraph, and an
    earlier one before a later one.

    Writers and quotations are sorted together by passage and time, in ranges that
    also part a phrase that all use; each range starts with the last writer before it.
    """
    passages = lambda keys: messages.select("sent", "id", F.posexplode(keys).alias("place", "key"), F.lit(keys == "wrote").alias("writes"))
    order = ["key", "sent", "id", "writes"]  # a message doesn't quote itself
    ranged = passages("wrote").union(passages("quoted")).repartitionByRange(*order)
    ranged = durable(ranged.withColumn("part", F.spark_partition_id()))
    writer = F.max(F.when(F.col("writes"), F.struct("key", "sent", "id")))
    parts = ranged.groupBy("part").agg(writer.alias("writer"))
    before = parts.select("part", F.max("writer").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    so_far = writer.over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = ranged.withColumn("writer", so_far).where("not writes").join(before, "part").withColumn("writer", F.coalesce("writer", "before"))
    return last.where("writer.key = key").groupBy("id").agg(F.min_by("writer.id", "place").alias("parent"))


def follow_to_roots(parents: DataFrame) -> DataFrame:
    """``id``, ``root`` and ``depth`` from ``id`` and ``parent`` (null for a root).

    Every round doubles the number of steps taken, so long threads take few
    rounds, and only messages that have not reached their root take part in the next.
    """
    steps = durable(parents.select("id", F.coalesce("parent", "id").alias("root"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth")))
    arrived, under_way = steps.where("depth = 0"), steps.where("depth > 0")
    while under_way.limit(1).count():
        there = lambda table, at_root: table.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.lit(at_root).alias("arrived"))
        ahead = there(arrived, True).union(there(under_way, False))
        further = durable(under_way.join(ahead, "root").select("id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "arrived"))
        arrived = arrived.union(further.where("arrived").drop("arrived"))
        under_way = further.where("not arrived").drop("arrived")
    return arrived


def conversations(messages: DataFrame, *, id: str = "id", sent: str = "sent", text: str = "text") -> DataFrame:
    """Put messages into conversations in reply order, without their quotations.

    ``sent`` orders messages; equal ones are ordered by ``id``.  Returns a row per
    message: ``conversation`` (the id of its first message), ``position`` (from
    0, a reply after what it answers), ``id``, ``parent`` (null if it quotes
    nothing known), ``depth`` and ``text``.  Rows with an id that came before, or
    without one, are left out; a null text counts as empty.
    """
    rows = messages.select(F.col(id).alias("id"), F.col(sent).alias("sent"), F.col(text).alias("text")).where("id is not null")
    # Quotations go before anything is shuffled, as they are most of an archive's text.
    first = parsed_messages(rows).groupBy("id").agg(F.min(F.struct("sent", "text", "wrote", "quoted")).alias("m"))
    parsed = durable(first.select("id", "m.*"))
    parents = durable(parsed.select("id").join(reply_links(parsed), "id", "left"))
    placed = parsed.select("id", "sent", "text").join(follow_to_roots(parents).join(parents, "id"), "id")
    ranked = durable(global_rank(placed, [F.col("root"), F.col("sent"), F.col("id")], out="rank"))
    starts = ranked.groupBy("root").agg(F.min("rank").alias("start"))
    return ranked.join(starts, "root").select(
        F.col("root").alias("conversation"), (F.col("rank") - F.col("start")).alias("position"), F.col("id").alias(id), "parent", "depth", "text"
    )
