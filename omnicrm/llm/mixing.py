"""Mix the sources of a corpus to target weights, in blocks of equal length.

The words of each source are packed into blocks of a fixed length.  Every output
shard draws how many blocks it takes from each source (a multinomial draw), and
the draws of a source are numbered through.  A pseudorandom permutation of the
source's blocks turns a number into a block, so that no block comes a second
time before all have come once, and the blocks are joined in by that index.

Everything is a DataFrame operation.  Sizes and places decide the mix; texts are
only moved if they are asked for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnicrm.llm.lookups import join_small
from omnicrm.operators.quantiles import global_rank
from omnicrm.storage import durable

WORD = r"[^ \t-\r]+"
#: Rows summed in one task, blocks in an output shard, and parts into which the line of all draws is cut.
CHUNK_ROWS, SHARD_BLOCKS, LINE_PARTS = 10_000, 4096, 4096
#: Rounds of the permutation.
ROUNDS = 16


def word_count(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sum_before(rows: DataFrame, group: str, chunk: Column, order: list[str], value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same group.

    ``chunk`` cuts each group, in its order, into parts that one task can hold:
    the parts are summed first, then the rows within each part.
    """
    rows = rows.withColumn("chunk", chunk)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("part").over(earlier.partitionBy(group).orderBy("chunk"))
    parts = rows.groupBy(group, "chunk").agg(F.sum(value).alias("part")).select(group, "chunk", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.coalesce(F.sum(value).over(earlier.partitionBy(group, "chunk").orderBy(*order)), F.lit(0))
    return rows.withColumn(out, within).join(parts, [group, "chunk"]).withColumn(out, F.col(out) + F.col("before")).drop("chunk", "before")


def source_targets(sources: DataFrame, total: float, most_repeats: int) -> DataFrame:
    """Add each source's ``target``: its share of ``total`` by ``weight``, but at
    most ``most_repeats`` times its size.  What is over goes to the others by weight.
    """
    cap = F.col("source_size") * float(most_repeats)
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level >= cap
        now, kept, weights = sources.agg(F.count_if(above), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).first()
        if now == full or not weights:
            return sources.withColumn("target", F.when(above, cap).otherwise(F.col("weight") * level).cast("double"))
        full, level = now, (total - (kept or 0.0)) / weights


def permuted(place: Column, size: Column, *keys: str) -> Column:
    """The image of ``place``, from 0 up to ``size``, under a pseudorandom
    permutation of that range, another one for each value of the keys.

    Each round pairs every place with its mirror image around a random point and
    swaps or keeps the two, which permutes a range of any length.
    """

    def swapped(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *keys), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, mirror), turn, *keys) > 0, mirror).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place, swapped)


def draw_blocks(sources: DataFrame) -> DataFrame:
    """One row for each block that an output shard takes: ``shard``, ``source_no``
    and ``number``, which counts the source's blocks from 0 up to its ``slots``.

    Shards draw their counts independently, in proportion to ``slots``.  Sources
    drawn too often overall then give their last draws to those drawn too rarely,
    so that the sums come out exactly.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("slots")).first()[0] or 0
    line = sum_before(sources.withColumn("line", F.lit(0)), "line", F.floor(F.col("source_no") / CHUNK_ROWS), ["source_no"], "slots", "from")
    width = max(1, -(-total // LINE_PARTS))
    upto = F.col("from") + F.col("slots")
    parts = line.where("slots > 0").select(
        F.explode(F.sequence(F.floor(F.col("from") / width), F.floor((upto - 1) / width))).alias("of_part"), "source_no", "from", upto.alias("upto")
    )
    draws = spark.range(total).select(F.floor(F.col("id") / SHARD_BLOCKS).alias("shard"), F.pmod(F.xxhash64(F.lit("draw"), "id"), F.lit(max(1, total))).alias("point"))
    drawn = join_small(draws.withColumn("part", F.floor(F.col("point") / width)), parts, "part", "of_part", "inner").where("point >= from and point < upto")
    counts = durable(drawn.groupBy("shard", "source_no").agg(F.count("*").alias("n")))

    first = sum_before(counts, "source_no", F.floor(F.col("shard") / CHUNK_ROWS), ["shard"], "n", "first")
    # A count is a small row that stands for thousands: spread them before they are written out.
    first = first.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source_no", "shard")
    numbered = first.select("shard", "source_no", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("number"))
    slots = sources.select(F.col("source_no").alias("of_source"), "slots")
    numbered = join_small(numbered, slots, "source_no", "of_source", "inner")
    over = global_rank(numbered.where("number >= slots").select("shard", "source_no", "number"), [F.col("source_no"), F.col("number")], out="place")
    got = counts.groupBy("source_no").agg(F.sum("n").alias("got"))
    short = sources.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots")
    short = global_rank(short.select("source_no", F.explode(F.sequence("got", F.col("slots") - 1)).alias("number")), [F.col("source_no"), F.col("number")], out="place")
    columns = ["shard", "source_no", "number"]
    return numbered.where("number < slots").select(*columns).union(over.select("shard", "place").join(short, "place").select(*columns))


@dataclass
class Mixture:
    """``documents``: every document with its ``size``, its source's ``source_size``
    and ``target``, and its ``start`` in the line of the source's words.

    ``spans``: what the mix takes: in ``shard``, in the order of ``place``, the
    ``n_words`` words of a document from ``first_word`` on, counted from 0, and
    their ``text`` if that was asked for.
    """

    documents: DataFrame
    spans: DataFrame


def cut_documents(packed: DataFrame, block_words: int, texts: bool) -> DataFrame:
    """The part of each document that lies in each block of its source."""
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)

    def part(block: Column, words: Column | None) -> Column:
        start = F.greatest(block * block_words - F.col("start"), F.lit(0))
        count = F.least((block + 1) * block_words - F.col("start"), "size") - start
        text = [] if words is None else [F.array_join(F.slice(words, (start + 1).cast("int"), count.cast("int")), " ").alias("text")]
        return F.struct(block.alias("block"), start.alias("first_word"), count.alias("n_words"), *text)

    parts = F.transform(F.sequence(first, last), lambda block: part(block, None))
    if texts:  # the inner list has one element, so that a text is split once
        split = F.array(F.regexp_extract_all("text", F.lit(WORD), 0))
        parts = F.flatten(F.transform(split, lambda words: F.transform(F.sequence(first, last), lambda block: part(block, words))))
    return packed.where("size > 0").select("id", "source_no", F.inline(parts))


def mix_sources(
    docs: DataFrame, weights: DataFrame, *, share: float, most_repeats: int = 2, block_words: int = 64,
    id: str = "doc_id", source: str = "source", text: str = "text", texts: bool = False,
) -> Mixture:
    """Mix documents so that each source gives words in proportion to its weight.

    ``weights`` has the columns ``source`` and ``weight``; a source without a row
    has weight 0.  The mix holds ``share`` times all words of the corpus.  No
    source, and no word, is taken more than ``most_repeats`` times; what a source
    cannot give goes to the others by weight.  A source's words come within about
    ``block_words`` of its target.  The same input gives the same mix.

    A null source is a source of its own.  Null and blank texts have no words and
    are never taken.  Equal ids are packed one by one.  An empty table gives an
    empty mix.  Other columns are ignored.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit("line"), id), 1)
    content = F.col(text) if texts else F.lit(None).cast("string")
    rows = durable(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), place.alias("place"), content.alias("text")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double").alias("weight"))
    sources = sizes.join(given, sizes["source"].eqNullSafe(given["given"]), "left").drop("given").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    sources = global_rank(sources, [F.col("source").asc_nulls_last()], out="source_no")
    words, count = sources.agg(F.sum("source_size"), F.sum("rows")).first()
    targets = source_targets(sources, share * (words or 0), most_repeats)
    blocks, whole = F.ceil(F.col("source_size") / block_words), F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    slots = whole * blocks + F.round((F.col("target") - whole * F.col("source_size")) / block_words).cast("long")
    targets = durable(targets.withColumns({"blocks": blocks, "slots": slots}))

    bits = max(0, math.ceil(math.log2(max(1, count or 0) / CHUNK_ROWS)))
    facts = targets.select(F.struct("source").alias("of_source"), "source_no", "source_size", "target")
    packed = join_small(rows.withColumn("key", F.struct("source")), facts, "key", "of_source", "inner").drop("key", "of_source")
    packed = sum_before(packed, "source_no", F.shiftright("place", 63 - bits), ["place", "id", "size"], "size", "start")

    counts = targets.select(F.col("source_no").alias("of_source"), "blocks")
    drawn = join_small(draw_blocks(targets), counts, "source_no", "of_source", "inner").drop("of_source")
    drawn = drawn.withColumns({"turn": F.floor(F.col("number") / F.col("blocks")), "block": F.col("number") % F.col("blocks")})
    block = permuted(F.col("block"), F.col("blocks"), "source_no", "turn")
    drawn = drawn.select("shard", F.xxhash64("shard", "source_no", "number").alias("place"), "source_no", block.alias("block"))
    spans = drawn.join(cut_documents(packed, block_words, texts), ["source_no", "block"]).drop("source_no", "block").withColumnRenamed("id", id)
    documents = packed.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", "start")
    return Mixture(documents, spans)
