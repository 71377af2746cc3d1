"""A class-based bigram language model over a whole corpus.

Every word belongs to a class.  A text's probability is that of its sequence of
classes, each given the one before, times that of each word within its class.
Classes come from exchange clustering: words move to the class under which their
neighbours are likeliest, in rounds over the corpus.  In the first rounds words with
the same ending move together, which gives every word a good start; then each word
moves by itself.  Words never seen before take the class usual for their ending.

The corpus is kept as blocks of documents: each has its own vocabulary, and its
texts as places in it.  Only vocabularies are shuffled: to count words exactly, and
in each round to bring together what stands around a word in all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnicrm.llm.arrow import AT_SPACES, blocks, split_words
from omnicrm.storage import durable

CLASSES, ENDINGS, ENDING_BYTES = 24, 2**14, 4
#: Rounds in which endings move, which stop early once few do, and rounds in which words move.
ENDING_ROUNDS, SETTLED, WORD_ROUNDS = 6, 0.002, 2
BLOCK_BYTES = 12 << 20
#: A word leaves the class of its ending if its neighbours are this much likelier elsewhere, as a
#: natural logarithm.  This keeps rare words from following a chance neighbour.
MARGIN = 5.0
#: Words of all blocks' vocabularies that are classed together.
SHARD_WORDS = 2**18
NO_CLASS = 255


def packed(values: np.ndarray) -> bytes:
    """Compressed, all lowest bytes first, as the higher ones are mostly zero."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpacked(column: pa.Array, row: int, kind=np.int32) -> np.ndarray:
    stored = np.frombuffer(zstandard.ZstdDecompressor().decompress(column[row].as_py()), np.uint8)
    return stored.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def unpacked_words(column: pa.Array, row: int) -> list[bytes]:
    return unpacked(column, row, np.uint8).tobytes().split()


def hashed(words: list[bytes]) -> np.ndarray:
    """64-bit keys, by which vocabularies are sorted and words are classed."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass
class Corpus:
    """Blocks of documents, and the counts of the words in each block's vocabulary.

    ``blocks`` has ``ids``, ``train`` and ``lengths`` of the documents, ``codes``
    (their words in a row, as places in the vocabulary), and for the vocabulary
    ``words``, ``endings`` and ``own`` (a word's count in the block's training texts).
    ``counts`` has a word's count in all training texts, negative in just one
    of the blocks that hold it.
    """

    blocks: DataFrame
    counts: DataFrame

    def counted(self, *columns: str) -> DataFrame:
        return self.blocks.select("block", *columns).join(self.counts, "block", "left")


def durable_by(key: str, table: DataFrame, places: int) -> DataFrame:
    """Materialise a table partitioned by ``key``, so that joins by it only shuffle the other side.

    Spark remembers the partitioning only of plans that it does not adapt while they run.
    """
    conf, adaptive = table.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(adaptive)
    conf.set(adaptive, "false")
    try:
        return durable(table.repartition(places, key))
    finally:
        conf.set(adaptive, before)


def counted_blocks(docs: DataFrame, *, id: str, text: str, train: str) -> Corpus:
    """Split the corpus into blocks and count the words of the texts for which ``train`` holds."""
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    kind = rows.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in blocks(batches, "text", BLOCK_BYTES):
            words = split_words(batch.column("text"), AT_SPACES)
            vocabulary = [word.encode() for word in words.vocabulary.to_pylist()]
            order = np.argsort(hashed(vocabulary))
            vocabulary = [vocabulary[i] for i in order]
            codes = np.argsort(order).astype(np.int32)[words.codes]
            seen = np.repeat(batch.column("train").to_numpy(zero_copy_only=False), words.counts)
            own = np.bincount(codes[seen], minlength=len(vocabulary)).astype(np.int32)
            endings = np.array([crc32(word[-ENDING_BYTES:]) % ENDINGS for word in vocabulary], np.int32)
            whole = lambda c: pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), c)
            columns = [pa.array([block]), whole(batch.column("id")), whole(batch.column("train")), whole(pa.array(words.counts, pa.int32()))]
            columns += [pa.array([packed(x)], pa.binary()) for x in (codes, endings, own, np.frombuffer(b" ".join(vocabulary), np.uint8))]
            yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "train", "lengths", "codes", "endings", "own", "words"])
            block += 1

    def vocabularies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = unpacked(batch.column("own"), row)
                if len(own):
                    words = pa.array(unpacked_words(batch.column("words"), row), pa.binary()).cast(pa.string())
                    block = pa.array(np.full(len(own), batch.column("block")[row].as_py()))
                    yield pa.RecordBatch.from_arrays([block, pa.array(np.arange(len(own), dtype=np.int32)), words, pa.array(own)], ["block", "place", "word", "own"])

    kept = "block long, ids array<{0}>, train array<boolean>, lengths array<int>, codes binary, endings binary, own binary"
    # The blocks stay where they are when counts and classes are joined to them later.
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    places = max(2 * docs.sparkSession.sparkContext.defaultParallelism, 1 + size // BLOCK_BYTES)
    cut = durable_by("block", rows.mapInArrow(split, kept.format(kind) + ", words binary"), places)
    same_word = Window.partitionBy("word")
    first = F.min(F.when(F.col("own") > 0, F.col("block"))).over(same_word) == F.col("block")
    count = F.sum("own").over(same_word)
    counts = (
        cut.select("block", "own", "words")
        .mapInArrow(vocabularies, "block long, place int, word string, own int")
        .select(
            "block",
            "place",
            F.when(first, -count).otherwise(count).alias("count"),
        )
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("place", "count")))["count"].alias("counts"))
    )
    return Corpus(cut, durable(counts))


@dataclass
class Block:
    """One block's documents: words as ``codes``, and what is known of its vocabulary."""

    lengths: np.ndarray
    codes: np.ndarray
    endings: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, pa.RecordBatch]]:
        """Each block, and its row for other columns."""
        for batch in batches:
            for row in range(len(batch)):
                lengths = batch.column("lengths")[row].values.to_numpy()
                yield cls(lengths, unpacked(batch.column("codes"), row), unpacked(batch.column("endings"), row)), batch.slice(row, 1)

    def sequence(self, of_words: np.ndarray, end) -> tuple[np.ndarray, np.ndarray]:
        """A value for each token, ends of texts included, and each token's document."""
        ends = np.cumsum(self.lengths + 1, dtype=np.int64) - 1
        values = np.full(len(self.codes) + len(ends), end, of_words.dtype)
        inner = np.ones(len(values), bool)
        inner[ends] = False
        values[inner] = of_words[self.codes]
        return values, np.repeat(np.arange(len(ends)), self.lengths + 1)


def total_counts(row: pa.RecordBatch) -> np.ndarray:
    counts = row.column("counts")[0].values
    return np.empty(0, np.int64) if counts is None else counts.to_numpy()


def neighbour_counts(blocks: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For each ending, how often each class stands before and after it in the training texts.

    The end of a text has the last ending and the last class, and also comes before its start.
    """
    width = CLASSES + 1
    shared = blocks.sparkSession.sparkContext.broadcast(classes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ENDINGS + 1) * 2 * width, np.int64)
        for block, row in Block.read(batches):
            endings, doc = block.sequence(block.endings, ENDINGS)
            endings = endings[row.column("train")[0].values.to_numpy(zero_copy_only=False)[doc]]
            of = shared.value[endings].astype(np.int64)
            previous = np.append(CLASSES, of[:-1])
            total += np.bincount(endings * np.int64(2 * width) + previous, minlength=len(total))
            total += np.bincount(np.append(ENDINGS, endings[:-1]) * np.int64(2 * width) + width + of, minlength=len(total)) if len(of) else 0
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    cells = blocks.select("train", "lengths", "codes", "endings").mapInArrow(scan, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros((ENDINGS + 1) * 2 * width)
    out[cells["cell"]] = cells["n"]
    return out.reshape(ENDINGS + 1, 2, width)


def exchange(around: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move each ending to the class under which its neighbours are likeliest."""
    members = np.zeros((CLASSES + 1, *around.shape[1:]))
    np.add.at(members, classes, around)
    chance = np.log((members + 0.1) / (members + 0.1).sum(axis=2, keepdims=True))
    gain = np.einsum("esc,ksc->ek", around, chance[:CLASSES])
    moved = np.where(around.any(axis=(1, 2)), gain.argmax(axis=1), classes).astype(classes.dtype)
    moved[ENDINGS] = CLASSES
    return moved


def classes_in(row: pa.RecordBatch, endings: np.ndarray, of_endings: np.ndarray) -> np.ndarray:
    """The class of each word of a block's vocabulary: its own or, if it has none, that of its ending."""
    usual = of_endings[endings].astype(np.int64)
    if "classes" not in row.schema.names or not row.column("classes")[0].is_valid:
        return usual
    own = np.frombuffer(b"".join(row.column("classes")[0].as_py()), np.uint8)
    return np.where(own == NO_CLASS, usual, own)


def class_pairs(blocks: DataFrame, of_endings: np.ndarray) -> np.ndarray:
    """How often each class follows each other one in the training texts; their ends are the last class."""
    width = CLASSES + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width, np.int64)
        for block, row in Block.read(batches):
            of, doc = block.sequence(classes_in(row, block.endings, of_endings), CLASSES)
            of = of[row.column("train")[0].values.to_numpy(zero_copy_only=False)[doc]]
            total += np.bincount(np.append(CLASSES, of[:-1])[: len(of)] * width + of, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    cells = blocks.select("train", "lengths", "codes", "endings", "classes").mapInArrow(scan, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(width * width)
    out[cells["cell"]] = cells["n"]
    return out.reshape(width, width)


def parts(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of an array, cut at ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def move_words(blocks: DataFrame, of_endings: np.ndarray, pairs: np.ndarray, shards: int) -> DataFrame:
    """Move each word to the class under which its neighbours in all training texts are likeliest.

    Returns the new ``classes`` of each ``block``'s vocabulary.  Every block sends what stands
    around its words to the shards that their keys belong to, which send the classes back.
    """
    width = CLASSES + 1
    members = np.hstack([pairs.T[:CLASSES], pairs[:CLASSES]]).reshape(CLASSES, 2, width) + 0.1
    chance = np.log(members / members.sum(axis=2, keepdims=True)).reshape(CLASSES, 2 * width).T

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row in Block.read(batches):
            keys = hashed(unpacked_words(row.column("words"), 0))
            if not len(keys):
                continue
            of, doc = block.sequence(classes_in(row, block.endings, of_endings), CLASSES)
            word, _ = block.sequence(np.arange(len(keys)), -1)
            around = np.append(CLASSES, of[:-1]), width + np.append(of[1:], CLASSES)
            taken = row.column("train")[0].values.to_numpy(zero_copy_only=False)[doc] & (word >= 0)
            word, before, after = word[taken], around[0][taken], around[1][taken]
            widths, cells, counts = [], [], []
            for start in range(0, len(keys), SHARD_WORDS):
                size = min(SHARD_WORDS, len(keys) - start)
                inside = slice(None) if size == len(keys) else (word >= start) & (word < start + size)
                first = (word[inside] - start) * 2 * width
                table = np.bincount(np.concatenate([first + before[inside], first + after[inside]]), minlength=size * 2 * width)
                at = np.flatnonzero(table)
                widths.append(np.bincount(at // (2 * width), minlength=size))
                cells.append((at % (2 * width)).astype(np.uint8))
                counts.append(table[at].astype(np.int32))
            widths, cells, counts = map(np.concatenate, (widths, cells, counts))
            shard, starts = np.unique((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), return_index=True)
            inner = np.append(0, np.cumsum(widths))[starts]
            columns = [pa.array(shard.astype(np.int64)), pa.array(np.full(len(shard), row.column("block")[0].as_py()))]
            columns += [parts(keys, starts), parts(of_endings[block.endings].astype(np.uint8), starts), parts(widths.astype(np.uint8), starts), parts(cells, inner), parts(counts, inner)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "keys", "usual", "widths", "cells", "counts"])

    def choose(shard: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(shard[name].to_pylist()), kind)
        keys, first, word = np.unique(joined("keys", np.uint64), return_index=True, return_inverse=True)
        cell = np.repeat(word, joined("widths", np.uint8)) * 2 * width + joined("cells", np.uint8)
        around = np.bincount(cell, joined("counts", np.int32), minlength=len(keys) * 2 * width).reshape(len(keys), 2 * width)
        gain = around @ chance
        gain[np.arange(len(keys)), joined("usual", np.uint8)[first]] += MARGIN
        best = np.where(around.any(axis=1), gain.argmax(axis=1), NO_CLASS).astype(np.uint8)
        sizes = np.array([len(part) for part in shard["widths"].to_pylist()])
        return pa.table({"block": shard["block"], "shard": shard["shard"], "classes": parts(best[word], np.cumsum(sizes) - sizes)})

    sent = blocks.select("block", "train", "lengths", "codes", "words", "endings", "classes").mapInArrow(
        neighbours, "shard long, block long, keys binary, usual binary, widths binary, cells binary, counts binary"
    )
    chosen = sent.groupBy("shard").applyInArrow(choose, "block long, shard long, classes binary")
    in_order = F.sort_array(F.collect_list(F.struct("shard", "classes")))["classes"]
    return durable(chosen.groupBy("block").agg(in_order.alias("classes")))


@dataclass
class ClassModel:
    words: DataFrame | None  # the class of each word, by block of the corpus
    endings: np.ndarray  # the class of unseen words, by ending
    follows: np.ndarray  # log10 chance of a class after another
    known: np.ndarray  # log10 of what a seen word's count is multiplied with, by class
    unknown: np.ndarray  # log10 chance of one unseen word, by class
    tokens: int
    distinct: int
    texts: int


def fit_class_model(corpus: Corpus) -> ClassModel:
    """Cluster the words of the training texts and estimate the model from all of them."""
    classes = np.append(np.arange(ENDINGS) % CLASSES, CLASSES).astype(np.int16)
    around = neighbour_counts(corpus.blocks, classes)
    weight = around[:, 0].sum(axis=1)
    texts = int(weight[ENDINGS])
    for _ in range(ENDING_ROUNDS):
        moved = exchange(around, classes)
        share = weight[moved != classes].sum() / max(weight.sum(), 1)
        classes = moved
        around = neighbour_counts(corpus.blocks, classes)
        if share < SETTLED:
            break
    follows = np.zeros((CLASSES + 1, CLASSES + 1))
    np.add.at(follows, classes, around[:, 1])

    shards = 1 + (corpus.counts.agg(F.sum(F.size("counts"))).first()[0] or 0) // SHARD_WORDS
    blocks = corpus.blocks.withColumn("classes", F.lit(None).cast("array<binary>"))
    for _ in range(WORD_ROUNDS):
        words = move_words(blocks, classes, follows, shards)
        blocks = corpus.blocks.join(words, "block", "left")
        follows = class_pairs(blocks, classes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                endings, own, counts = unpacked(batch.column("endings"), row), unpacked(batch.column("own"), row), total_counts(batch.slice(row, 1))
                cell = endings * np.int64(CLASSES) + classes_in(batch.slice(row, 1), endings, classes)
                of = lambda weights: np.bincount(cell, weights, minlength=ENDINGS * CLASSES)
                seen = [of(own), of(own * (abs(counts) == 1)), of(own * (abs(counts) == 2)), of(counts < 0)]
                at = np.flatnonzero(seen[0])
                columns = [at // CLASSES, at % CLASSES, *(x[at].astype(np.int64) for x in seen)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["ending", "class", *names])

    names = ["n", "once", "twice", "distinct"]
    counted = corpus.counted("endings", "own").join(words, "block", "left")
    sums = durable(
        counted.mapInArrow(scan, "ending long, class long, " + ", ".join(f"{x} long" for x in names)).groupBy("ending", "class").agg(*(F.sum(x).alias(x) for x in names))
    )
    by_class = np.zeros((CLASSES, 4))
    totals = sums.groupBy("class").agg(*(F.sum(x).alias(x) for x in names)).toPandas()
    by_class[totals["class"]] = totals[names]
    n, once, twice, distinct = by_class.T
    # Unseen words are likest to those seen once, so they take these words' usual class.
    usual = sums.groupBy("ending").agg(F.max_by("class", F.struct("once", "n", "class")).alias("class")).toPandas()
    classes[usual["ending"]] = usual["class"]
    # Unseen words get the share of words seen once, dealt over their likely number.
    new = (once + 1) / (n + 2)
    unseen = np.maximum(1, once**2 / (twice + 1))
    smooth = follows + 0.5
    return ClassModel(
        words, classes, np.log10(smooth / smooth.sum(axis=1, keepdims=True)), np.log10((1 - new) / np.maximum(n, 1)), np.log10(new / unseen),
        int(n.sum()) + texts, int(distinct.sum()) + (texts > 0), texts,
    )


def text_scores(corpus: Corpus, model: ClassModel, *, id: str = "doc_id") -> DataFrame:
    """Score every document of the corpus, held out or not.

    Returns ``id``, ``n_tokens`` (words and one end), ``n_known`` (those in the
    training texts), ``base_score`` (log10 probability by word counts alone, one
    added to each) and ``score`` (by the class model).  A null or empty text is just an end.
    """
    shared = corpus.blocks.sparkSession.sparkContext.broadcast(replace(model, words=None))  # of a fixed size
    kind = corpus.blocks.schema["ids"].dataType.elementType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block, row in Block.read(batches):
            of_vocabulary = abs(total_counts(row))
            counts, doc = block.sequence(of_vocabulary, model.texts)
            of_words = classes_in(row, block.endings, model.endings)
            of, _ = block.sequence(of_words, CLASSES)
            chance = np.where(of_vocabulary > 0, np.log10(np.maximum(of_vocabulary, 1)) + model.known[of_words], model.unknown[of_words])
            inner, _ = block.sequence(chance, 0.0)
            base = np.log10((counts + 1) / (model.tokens + model.distinct + 1))
            sums = lambda values: np.bincount(doc, values, minlength=len(block.lengths))
            columns = [sums(counts > 0).astype(np.int64), sums(base), sums(inner + model.follows[np.append(CLASSES, of[:-1]), of])]
            yield pa.RecordBatch.from_arrays([row.column("ids")[0].values, pa.array(block.lengths + np.int64(1)), *map(pa.array, columns)], names)

    names = ["id", "n_tokens", "n_known", "base_score", "score"]
    counted = corpus.counted("ids", "lengths", "codes", "endings").join(model.words, "block", "left")
    return counted.mapInArrow(scan, f"id {kind}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("id", id)
