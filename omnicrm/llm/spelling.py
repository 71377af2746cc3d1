"""Group the spelling variants of a vocabulary: words one letter apart.

Of each word's pairs of neighbouring letters, the three rarest in the vocabulary are
its prefix, and two of those that do not overlap are its pivots.  One changed
letter spoils at most one pivot, so of two near words one has a pivot that is also
in the other's prefix, moved by one place at most.  Such words are joined, but only
if they also share a half, which one changed letter leaves as it was; what is left
is compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnicrm.storage import durable

#: Runs of Latin letters, and the capitals that are made small.
LETTERS, CAPITALS = r"[A-Za-zÀ-ÿ]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LATIN = 256
NEVER = np.iinfo(np.int64).max


def word_counts(docs: DataFrame, *, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts; A-Z count as a-z.  Null texts have no words."""
    small = F.translate(F.col(text), CAPITALS, CAPITALS.lower())
    words = docs.select(F.explode(F.regexp_extract_all(small, F.lit(LETTERS), 0)).alias("word"))
    return words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letter_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of neighbouring letters as a number, with its word and its place in it."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).astype(np.int64)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inner = np.flatnonzero(word[1:] == word[:-1]) if len(word) else np.empty(0, np.int64)
    return letters[inner] * LATIN + letters[inner + 1], word[inner], place[inner]


def pair_frequencies(words: DataFrame) -> np.ndarray:
    """How often each pair of letters stands in the vocabulary, at the pair's number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LATIN * LATIN, np.int64)
        for batch in batches:
            total += np.bincount(letter_pairs(batch.column("word"))[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": seen, "n": total[seen]})

    counts = np.zeros(LATIN * LATIN, np.int64)
    for pair, n in words.select("word").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n  # at most one for two Latin letters
    return counts


def choose_pivots(cost: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Mark the two pairs of each row that do not overlap and cost least together.

    Rows list their pairs by place.  The cheapest first pivot that ends before a
    pair is carried along the row, so that each pair is looked at once as the second.
    """
    rows, width = cost.shape
    best, chosen = np.full(rows, NEVER), np.zeros((rows, 2), np.int64)
    every = np.arange(rows)
    for second in range(1, width):
        first_cost, first = np.full(rows, NEVER), np.zeros(rows, np.int64)
        for k in range(second):  # the prefix has three pairs
            better = (place[:, k] + 2 <= place[:, second]) & (cost[:, k] < first_cost)
            first_cost, first = np.where(better, cost[:, k], first_cost), np.where(better, k, first)
        total = np.where(first_cost < NEVER, first_cost + cost[:, second], NEVER)
        chosen = np.where((total < best)[:, None], np.stack([first, np.full(rows, second)], axis=1), chosen)
        best = np.minimum(best, total)
    marks = np.zeros((rows, width), bool)
    marks[every, chosen[:, 0]] = marks[every, chosen[:, 1]] = True
    return marks


def with_pivots(words: DataFrame) -> DataFrame:
    """Add the places of each word's pivots and of the pairs of its prefix."""
    counts = pair_frequencies(words)
    rarity = np.empty(len(counts), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))  # pairs in one order, rare ones first
    known = words.sparkSession.sparkContext.broadcast((rarity, counts))  # one number for two Latin letters

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, counts = known.value
        for batch in batches:
            pair, word, place = letter_pairs(batch.column("word"))
            order = np.lexsort([place, rarity[pair], word])
            sizes = np.bincount(word, minlength=len(batch))
            firsts = np.cumsum(sizes) - sizes
            rarest = order[firsts[:, None] + np.arange(3)]
            # Further copies of the third pair belong to the prefix, as any of them may be the one that is left.
            prefix = rarity[pair] <= rarity[pair[rarest[:, 2]]][word]
            rarest.sort(axis=1)
            pivots = rarest[choose_pivots(counts[pair[rarest]], place[rarest])]
            listed = lambda at, upto: pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(place[at], pa.int32()))
            yield pa.RecordBatch.from_pydict({
                "word": batch.column("word"), "n": batch.column("n"),
                "pivots": listed(pivots, np.arange(0, 2 * len(batch) + 1, 2)),
                "prefix": listed(np.flatnonzero(prefix), np.append(0, np.cumsum(np.bincount(word[prefix], minlength=len(batch))))),
            })

    return words.select("word", "n").mapInArrow(scan, "word string, n long, pivots array<int>, prefix array<int>")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that differ by one inserted,
    deleted or replaced letter, in both directions.

    ``words`` has distinct words of at least four Latin letters, and their ``n``.
    """
    marked = durable(with_pivots(words))
    length = F.char_length("word")

    def keys(size: Column, place: Column) -> Column:
        """A pair of letters with either half of a word, as it is shared with a word of ``size`` letters."""
        pair = F.substring("word", place + 1, F.lit(2))
        half = F.floor(size / 2).cast("int")
        rest = size - half
        left, right = F.substring("word", F.lit(1), half), F.substring("word", length - rest + 1, rest)
        key = lambda side, part: F.struct(F.xxhash64(F.lit(side), size, pair, part).alias("key"), place.alias("place"))
        return F.array(key(0, left), key(1, right))

    indexed = F.flatten(F.transform("pivots", lambda place: keys(length, place)))
    sizes = F.array(length - 1, length, length + 1)
    probes = F.flatten(F.transform(sizes, lambda size: F.flatten(F.transform("prefix", lambda place: keys(size, place)))))
    index = marked.select("word", "n", F.inline(indexed))
    others = marked.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(probes).alias("key", "near_place"))
    close = (F.abs(F.col("place") - F.col("near_place")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return index.join(others, "key").where(close).select(F.inline(F.array(F.struct("word", "near", "near_n"), back))).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from each word of ``forms`` that has one.

    Every round doubles the number of steps followed.
    """
    paths = durable(forms.select("word", F.col("form").alias("root")))
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = durable(paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not paths.where("moved").limit(1).count():
            return paths.select("word", "root")
        paths = paths.drop("moved")


def spelling_groups(words: DataFrame, *, times: float = 2) -> DataFrame:
    """Find each word's usual form.

    ``words`` has distinct ``word`` of at least four Latin letters, and ``n``, how often
    each occurs.  Returns ``word``, ``n``, ``n_near`` (words one letter apart), ``form``
    (the most frequent of them, ties to the first in order, if it occurs ``times`` as
    often), ``form_n`` and ``root``, the form at the end of the chain, or the word
    itself.  An empty vocabulary gives an empty result.
    """
    words = durable(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= F.col("n") * times
    named = durable(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
        )
    )
    return named.join(follow_forms(named.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
