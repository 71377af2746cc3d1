"""Stretches of text that repeat the same few words over and over.

A run with a period of at least ``b`` and less than ``2 b`` words, for ``b`` a power
of two, holds two blocks of ``b`` words that start at multiples of ``b`` and stand
again one period later.  So for each ``b`` the text is cut into such blocks, and
each block is slid over the words that follow it.  The sum of squared differences
at every distance comes from one convolution, by a number-theoretic transform that
is exact; where it is zero the block stands again, and that distance is extended
word by word to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.llm.arrow import blocks, split_words, texts

#: Texts are searched in blocks of about so many bytes, and so many numbers are transformed at once.
BLOCK_BYTES, BATCH_NUMBERS = 4 << 20, 1 << 20
#: A prime below 2^31, one above a multiple of 2^27, and a generator of its multiplicative group.
PRIME, GENERATOR = 2013265921, 31
#: Words are compared as they stand.
AS_WRITTEN = bytes(range(256))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` (a power of two) powers of ``base`` modulo the prime."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(base, len(out), PRIME) % PRIME])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, its values in bit-reversed order."""
    count, width = rows.shape
    half = width // 2
    while half:
        both = rows.reshape(count, -1, 2, half)
        first, second = both[:, :, 0], both[:, :, 1]
        turned = (first - second) % PRIME * powers(pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME), half) % PRIME
        rows = np.stack([(first + second) % PRIME, turned], axis=2).reshape(count, width)
        half //= 2
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows that :func:`transform` turns into the given ones."""
    count, width = rows.shape
    half = 1
    while half < width:
        both = rows.reshape(count, -1, 2, half)
        turned = both[:, :, 1] * powers(pow(GENERATOR, PRIME - 1 - (PRIME - 1) // (2 * half), PRIME), half) % PRIME
        rows = np.stack([(both[:, :, 0] + turned) % PRIME, (both[:, :, 0] - turned) % PRIME], axis=2).reshape(count, width)
        half *= 2
    return rows * pow(width, PRIME - 2, PRIME) % PRIME


def matching_distances(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``size`` words from each start on stand again ``size`` to ``2 size - 1``
    words later: pairs of the start's index and the distance."""
    found = []
    for at in range(0, len(starts), max(1, BATCH_NUMBERS // size)):
        part = starts[at : at + max(1, BATCH_NUMBERS // size)]
        window = words[np.minimum(part[:, None] + np.arange(size, 3 * size), len(words) - 1)] % PRIME
        block = words[part[:, None] + np.arange(size)] % PRIME
        backwards = np.zeros_like(window)
        backwards[:, (-np.arange(size)) % (2 * size)] = block
        products = transform_back(transform(window) * transform(backwards) % PRIME)[:, :size]
        upto = np.cumsum(np.pad(window * window % PRIME, ((0, 0), (1, 0))), axis=1)
        squares = upto[:, size : 2 * size] - upto[:, :size] + (block * block % PRIME).sum(axis=1)[:, None]
        row, shift = np.nonzero((squares - 2 * products) % PRIME == 0)
        found.append((row + at, shift + size))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def equal_ahead(one: np.ndarray, other: np.ndarray) -> int:
    """How many first elements of two arrays agree."""
    done, step, most = 0, 64, min(len(one), len(other))
    while done < most:
        differ = one[done : min(done + step, most)] != other[done : min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return most


def find_runs(words: np.ndarray, longest: int, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """All runs, as start, length and period, in the order of start and period.

    ``words`` are numbers; texts must be parted by numbers that occur once, and
    the longest text has ``longest`` words.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    same = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    again = np.full(n, np.iinfo(np.int64).max)  # the distance to the next equal word
    again[order[same]] = order[same + 1] - order[same]
    covered = np.zeros(n, np.int64)  # the end of a run that holds the word
    runs: dict[tuple[int, int], int] = {}
    size = 1
    while least_repeats * size <= longest:
        again = again if size == 1 else again[: len(again) // 2 * 2].reshape(-1, 2).max(axis=1)
        # Each word of a run's blocks stands again within a period, and two of the blocks follow each other.
        near = again < 2 * size
        pairs = near[:-1] & near[1:]
        seeds = np.flatnonzero(np.append(pairs, False) | np.insert(pairs, 0, False))
        # In the midst of a run of fewer words, a block can only stand again at multiples of that run's period.
        seeds = seeds[covered[seeds * size] < (seeds + 3) * size]
        block, distance = matching_distances(words, seeds * size, size)
        key = seeds[block] * 2 * size + distance
        followed = np.isin(key + 2 * size, key)
        reached: dict[int, int] = {}  # how far each distance has been followed up
        for start, period in sorted(zip((seeds[block] * size)[followed].tolist(), distance[followed].tolist())):
            if start < reached.get(period, 0):
                continue
            ahead = equal_ahead(words[start:], words[start + period :])
            behind = equal_ahead(words[:start][::-1], words[: start + period][::-1])
            reached[period] = start + ahead
            first, length = start - behind, behind + ahead + period
            if length >= max(least_words, least_repeats * period) and (first, length) not in runs:
                runs[first, length] = period
                covered[first : first + length] = np.maximum(covered[first : first + length], first + length)
        size *= 2
    return sorted((first, length, period) for (first, length), period in runs.items())


def repeated_runs(docs: DataFrame, *, least_words: int = 6, least_repeats: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``runs`` and ``collapsed`` of every document.

    A run is a stretch of words, parted by white space, in which every word equals
    the one ``period`` words before.  ``period`` is the smallest such number, the run
    has at least ``least_words`` words and ``least_repeats`` (at least 4) periods, and
    no neighbouring word continues it.  ``runs`` lists ``start``, ``length`` and ``period``
    in words, by start and period.  ``collapsed`` is the text, with single spaces,
    without the words that any run holds after its first period.

    Null and blank texts have no words and no runs.  Repeated rows stay apart.
    Other columns are ignored.
    """
    if least_repeats < 4:
        raise ValueError("runs are only found whole from 4 periods on")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            found = split_words(batch.column("text"), AS_WRITTEN)
            counts = found.counts.astype(np.int64)
            n, ends = len(found.codes), np.cumsum(counts)
            # A number of its own after each text keeps runs within it.
            words = np.empty(n + len(counts) + 1, np.int64)
            place = np.arange(n) + np.repeat(np.arange(len(counts)), counts)
            words[place] = found.codes + 1
            marks = np.append(ends + np.arange(len(counts)), len(words) - 1)
            words[marks] = len(found.vocabulary) + 1 + np.arange(len(marks))
            runs: list[list[dict]] = [[] for _ in counts]
            dropped = np.zeros(len(words), bool)
            firsts = np.append(0, marks[:-1] + 1)
            for start, length, period in find_runs(words, int(counts.max(initial=0)), least_words, least_repeats):
                row = int(np.searchsorted(marks, start))
                runs[row].append({"start": start - int(firsts[row]), "length": length, "period": period})
                dropped[start + period : start + length] = True
            collapsed = [
                b" ".join(compress(text.split(), (~dropped[first : first + count]).tolist()) if runs[row] else text.split())
                for row, (text, first, count) in enumerate(zip(texts(batch, "text"), firsts.tolist(), counts.tolist()))
            ]
            span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n_words": pa.array(counts), "runs": pa.array(runs, pa.list_(span)),
                "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
            })

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id)
