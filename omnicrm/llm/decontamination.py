"""Benchmark passages in training documents, by a positional inverted index.

The index is distributed by document: each row holds the postings of one block
of documents, that is, every word with the places where it stands.  A phrase is
looked up from its rarest word: the places of that word, moved back by the
word's offset in the phrase, are intersected with the equally moved places of
the next rarest, and so on.  Nothing is shuffled, and a lost task is one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.llm.arrow import AT_SIGNS, blocks, lists, split_words
from omnicrm.llm.lookups import join_small

#: Text in a block of the index, and benchmark text that is searched for at a time.
BLOCK_BYTES, SEARCH_BYTES = 4 << 20, 16 << 20


def positional_index(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The postings of all documents, one row per block of documents.

    ``ids`` and ``lengths`` (in words) describe the documents.  ``terms`` are
    the block's words, lower-cased runs of letters and digits, and the first
    ``postings`` of a term are at its place in ``starts``.  Places count on from
    document to document with one left free between them, so that no phrase
    runs across.  A null or empty text has no words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            words = split_words(batch.column("text"), AT_SIGNS)
            gaps = np.repeat(np.arange(len(words.counts)), words.counts)
            order = np.argsort(words.codes, kind="stable").astype(np.int32)
            postings = order + gaps[order]
            starts = np.concatenate([[0], np.cumsum(np.bincount(words.codes, minlength=len(words.vocabulary)))])
            whole = lambda values: lists([0, len(values)], values, None)
            vocabulary = pa.ListArray.from_arrays(pa.array([0, len(words.vocabulary)], pa.int32()), words.vocabulary.cast(pa.string()))
            columns = [
                pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("id")),
                whole(words.counts.astype(np.int32)),
                vocabulary,
                whole(starts.astype(np.int32)),
                whole(postings.astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "lengths", "terms", "starts", "postings"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"ids array<{kind}>, lengths array<int>, terms array<string>, starts array<int>, postings array<int>")


def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The columns of each block of the index: ids, lengths, terms, starts and postings."""
    for batch in batches:
        for row in range(len(batch)):
            ids, lengths, terms, starts, places = (batch.column(c)[row].values for c in range(5))
            yield ids, lengths.to_numpy(), terms, starts.to_numpy(), places.to_numpy()


@dataclass
class Phrases:
    """Phrases of one length: a row of ``words`` (places in a vocabulary) each, and
    the items that hold them, as pairs of phrase and item."""

    words: np.ndarray
    phrase: np.ndarray
    item: np.ndarray


@dataclass
class Search:
    vocabulary: pa.Array
    items: np.ndarray
    phrases: list[Phrases]


def phrases_of(items: pa.Table, width: int) -> Search:
    """All phrases of ``width`` consecutive words; an item of fewer words is one phrase."""
    words = split_words(items["text"].combine_chunks(), AT_SIGNS)
    ends = np.cumsum(words.counts)
    ids = np.array([str(i) for i in items["id"].to_pylist()], object)
    by_length: dict[int, list] = {}
    for item, (count, end) in enumerate(zip(words.counts.tolist(), ends.tolist())):
        if count:
            length = min(width, count)
            rows = np.lib.stride_tricks.sliding_window_view(words.codes[end - count : end], length)
            by_length.setdefault(length, []).append((rows, np.full(len(rows), item)))
    phrases = []
    for found in by_length.values():
        distinct, which = np.unique(np.concatenate([rows for rows, _ in found]), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate([item for _, item in found])]), axis=1)
        phrases.append(Phrases(distinct, *pairs))
    return Search(words.vocabulary, ids, phrases)


@dataclass
class Postings:
    """One block of the index, with the search's words looked up in it."""

    starts: np.ndarray
    places: np.ndarray
    term: np.ndarray  # of each word of the search's vocabulary; -1 if the block lacks it

    def __post_init__(self):
        counts = np.diff(self.starts)
        self.counts = np.append(counts, 0)
        # The lists of the terms, one after the other, as one sorted list.
        self.keys = np.repeat(np.arange(len(counts), dtype=np.int64) << 32, counts) + self.places

    def holds(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether each place is in the list of its term."""
        wanted = (term.astype(np.int64) << 32) + place
        at = np.searchsorted(self.keys, wanted)
        return self.keys[np.minimum(at, len(self.keys) - 1)] == wanted

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrases stand: phrase and first place of every occurrence."""
        terms = self.term[words]
        phrase = np.flatnonzero((terms >= 0).all(axis=1))
        if not len(phrase):
            return phrase, phrase
        terms = terms[phrase]
        by_rarity = np.argsort(self.counts[terms], axis=1, kind="stable")
        rows = np.arange(len(phrase))
        rarest = terms[rows, by_rarity[:, 0]]
        n = self.counts[rarest]
        row = np.repeat(rows, n)
        listed = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + self.starts[rarest][row]
        first = self.places[listed].astype(np.int64) - by_rarity[row, 0]
        for rank in range(1, words.shape[1]):
            offset = by_rarity[row, rank]
            kept = (first >= 0) & self.holds(terms[row, offset], first + offset)
            row, first = row[kept], first[kept]
        return phrase[row], first


def phrase_matches(index: DataFrame, items: DataFrame, *, width: int = 10, id: str = "doc_id", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which benchmark items share ``width`` consecutive words with each document.

    Returns one row per document of the index: ``id``, ``n_words``, ``n_hit``
    (words inside any shared phrase) and ``items``, the sorted ids of the items,
    as strings.  An item of fewer words has to occur whole; one without words
    never does.  Items are sent to the index in parts of bounded size; only with
    several parts are their matches brought together by document.
    """
    spark = index.sparkSession
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def matches(part: pa.Table) -> DataFrame:
        search = spark.sparkContext.broadcast(phrases_of(part, width))  # of SEARCH_BYTES of text or one item

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = search.value
            for ids, lengths, terms, starts, places in index_rows(batches):
                term = pc.fill_null(pc.index_in(wanted.vocabulary.cast(terms.type), terms), -1).to_numpy()
                yield occurrences(wanted, Postings(starts, places, term), ids, lengths)

        return index.mapInArrow(look_up, f"id {kind}, n_words long, hits array<int>, items array<string>")

    parts = [matches(part) for part in bounded_parts(items, item_id, item_text)]
    found = reduce(DataFrame.union, parts)
    if len(parts) > 1:
        together = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
        found = found.groupBy("id").agg(F.first("n_words").alias("n_words"), together("hits"), together("items"))
    return found.select(F.col("id").alias(id), "n_words", F.size("hits").cast("long").alias("n_hit"), F.sort_array("items").alias("items"))


def bounded_parts(items: DataFrame, id: str, text: str) -> Iterator[pa.Table]:
    """The items in parts of at most ``SEARCH_BYTES`` of text; at least one part."""
    part, size, any_part = [], 0, False
    table = lambda: pa.table({"id": pa.array([str(i) for i, _ in part], pa.string()), "text": pa.array([t for _, t in part], pa.string())})
    for item, words in items.select(F.col(id), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        if part and size + len(words) > SEARCH_BYTES:
            yield table()
            part, size, any_part = [], 0, True
        part.append((item, words))
        size += len(words)
    if part or not any_part:
        yield table()


def occurrences(search: Search, postings: Postings, ids: pa.Array, lengths: np.ndarray) -> pa.RecordBatch:
    """The block's documents with the words and items that were found in them."""
    ends = np.cumsum(lengths + 1, dtype=np.int64)  # with the free places between documents
    edges = np.zeros(ends[-1] + 1, np.int64)
    doc_items = []
    for phrases in search.phrases:
        phrase, first = postings.find(phrases.words)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + phrases.words.shape[1], -1)
        doc = np.searchsorted(ends, first, side="right")
        pairs = np.unique(np.stack([doc, phrase]), axis=1)
        low = np.searchsorted(phrases.phrase, pairs[1])
        n = np.searchsorted(phrases.phrase, pairs[1], side="right") - low
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        doc_items.append(np.stack([np.repeat(pairs[0], n), phrases.item[at]]))
    hit = np.flatnonzero(np.cumsum(edges) > 0)
    hit_doc = np.searchsorted(ends, hit, side="right")
    doc, item = np.unique(np.concatenate([np.empty((2, 0), np.int64), *doc_items], axis=1), axis=1)
    bounds = np.arange(len(ids) + 1)
    names = search.items[item] if len(item) else np.empty(0, object)
    distinct = [sorted(set(names[a:b])) for a, b in zip(np.searchsorted(doc, bounds), np.searchsorted(doc, bounds[1:]))]
    place = hit - (ends - lengths - 1)[hit_doc] if len(hit) else hit
    columns = [ids, pa.array(lengths.astype(np.int64)), lists(np.searchsorted(hit_doc, bounds), place, pa.int32()), pa.array(distinct, pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_words", "hits", "items"])


def near_each_other(postings: list[np.ndarray], ends: np.ndarray, within: int) -> np.ndarray:
    """The documents with a run of ``within`` words that holds a place of every list."""
    rarest = min(postings, key=len)
    start = np.unique(np.concatenate(postings)).astype(np.int64)
    last = start
    for places in [rarest, *postings]:  # the rarest word first, to leave few starts
        at = np.searchsorted(places, start)
        found = places[np.minimum(at, len(places) - 1)]
        near = (at < len(places)) & (found < start + within)
        start, last = start[near], np.maximum(last[near], found[near])
    doc = np.searchsorted(ends, start, side="right")
    return np.unique(doc[doc == np.searchsorted(ends, last, side="right")])


def proximity_matches(index: DataFrame, phrases: list[str], *, within: int, id: str = "doc_id") -> DataFrame:
    """Documents in which all words of a phrase stand within so many consecutive words, in any order.

    Returns ``id`` and ``phrase``, once for each such document; a word that the
    phrase repeats has to stand there once.  A phrase without words matches nothing.
    """
    kind = index.schema["ids"].dataType.elementType.simpleString()
    wanted = [(phrase, split_words(pa.array([phrase]), AT_SIGNS).vocabulary.cast(pa.string())) for phrase in phrases]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, terms, starts, places in index_rows(batches):
            ends = np.cumsum(lengths + 1, dtype=np.int64)
            for phrase, words in wanted:
                term = pc.index_in(words, terms)
                if len(words) and not term.null_count:
                    docs = near_each_other([places[starts[t] : starts[t + 1]] for t in term.to_pylist()], ends, within)
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(docs)), pa.array([phrase] * len(docs), pa.string())], ["id", "phrase"])

    return index.mapInArrow(look_up, f"id {kind}, phrase string").withColumnRenamed("id", id)


def without_benchmark_passages(docs: DataFrame, items: DataFrame, *, width: int = 10, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the documents that share no ``width`` consecutive words with any benchmark item.

    All columns stay as they are; a document with a null ``id`` is kept.
    """
    matches = phrase_matches(positional_index(docs, id=id, text=text), items, width=width, id="matched")
    hit = matches.where("n_hit > 0").select("matched").distinct()
    return join_small(docs, hit, id, "matched", "left_anti")
