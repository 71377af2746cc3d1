"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Instead of merging word by word, each block of the corpus is encoded as a whole.
Its distinct words are laid out in one array of byte tokens, and an inverted
index maps every pair of neighbouring tokens that can merge to the positions
where it stands.  Merges are replayed in rank order over all words at once; each
touches only the listed positions and their neighbours.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.llm.arrow import blocks, lists

#: Splits a text into the words that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a task remembers for its next blocks, and text in a block.
REMEMBERED_WORDS, BLOCK_BYTES = 100_000, 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


NEVER = np.iinfo(np.int32).max


@dataclass
class Merges:
    """Every pair of tokens that merges, as one sorted number, and the rank of the token it makes."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    made: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Merges:
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                first, second = ranks.get(token[:cut]), ranks.get(token[cut:])
                if first is not None and second is not None:
                    found[first << 32 | second] = rank
        pairs = np.array(sorted(found), np.int64)
        made = np.array([found[p] for p in pairs.tolist()], np.int32)
        # The last entry stands for all pairs that are not there.
        return cls(np.array([ranks[bytes([b])] for b in range(256)], np.int32), np.append(pairs, -1), np.append(made, NEVER))

    def ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        wanted = first.astype(np.int64) << 32 | second
        at = np.searchsorted(self.pairs[:-1], wanted)
        return np.where(self.pairs[at] == wanted, self.made[at], NEVER)


class PairIndex:
    """Where each merge can take place, to be taken in rank order."""

    def __init__(self):
        self.places: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        starts = starts[ranks[starts] < NEVER]
        ends = np.append(starts[1:], np.searchsorted(ranks, NEVER)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends):
            if rank not in self.places:
                self.places[rank] = []
                heapq.heappush(self.waiting, rank)
            self.places[rank].append(places[start:end])

    def next(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.waiting)
        places = self.places.pop(rank)
        return rank, places[0] if len(places) == 1 else np.unique(np.concatenate(places))


def merge_words(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words in a row, and each word's number of tokens."""
    sizes = np.array([len(w) for w in words], np.int64)
    raw = np.frombuffer(b"".join(words), np.uint8)
    n = len(raw)
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    # Place n stands for what lies beyond a word's ends; no token has id -1.
    ids = np.append(merges.byte_ids[raw], np.int32(-1))
    after, before = (np.append(np.arange(d, n + d, dtype=np.int32), np.int32(n)) for d in (1, -1))
    ends = np.cumsum(sizes)
    after[ends[sizes > 0] - 1] = n
    before[(ends - sizes)[sizes > 0]] = n
    pending = merges.ranks(ids, ids[after])  # the rank of the merge of each place with the next
    index = PairIndex()
    index.add(pending, np.arange(n + 1, dtype=np.int32))
    while index.waiting:
        rank, at = index.next()
        at = at[pending[at] == rank]  # earlier merges may have taken one of the two
        if not len(at):
            continue
        # One merge a word: it may open another that comes before the word's next.
        first = np.diff(word[at], prepend=-1) != 0
        if not first.all():
            index.add(np.full(len(at) - np.count_nonzero(first), rank), at[~first])
            at = at[first]
        taken = after[at]
        right, left = after[taken], before[at]
        ids[at], ids[taken], pending[taken] = rank, -1, NEVER
        after[at], before[right] = right, at
        touched = np.concatenate([at, left])
        opened = merges.ranks(ids[touched], ids[after[touched]])
        pending[touched] = opened
        pending[n] = NEVER
        index.add(opened, touched)
    kept = ids[:n] >= 0
    return ids[:n][kept], np.bincount(word[kept], minlength=len(words))


class KnownWords(dict):
    """Numbers words as they are first asked for, and keeps their tokens."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.tokens, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number

    def encode(self, texts: list[str], split) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and each text's number of tokens."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.tokens, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)
        numbers = []
        for text in texts:
            found = split(text)
            numbers.append(np.fromiter(map(self.__getitem__, found), np.int32, len(found)))
        new = [word.encode() for word in itertools.islice(self, len(self.ends) - 1, None)]
        if new:
            tokens, counts = merge_words(new, self.merges)
            self.tokens = np.concatenate([self.tokens, tokens])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        every = np.concatenate(numbers)
        starts = self.ends[every]
        counts = self.ends[every + 1] - starts
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = self.tokens[np.arange(upto[-1]) + np.repeat(starts - upto[:-1], counts)]
        return ids, np.diff(upto[np.cumsum([0, *map(len, numbers)])])


def decoded_texts(ids: np.ndarray, counts: np.ndarray, tokens: dict[int, bytes]) -> Iterator[bytes]:
    """The bytes that each text's token ids stand for."""
    start = 0
    for count in counts.tolist():
        yield b"".join(map(tokens.__getitem__, ids[start : start + count].tolist()))
        start += count


def encode(docs: DataFrame, ranks: dict[bytes, int], *, id: str = "doc_id", text: str = "text", check: bool = False) -> DataFrame:
    """``id`` and ``token_ids`` of every document.

    A null text counts as empty and has no tokens.  Special tokens are ordinary
    text.  Other columns of ``docs`` are ignored.  With ``check`` the ids are
    decoded again in the same pass, into a binary column ``decoded``.
    """
    merges = docs.sparkSession.sparkContext.broadcast((Merges.of(ranks), ranks))  # its size is that of the rank file

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN).findall
        table, ranks = merges.value
        known, tokens = KnownWords(table), {rank: token for token, rank in ranks.items()}
        for batch in blocks(batches, "text", BLOCK_BYTES):
            ids, counts = known.encode([t or "" for t in batch.column("text").to_pylist()], split)
            columns = {"id": batch.column("id"), "token_ids": lists(np.cumsum([0, *counts]), ids, pa.int32())}
            if check:
                columns["decoded"] = pa.array(decoded_texts(ids, counts, tokens), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, token_ids array<int>" + ", decoded binary" * check).withColumnRenamed("id", id)


def decode(encoded: DataFrame, ranks: dict[bytes, int], *, token_ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; no ids give no bytes."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        tokens = {rank: token for token, rank in vocabulary.value.items()}
        counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        return pa.array(decoded_texts(column.flatten().to_numpy(zero_copy_only=False), counts, tokens), pa.binary())

    return encoded.withColumn(out, joined(token_ids))
