"""Byte-level BPE: encoding texts into token ids and back.

The texts of a task are encoded together, not one by one. Their distinct pieces
(what the split pattern finds) are laid end to end as bytes, and an index lists
for each pair of neighbouring tokens where it stands. Merges are then replayed
in rank order: the pair of the lowest rank is merged at all its places, and only
the neighbours of a merged pair are looked up again. A piece that many texts
share is encoded once.

Texts are independent, so tasks need no shuffle, and a lost task is simply run
again.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces of text that merges never cross: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts are encoded and handed on in groups of about this many bytes, and decoded in groups of as many tokens.
GROUP_SIZE = 2 << 20
# From this many places on, a pair is merged at all of them together.
MANY_PLACES = 200
# A Python worker remembers the ids of about so many pieces at most, over all its tasks.
REMEMBERED_PIECES = 250_000
_remembered: dict[int, tuple[PairTable, dict[str, bytes]]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines with base64 bytes and a rank; ranks are the token ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """The rank that two neighbouring tokens merge into, looked up for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs, merged = array("q"), array("i")
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        order = np.argsort(np.array(pairs, dtype=np.int64))
        self.pairs, self.merged = np.array(pairs, dtype=np.int64)[order], np.array(merged, dtype=np.int32)[order]

    def look_up(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Rank of each pair, -1 where it never merges."""
        pairs = np.left_shift(np.int64(left), 32) | right
        at = np.searchsorted(self.pairs, pairs)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pairs, self.merged[at], -1) if len(self.pairs) else np.full(len(at), -1)


class Replay:
    """Pieces laid end to end, on their way from single bytes to tokens.

    Where a token begins, ``ids`` has its id, ``ends`` its end and ``pair_ranks``
    the rank of the pair that it begins; where one ends, ``before`` has its begin.
    ``places`` is the index from rank to places, and may list some that are gone.
    Each array is held twice, for single places and, in the same memory, for numpy.
    """

    def __init__(self, pieces: list[bytes], ranks: dict[bytes, int], table: PairTable) -> None:
        self.data, self.ranks, self.table = b"".join(pieces), ranks, table
        size = len(self.data)
        self.edges = np.cumsum([0] + [len(piece) for piece in pieces])
        self.np_border = np.zeros(size + 2, dtype=bool)
        self.np_border[self.edges] = True
        self.border = self.np_border.tobytes()
        single = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int32)
        ids = np.append(single[np.frombuffer(self.data, dtype=np.uint8)], [-1, -1]).astype(np.int32)
        pair_ranks = np.full(size + 2, -1, dtype=np.int32)
        pair_ranks[:size] = np.where(self.np_border[1 : size + 1], -1, table.look_up(ids[:size], ids[1 : size + 1]))
        numbers = np.arange(size + 2, dtype=np.int32)
        (self.ids, self.np_ids), (self.pair_ranks, self.np_pair_ranks), (self.ends, self.np_ends), (self.before, self.np_before) = map(
            self._shared, (ids, pair_ranks, numbers + 1, numbers - 1)
        )
        self.places: dict[int, list[int]] = {}
        self.queue: list[int] = []
        self._list(numbers, pair_ranks)

    @staticmethod
    def _shared(values: np.ndarray) -> tuple[array, np.ndarray]:
        single = array("i", values.tobytes())
        return single, np.frombuffer(single, dtype=np.int32)

    def _list(self, at: np.ndarray, ranks: np.ndarray) -> None:
        """Enter places and the ranks of their pairs into the index."""
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        ranks = ranks[order]
        firsts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])[: len(ranks)])
        places, bounds = at[order].tolist(), [*firsts.tolist(), len(at)]
        for rank, begin, end in zip(ranks[firsts].tolist(), bounds, bounds[1:]):
            if rank not in self.places:
                self.places[rank] = []
                heappush(self.queue, rank)
            self.places[rank] += places[begin:end]

    def run(self) -> list[bytes]:
        """Replay all merges in rank order; the ids of each piece as bytes of 32-bit integers."""
        while self.queue:
            rank = heappop(self.queue)
            here = self.places.pop(rank)
            if len(here) < MANY_PLACES or not self._merge_together(rank, np.array(here, dtype=np.int32)):
                self._merge_one_by_one(rank, here)
        tokens = self.np_ids
        counts = np.concatenate([[0], np.cumsum(tokens >= 0)])[self.edges].tolist()
        merged = tokens[tokens >= 0].tobytes()
        return [merged[4 * i : 4 * j] for i, j in zip(counts, counts[1:])]

    def _merge_together(self, rank: int, at: np.ndarray) -> bool:
        """Merge a pair at all its places; False, and nothing done, if a new pair of lower rank would come in between."""
        ids, ends, before, border = self.np_ids, self.np_ends, self.np_before, self.np_border
        at = at[self.np_pair_ranks[at] == rank]
        if not len(at):
            return True
        at.sort()
        at = at[np.append(True, at[1:] != at[:-1])]
        # Of equal tokens in a row, the first and second merge, then the third and fourth.
        number = np.arange(len(at))
        linked = np.append(False, ends[at[:-1]] == at[1:])
        at = at[(number - np.maximum.accumulate(np.where(linked, 0, number))) % 2 == 0]
        middle = ends[at]
        end = ends[middle]
        follows = np.append(False, end[:-1] == at[1:]) & ~border[at]
        left_rank = np.where(border[at], -1, self.table.look_up(np.where(follows, rank, ids[before[at]]), rank))
        next_rank = np.where(border[end], -1, self.table.look_up(rank, ids[end]))
        if ((left_rank >= 0) & (left_rank < rank)).any() or ((next_rank >= 0) & (next_rank < rank)).any():
            return False
        ids[at], ids[middle], self.np_pair_ranks[middle] = rank, -1, -1
        ends[at], before[end] = end, at
        next_rank = np.where(border[end], -1, self.table.look_up(rank, ids[end]))
        alone = ~border[at] & ~follows
        left = before[at[alone]]
        self.np_pair_ranks[at], self.np_pair_ranks[left] = next_rank, left_rank[alone]
        self._list(np.append(at, left), np.append(next_rank, left_rank[alone]))
        return True

    def _merge_one_by_one(self, rank: int, here: list[int]) -> None:
        """Merge a pair at its places from left to right; once a pair of lower rank arises, the rest waits for it."""
        data, border, rank_of = self.data, self.border, self.ranks.get
        ids, ends, before, pair_ranks, places = self.ids, self.ends, self.before, self.pair_ranks, self.places
        here.sort(reverse=True)
        while here:
            at = here.pop()
            if pair_ranks[at] != rank:
                continue  # a neighbour was merged away in the meantime
            middle = ends[at]
            end = ends[at] = ends[middle]
            before[end] = at
            ids[at], ids[middle], pair_ranks[middle] = rank, -1, -1
            first = rank
            for left, new in (
                (at, -1 if border[end] else rank_of(data[at : ends[end]], -1)),
                (before[at], -1 if border[at] else rank_of(data[before[at] : end], -1)),
            ):
                if left == at or not border[at]:
                    pair_ranks[left] = new
                if new >= 0:
                    first = min(first, new)
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heappush(self.queue, new)
            if first < rank and here:
                places[rank] = here
                heappush(self.queue, rank)
                break


def replay_merges(pieces: list[bytes], ranks: dict[bytes, int], table: PairTable | None = None) -> list[bytes]:
    """The token ids of each piece, as bytes of 32-bit integers.

    Within a piece the pair of lowest rank is always merged first, and of equal
    pairs the leftmost. A piece that is a token itself is that token, even where
    merges would not lead to it.
    """
    whole = [ranks.get(piece) for piece in pieces]
    parted = [piece for piece, rank in zip(pieces, whole) if rank is None]
    rest = iter(Replay(parted, ranks, table or PairTable(ranks)).run())
    return [next(rest) if rank is None else rank.to_bytes(4, sys.byteorder) for rank in whole]


def text_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their token ids that remembers the pieces it has seen."""
    split = regex.compile(pattern).findall
    key = hash((pattern, frozenset(ranks.items())))
    if key not in _remembered:
        _remembered[key] = PairTable(ranks), {}
    table, known = _remembered[key]

    def encode(texts: list[str]) -> list[np.ndarray]:
        pieces = [split(text) for text in texts]
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        new = list(set(chain.from_iterable(pieces)).difference(known))
        known.update(zip(new, replay_merges([piece.encode() for piece in new], ranks, table)))
        return [np.frombuffer(b"".join(map(known.__getitem__, found)), dtype=np.int32) for found in pieces]

    return encode


def _groups(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in groups whose sizes add up to GROUP_SIZE at most; a larger row is a group of its own.

    Results are handed on by group, so neither side of a task ever holds those of a whole batch.
    """
    begin, total = 0, 0
    for i, size in enumerate(sizes.fill_null(0).to_pylist()):
        if i > begin and total + size > GROUP_SIZE:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def _lists(values: list[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0] + [len(v) for v in values]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, dtype), *values]))


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, token_ids) of every document row; repeated rows stay, other columns are not read.

    Whole texts are encoded, without special tokens. A null text counts as an
    empty one and has no tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks, pattern)
        for batch in batches:
            for group in _groups(batch, pc.binary_length(batch.column("text"))):
                tokens = encoder([text or "" for text in group.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([group.column("doc_id"), _lists(tokens, np.int32)], ["doc_id", "token_ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_tokens(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, token_ids, decoded) with the bytes that the ids of each row stand for; null ids give null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            for group in _groups(batch, pc.list_value_length(batch.column("token_ids"))):
                rows = group.column("token_ids")
                decoded = [None if not ids.is_valid else b"".join(map(token_bytes.__getitem__, ids.values.to_numpy().tolist())) for ids in rows]
                yield pa.RecordBatch.from_arrays([*group.columns, pa.array(decoded, pa.binary())], ["doc_id", "token_ids", "decoded"])

    schema = "doc_id long, token_ids array<int>, decoded binary"
    return tokens.select("doc_id", "token_ids").mapInArrow(decode, schema)
