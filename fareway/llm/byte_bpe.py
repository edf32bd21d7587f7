"""Byte-level BPE encoding and decoding by replaying merges over a dictionary of words.

The split pattern cuts texts into words. Each worker collects the distinct new words of a
slice of texts and encodes them together: an inverted index leads from a merge's rank to
the places where the pair stands, merges are applied in rank order over all words, and
only the neighbours of a joined pair are looked up again. Texts then take their ids from
the dictionary, and ids are decoded back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from fareway.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NOTHING = -1
NEVER = np.int32(2**31 - 1)
"""The rank of a pair that is not merged."""

WIDTHS = 8, 16, 32, 64
"""Words of at most so many bytes are merged side by side, as rows of a table; longer ones by an index of pairs."""

KEPT_WORDS = 900_000
"""Encoded words that a worker keeps; beyond it, it starts afresh."""

DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
IDS_SCHEMA = "doc_id long, ids array<int>, restored boolean"


# A character of each class that split patterns name, and one of none.
CLASSES = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\n"}
OTHER = "!"


@lru_cache(maxsize=1)
def stand_ins() -> dict[str, str]:
    """Characters that tiktoken and regex class differently, as they know other versions of
    Unicode, each with one that both put where tiktoken does."""
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    byte_ranks = {bytes([i]): i for i in range(256)}
    found: dict[str, str] = {}
    for name, example in CLASSES.items():
        library = tiktoken.Encoding("class", pat_str=name, mergeable_ranks=byte_ranks, special_tokens={})
        here = set(library.decode(library.encode_ordinary(everything)))
        for char in here.symmetric_difference(regex.findall(name, everything)):
            found[char] = example if char in here else found.get(char, OTHER)
    return found


class MergeTable:
    """A vocabulary of byte strings whose ids are also the ranks of their merges."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.names = {rank: str(rank) for rank in self.tokens}
        self.single = [self.ranks[bytes([i])] for i in range(256)].__getitem__
        self.pairs = {(self.ranks[token[:i]], self.ranks[token[i:]]): rank for token, rank in self.ranks.items()
                      for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks}
        self.bound = max(self.tokens) + 1
        ordered = sorted((left * self.bound + right, rank) for (left, right), rank in self.pairs.items())
        self.keys, self.merged = (np.array(x, np.int64) for x in zip(*ordered)) if ordered else (np.zeros(1, np.int64) - 1,) * 2
        self.bytes = np.array([self.single(i) for i in range(256)], np.int64)
        self.pattern = regex.compile(pattern)
        self.odd, self.even = frozenset(stand_ins()), str.maketrans(stand_ins())
        self.words: dict[str, tuple[int, ...]] = {}

    def replay(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of each word: its best merge first, the leftmost of equal ones."""
        out: list[tuple[int, ...]] = [()] * len(words)
        groups: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.ranks:
                out[i] = self.ranks[word],
            else:
                groups.setdefault(bisect_left(WIDTHS, len(word)), []).append(i)
        for group, places in groups.items():
            own = [words[i] for i in places]
            found = self.replay_rows(own, WIDTHS[group]) if group < len(WIDTHS) else self.replay_long(own)
            for i, ids in zip(places, found, strict=True):
                out[i] = ids
        return out

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge."""
        keys = left * self.bound + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], NEVER).astype(np.int32)

    def replay_rows(self, words: list[bytes], width: int) -> list[tuple[int, ...]]:
        """Ids of words of at most `width` bytes; each round does one merge in every word that has any left."""
        size = np.array([len(word) for word in words])
        data = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)
        column = np.arange(width)
        ids = np.where(column < size[:, None], self.bytes[data], NOTHING)
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=NOTHING)  # so that every part has two neighbours
        ranks = self.ranks_of(ids[:, :-1], ids[:, 1:])
        done, rows = np.empty_like(ids), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            more = best < NEVER
            if not more.all():
                done[rows[~more]] = ids[~more]
                rows, ids, ranks, at, best = rows[more], ids[more], ranks[more], at[more], best[more]
            line = np.arange(len(rows))
            # The joined part takes the place of the left one; what follows the right one moves up.
            later = np.arange(width + 1) > at[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ids[line, at] = best
            ranks[line, at - 1] = self.ranks_of(ids[line, at - 1], ids[line, at])
            ranks[line, at] = self.ranks_of(ids[line, at], ids[line, at + 1])
        ends = (done != NOTHING).sum(axis=1) + 1
        return [tuple(row[1:end]) for row, end in zip(done.tolist(), ends.tolist())]

    def replay_long(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of words of any length: every merge in rank order, over all words at once."""
        ranks, pairs, single = self.ranks, self.pairs, self.single
        parts: list[int] = []  # NOTHING stands between words and for joined parts
        ends = []
        for word in words:
            if word in ranks:
                parts.append(ranks[word])
            else:
                parts.extend(map(single, word))
            parts.append(NOTHING)
            ends.append(len(parts))
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts)))
        index: dict[int, list[int]] = {}
        for at, pair in enumerate(zip(parts, parts[1:])):
            if pair in pairs:
                index.setdefault(pairs[pair], []).append(at)
        heap = list(index)
        heapq.heapify(heap)
        while heap:
            rank = heapq.heappop(heap)
            places = sorted(index.pop(rank))
            for n, at in enumerate(places):
                to = after[at]
                if to >= len(parts) or pairs.get((parts[at], parts[to])) != rank:
                    continue  # an earlier merge took one of the two
                parts[at], parts[to] = rank, NOTHING
                end = after[at] = after[to]
                before[end] = at
                better = False
                for left, right in ((before[at], at), (at, end)):
                    found = pairs.get((parts[left], parts[right]))
                    if found is not None:
                        if found not in index:
                            index[found] = []
                            heapq.heappush(heap, found)
                        index[found].append(left)
                        better |= found < rank
                if better and n + 1 < len(places):  # the better merge goes first; the rest waits
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(heap, rank)
                    index[rank] += places[n + 1:]
                    break
        out, at = [], 0
        for end in ends:
            out.append(tuple([x for x in parts[at:end] if x != NOTHING]))
            at = end
        return out

    def split(self, text: str) -> list[str]:
        """The pattern's matches, by tiktoken's classes of characters."""
        if text.isascii() or self.odd.isdisjoint(text):
            return self.pattern.findall(text)
        return [text[m.start():m.end()] for m in self.pattern.finditer(text.translate(self.even))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text."""
        split = [self.split(text) for text in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        new = list(set(chain.from_iterable(split)).difference(self.words))
        self.words.update(zip(new, self.replay([word.encode() for word in new]), strict=True))
        known = self.words.__getitem__
        return [list(chain.from_iterable(map(known, words))) for words in split]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def merge_table(ranks: bytes, pattern: str) -> MergeTable:
    return MergeTable(ranks, pattern)


def encode(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """Encode every whole text: one row per input row with doc_id, ids and restored.

    `restored` tells that the ids decode to the very bytes of the text.
    `ranks` is the content of a rank file (base64 token and rank per line). A null or empty
    text has no ids; repeated rows and null ids keep a row each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(shared.value, pattern)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").fill_null("").to_pylist()
                ids = table.encode(texts)
                same = [table.decode(x) == text.encode() for x, text in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())],
                    names=["doc_id", "ids", "restored"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, IDS_SCHEMA)


def encode_digests(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """Encode every whole text, decode its ids, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes), to compare corpora without moving their ids.
    Odd rows are treated as by `encode`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(shared.value, pattern)
        name = table.names.__getitem__
        for batch in batches:
            for part in slices(batch):
                ids = table.encode(part.column("text").fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array(map(len, ids), pa.int64()),
                    pa.array([hashlib.sha256(",".join(map(name, x)).encode()).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(table.decode(x)).hexdigest() for x in ids], pa.string()),
                ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, DIGEST_SCHEMA)
