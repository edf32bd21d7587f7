"""Token counts of whole texts by a finite-state transducer compiled from a piece vocabulary.

The transducer reads characters and never builds the token list: each transition carries
the change in the number of emitted tokens. It rests on a property of merge tokenizers:
a token sequence is the tokenizer's own output exactly if each neighbouring pair of tokens
is what the tokenizer makes of the pair's text. So the last token of every prefix is fixed
by a bounded number of characters before it, and states are finite. States and transitions
are compiled on first use and kept.

No piece crosses from another character into a word-start mark, so the transducer is back
in its start state there. The state map of a chunk between two such points is therefore one
number, and the parallel prefix scan that composes the chunks of a slice of texts is a
cumulative sum over all of them at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fareway.llm.words import slices, text_offsets

MARK = "▁"
"""The word-start mark that stands for a blank in pieces."""

KEPT_TRANSITIONS = 700_000
KEPT_CHUNKS = 500_000
"""Compiled transitions and counted chunks that a worker keeps; beyond it, it starts afresh."""

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class CountingTransducer:
    """Counts a piece model's tokens; supports models with merges and byte fallback."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        skip = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i)
                       for i in range(size) if not any(f(i) for f in skip)}
        if not any(self.model.is_byte(i) for i in range(size)):
            raise ValueError("the model has no byte pieces")
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.scores):
            raise ValueError("a piece crosses a word start")
        self.starts = {piece[:n] for piece in self.scores for n in range(1, len(piece) + 1)}
        self.valid: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, int] = {}
        self.reset()

    def reset(self) -> None:
        """Drop compiled states. State 0 is the start of a chunk."""
        self.states: list[tuple] = [("", ((0, "", 0),))]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[tuple[int, str], tuple[int, int]] = {}

    def merged(self, text: str) -> list[str]:
        """The tokenizer's definition: join the best-scored neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(parts[i] + parts[i + 1], -np.inf), -i)
                            for i in range(len(parts) - 1))
            if score == -np.inf:
                break
            parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        if not left:
            return True
        known = self.valid.get((left, right))
        if known is None:
            known = self.valid[left, right] = self.merged(left + right) == [left, right]
        return known

    def compile(self, number: int, char: str) -> tuple[int, int]:
        """The transition of a state on a character: next state and change in emitted tokens.

        A state is the text that may still begin a piece, and each place in it where a
        piece may still begin, with the last token and the relative token count there.
        """
        tail, places = self.states[number]
        text = tail + char
        for at, last, count in places:
            token = text[at:]
            if (token in self.scores or len(token) == 1) and self.fits(last, token):
                break
        change = count + (1 if token in self.scores else len(token.encode()))
        open_places = [(at, last, count - change) for at, last, count in places if text[at:] in self.starts]
        cut = open_places[0][0] if open_places else len(text)
        state = (text[cut:], (*((at - cut, last, count) for at, last, count in open_places),
                              (len(text) - cut, token, 0)))
        following = self.numbers.setdefault(state, len(self.states))
        if following == len(self.states):
            self.states.append(state)
        self.moves[number, char] = following, change
        return following, change

    def chunk(self, text: str) -> int:
        """Tokens of a chunk that begins at a word start."""
        if len(self.moves) > KEPT_TRANSITIONS:
            self.reset()
            self.valid.clear()
        state = total = 0
        moves = self.moves
        for char in text:
            move = moves.get((state, char))
            state, change = move if move is not None else self.compile(state, char)
            total += change
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        chunks: list[str] = []
        ends = []
        for text in texts:
            text = text.replace(" ", MARK)
            if not text:
                pass
            elif MARK + MARK in text or text[0] == MARK:
                chunks += re.findall(f"{MARK}+[^{MARK}]*", MARK + text)
            else:
                chunks += text.split(MARK)
            ends.append(len(chunks))
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks.clear()
        known = self.chunks
        for chunk in set(chunks).difference(known):
            known[chunk] = self.chunk(chunk if chunk[:1] == MARK else MARK + chunk)
        scan = np.zeros(len(chunks) + 1, np.int64)
        np.cumsum(np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks)), out=scan[1:])
        return np.diff(scan[ends], prepend=0)


@lru_cache(maxsize=1)
def transducer(model: bytes) -> CountingTransducer:
    return CountingTransducer(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Count every text's tokens under a sentencepiece model, as its library does.

    Returns one row per input row: doc_id, n_bytes (UTF-8), n_tokens, over_limit
    (more tokens than `limit`). A null text counts as empty, with no tokens. Repeated rows
    and null ids keep a row each; other columns are ignored. `model` is the model file's
    content and must use the identity normaliser with a leading blank.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = transducer(shared.value)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").fill_null("")
                tokens = counter.count(texts.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(text_offsets(texts))),
                     pa.array(tokens), pa.array(tokens > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, SCHEMA)
