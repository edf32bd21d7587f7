import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from texts import sentence
from tokenizers import Tokenizer

from fareway.llm import sequence_packing
from fareway.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


def best_fit(lengths, capacity):
    """Sequences that plain best-fit decreasing needs."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [gap for gap in gaps if gap >= length]
        gap = min(fits, default=capacity)
        if fits:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def planned(lengths, capacity):
    """Fill of each sequence of the plan, each piece put where its number says."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    rows = sequence_packing.plan(counts, capacity).tolist()
    taken = {}
    for length, n in enumerate(counts.tolist()):
        for number in range(n):
            first, copies, sequence, offset = max(r[1:] for r in rows if r[0] == length and r[1] <= number)
            at, place = divmod(number - first, copies)
            taken.setdefault(sequence + at, []).append((offset + place * length, length))
    for pieces in taken.values():  # no gaps, no overlaps
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(taken)


@pytest.mark.parametrize("low, high", [(1, 10), (1, 64), (20, 64), (30, 40), (64, 64)])
def test_plan_needs_no_more_sequences_than_best_fit(low, high):
    draw = random.Random(low * high)
    for n in (0, 1, 7, 300):
        lengths = np.array([draw.randint(low, high) for _ in range(n)], np.int64)
        assert planned(lengths, 64) <= best_fit(lengths.tolist(), 64)


def test_plan_finds_one_two_and_three_lengths_that_fill_a_gap():
    for lengths in ([60, 40], [60, 25, 15], [60, 20, 12, 8], [60, 39, 20, 12, 8, 61]):
        assert planned(np.array(lengths * 5), 100) == 5 * -(-sum(lengths) // 100)


def test_plan_does_not_grow_with_the_counts():
    counts = np.random.default_rng(1).integers(1, 50, 1025)
    assert len(sequence_packing.plan(counts * 1_000_000, 1024)) < 4 * len(sequence_packing.plan(counts, 1024))


def test_words_encode_as_the_library_encodes_whole_texts(tokenizer):
    library = Tokenizer.from_buffer(tokenizer)
    draw = random.Random(3)
    texts = ["".join(draw.choice("ab'sT \n\tÉé́日0\x1c Σ<|endoftext|>-") for _ in range(draw.randrange(60)))
             for _ in range(2000)] + ["x<|endoftext|> y", " <|startoftext|>a"]
    got = sequence_packing.WordEncoder(tokenizer).encode(pa.array(["", *texts]).slice(1))
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_pack_odd_rows_and_restore_their_ids(documents, odd_rows, tokenizer):
    library = Tokenizer.from_buffer(tokenizer)
    pieces = sequence_packing.cut(documents(odd_rows), tokenizer, capacity=1000)
    placed = sequence_packing.place(pieces, capacity=1000)
    rows = placed.collect()
    want = sorted(([*library.encode(text or "", add_special_tokens=False).ids, 1] for _, text in odd_rows))
    got = []
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) <= 1000 and r.start == 1000 * r.piece
        if r.piece:
            got[-1] += ids
        else:
            got.append(ids)
    assert sorted(got) == want
    packed = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequence_packing.sequences(placed).collect()}
    assert sum(map(len, packed.values())) == sum(map(len, want))
    for r in rows:
        assert packed[r.sequence_id][r.offset:r.offset + r.length] == np.frombuffer(r.ids, "<u4").tolist()
    assert len(packed) == -(-sum(map(len, want)) // 1000)
    assert sequence_packing.place(sequence_packing.cut(documents([]), tokenizer)).count() == 0


def test_checksums_of_pieces(documents, tokenizer):
    text = sentence(random.Random(4), 3000)
    ids = Tokenizer.from_buffer(tokenizer).encode(text, add_special_tokens=False).ids + [1]
    got = sequence_packing.cut(documents([(1, text)]), tokenizer).selectExpr("crc32(ids) c").collect()
    assert [r.c for r in got] == [zlib.crc32(np.array(ids[i:i + 4096], "<u4").tobytes()) for i in range(0, len(ids), 4096)]


def test_new_words_are_encoded_together(tokenizer, monkeypatch):
    """Far fewer calls than words, and the same ids; words that hold the mark between them included."""
    encoder = sequence_packing.WordEncoder(tokenizer)
    words = [f"w{i}x, y{i}" for i in range(1000)]
    texts = [" ".join(words), "a\x01b \x01 \x01\x01 c", "\x01", ""]
    library, calls = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, given, **options):
            calls.extend(given)
            return library.encode_batch_fast(given, **options)

    monkeypatch.setattr(encoder, "tokenizer", Counted())
    want = [np.array(library.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in texts]
    assert encoder.encode(pa.array(texts)) == want
    assert len(calls) < 300
