import base64
import hashlib
import random

import pytest
import sentencepiece
import tiktoken

from fareway.llm import byte_bpe, token_counts
from fareway.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def strings():
    draw = random.Random(1)
    return ["".join(draw.choice("ab the▁ \né日0-=<>/thingsof'") for _ in range(draw.randrange(80))) for _ in range(2000)]


def test_transducer_counts_as_the_library_does(strings):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*strings, " " * 70 + "x" + " " * 37, "ab" * 2000]
    assert token_counts.CountingTransducer(model).count(texts).tolist() == [len(x) for x in library.encode(texts)]


def test_count_tokens_of_odd_rows(documents, odd_rows):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = []
    for i, text in odd_rows:
        n = len(library.encode(text or ""))
        want.append((i, len((text or "").encode()), n, n > 4096))
    got = [tuple(r) for r in token_counts.count_tokens(documents(odd_rows), model).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(documents([]), model).count() == 0


@pytest.fixture(scope="module")
def library():
    table = byte_bpe.MergeTable(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=table.ranks, special_tokens={})


def test_replay_encodes_as_the_library_does(strings, library):
    table = byte_bpe.MergeTable(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert table.encode(strings) == [library.encode_ordinary(x) for x in strings]


def test_every_character_splits_as_in_the_library(library):
    table = byte_bpe.MergeTable(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c}b{c}{c} {c}1{c}'s" for c in characters[i:i + 500]) for i in range(0, len(characters), 500)]
    for own, want in zip(table.encode(texts), map(library.encode_ordinary, texts), strict=True):
        assert own == want


def test_a_better_merge_that_appears_late_goes_first():
    # Joining b and c makes "bcd" possible, which ranks before the merges still waiting.
    tokens = [bytes([i]) for i in range(256)] + [b"bcd", b"bc", b"da", b"cb"]
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    own = tiktoken.Encoding("own", pat_str=r"\S+|\s+", special_tokens={},
                            mergeable_ranks={t: i for i, t in enumerate(tokens)})
    draw = random.Random(2)
    texts = ["".join(draw.choice("abcd") for _ in range(12)) for _ in range(500)]
    assert byte_bpe.MergeTable(ranks, r"\S+|\s+").encode(texts) == [own.encode_ordinary(x) for x in texts]


def test_encode_odd_rows_and_restore_them(documents, odd_rows, library):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    got = byte_bpe.encode(documents(odd_rows), ranks).collect()
    assert sorted(((r.doc_id, r.ids) for r in got), key=str) == sorted(
        ((i, library.encode_ordinary(text or "")) for i, text in odd_rows), key=str)
    assert all(r.restored for r in got)
    digests = {r.doc_id: r for r in byte_bpe.encode_digests(documents(odd_rows), ranks).collect()}
    ids = library.encode_ordinary(odd_rows[8][1])
    assert digests[7].n_tokens == len(ids)
    assert digests[7].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert digests[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_short_words_are_merged_as_long_ones(strings):
    """Words that are merged side by side get the ids that the index of pairs gives them."""
    table = byte_bpe.MergeTable(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    words = [x.encode() for x in strings if x and x.encode() not in table.ranks]
    short = [x for x in words if len(x) <= byte_bpe.WIDTHS[-1]]
    assert 0 < len(short) < len(words)
    assert table.replay_rows(short, byte_bpe.WIDTHS[-1]) == table.replay_long(short)
    assert table.replay(words) == table.replay_long(words)
