import hashlib
import random
from itertools import combinations

import pytest
from texts import sentence

from fareway.llm import near_duplicates, repeated_passages
from fareway.llm.components import components


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force_groups(rows, width):
    sets = {i: shingles(text, width) for i, text in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (i, len(sets[i]), root(i), root(i) == i) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(documents, odd_rows, width):
    draw = random.Random(3)
    rows = [(i, text) for i, text in dict(odd_rows).items() if i is not None]
    for family in range(12):
        words = sentence(draw, 120).split()
        for copy in range(draw.choice([1, 2, 3, 9])):
            changed = list(words)
            for _ in range(draw.randrange(0, 9)):
                changed[draw.randrange(len(changed))] = f"n{draw.random()}"
            rows.append((100 * family + copy + 20, " ".join(changed).upper() if copy == 1 else " ".join(changed)))
    got = {r[0]: tuple(r) for r in near_duplicates.find(documents(rows), width=width).collect()}
    assert got == brute_force_groups(rows, width)


def test_a_link_to_one_member_of_a_large_group_is_found(documents):
    # A chain: each text is linked with its neighbours only, so no head reaches them all.
    draw = random.Random(4)
    words = sentence(draw, 200, 10_000).split()
    rows = []
    for i in range(60):
        rows.append((i, " ".join(words)))
        words = [*words[6:], *sentence(draw, 6, 10_000).split()]
    got = {r[0]: tuple(r) for r in near_duplicates.find(documents(rows), width=2).collect()}
    assert got == brute_force_groups(rows, 2)
    assert {r[2] for r in got.values()} == {0}


def test_near_duplicates_of_repeated_rows_and_an_empty_table(documents, odd_rows):
    got = near_duplicates.find(documents(odd_rows)).collect()
    assert len(got) == len(odd_rows) and all(r.kept for r in got)
    assert near_duplicates.find(documents([])).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 201)} | {(501, 500)}


def brute_force_cuts(rows, window):
    seen, out = set(), []
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        runs = [tuple(words[j:j + window]) for j in range(len(words) - window + 1)]
        gone = {k for j, run in enumerate(runs) if run in seen for k in range(j, j + window)}
        seen.update(runs)
        kept = [w for k, w in enumerate(words) if k not in gone]
        out.append((i, len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return out


@pytest.fixture(scope="module")
def shared_passages(odd_rows):
    draw = random.Random(6)
    passages = [sentence(draw, n, 5000) for n in (49, 50, 51, 90, 300)]
    rows = [(i, text) for i, text in dict(odd_rows).items() if i is not None]
    for i in range(20, 60):
        parts = [sentence(draw, draw.randrange(5, 80), 5000), draw.choice(passages), sentence(draw, 5, 5000)]
        rows.append((i, " ".join(draw.sample(parts, 3))))
    return [*rows, (90, rows[-1][1]), (91, "same " * 200), (92, "same " * 120), (93, passages[4]), (94, passages[0])]


def test_repeated_passages_match_brute_force(documents, shared_passages):
    got = [tuple(r) for r in repeated_passages.remove(documents(shared_passages)).collect()]
    assert sorted(got) == brute_force_cuts(shared_passages, 50)
    assert repeated_passages.remove(documents([])).count() == 0


def test_cut_texts_have_the_words_that_remain(documents, shared_passages):
    docs = documents([*shared_passages, (None, shared_passages[-1][1]), (90, shared_passages[-5][1])])
    cut = repeated_passages.cut(docs)
    assert cut.columns == docs.columns
    digest = {r[0]: r for r in brute_force_cuts(shared_passages, 50)}
    left = {r.doc_id: r for r in cut.collect() if r.doc_id is not None}
    for i, row in left.items():
        words = (row.text or "").encode().split()
        assert hashlib.sha256(b" ".join(words)).hexdigest() == digest[i][3]
        assert row.n_chars == (None if row.text is None else len(row.text))
    assert set(digest) - set(left) == {i for i, n, gone, _ in digest.values() if n and n == gone}
