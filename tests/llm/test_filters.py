import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from texts import sentence

from fareway.llm import decontamination, hilbert_shards, language_id, quality_rules, site_quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def base_rules(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_rules_measure_and_drop_noise(documents, odd_rows, labels):
    draw = random.Random(7)
    rows = [(i, text) for i, text in odd_rows if i != 5]
    rows += [(i, sentence(draw, 60) + "\nagain and again\n" * draw.randrange(3)) for i in range(20, 80)]
    noise = [(i, " ".join(w + "&&%%" for w in sentence(draw, 60).split())) for i in range(80, 90)]
    rows += [*noise, (90, "one two three four five six seven eight " * 4 + sentence(draw, 40))]
    got = quality_rules.judge(documents(rows), labels([(i, int(i < 80), 0) for i in range(20, 90)])).collect()
    assert sorted((tuple(r)[:7] for r in got), key=str) == sorted(((i, *base_rules(t)) for i, t in rows), key=str)
    kept = {r.doc_id for r in got if r.kept}
    assert kept >= set(range(20, 80)) and not kept & set(range(80, 90))
    assert quality_rules.judge(documents([]), labels([])).count() == 0


def test_all_trusted_documents_count(spark):
    # Each of 60 documents has letters of its own, among many common ones; all are labelled good.
    draw = random.Random(14)
    own = [(i, " ".join("".join(chr(0x4E00 + 100 * i + draw.randrange(3)) for _ in range(4)) for _ in range(60)))
           for i in range(60)]
    common = spark.range(100, 40_100).selectExpr("id AS doc_id", "'the same few common words' AS text")
    docs = spark.createDataFrame(own, "doc_id long, text string").unionAll(common)
    got = quality_rules.judge(docs, docs.selectExpr("doc_id", "1 AS quality")).where("doc_id < 60").collect()
    assert len(got) == 60 and all(r.kept for r in got)


def slots_of(texts):
    ends, slots = toxicity.terms(pa.array(texts))
    return [slots[at:to] for at, to in zip(ends, ends[1:])]


def test_outer_punctuation_is_no_part_of_a_term():
    plain = slots_of(["idiot"])[0].tolist()
    for text in ("*****idiot*****", '"(Idiot)...!!!"', "-- idiot ?????????", "idiot idiot IDIOT"):
        assert slots_of([text])[0].tolist() == plain
    assert [len(x) for x in slots_of([None, "", "*** !", "a", "..a.."])] == [0, 0, 0, 1, 1]


def test_the_machine_learns_a_pair_whose_members_tell_nothing_alone():
    # Made-up texts with label 1 only if both or neither of two words are there: no sum of weights can tell.
    draw = random.Random(0)
    texts, wanted = [], []
    for _ in range(4000):
        group, insult = draw.random() < 0.5, draw.random() < 0.5
        wanted.append(float(group == insult))
        texts.append(" ".join(["group"] * group + ["rude"] * insult + [f"w{draw.randrange(40)}" for _ in range(4)]))
    machine = toxicity.FactorizationMachine.fit(slots_of(texts[:3000]), np.array(wanted[:3000]), epochs=25)
    found = machine.score(*toxicity.terms(pa.array(texts[3000:]))) >= 0.5
    assert (found == np.array(wanted[3000:])).mean() > 0.9


def test_scores_follow_the_formula_of_a_factorization_machine():
    machine = toxicity.FactorizationMachine.fit(slots_of(["a b", "c d e", "a c", ""] * 5), np.array([1.0, 0, 1, 0] * 5))
    row = slots_of(["a c e zz"])[0]
    x, v = machine.strength[row], machine.vectors[row]
    margin = machine.bias + x @ machine.weights[row] + sum(
        x[i] * x[j] * (v[i] @ v[j]) for i in range(len(row)) for j in range(i))
    assert abs(machine.score(*toxicity.terms(pa.array(["a c e zz"])))[0] - 1 / (1 + np.exp(-margin))) < 1e-6


def test_toxicity_on_held_out_documents(documents, odd_rows, labels):
    draw = random.Random(8)
    rows, truth = [], {}
    for i in range(100, 700):
        words = sentence(draw, 40).split()
        truth[i] = int(i % 4 == 0)
        words[5] = "Rude!" if truth[i] else "kind"  # a made-up insult
        rows.append((i, " ".join(words)))
    known = labels([(i, 1, y) for i, y in truth.items()])
    got = toxicity.score(documents([*rows, *odd_rows]), known, where=known["doc_id"] < 500).collect()
    assert len(got) == len(rows) + len(odd_rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == truth[r.doc_id] for r in got if (r.doc_id or 0) >= 500)
    assert toxicity.score(documents([]), labels([])).count() == 0


def test_languages(documents, odd_rows):
    draw = random.Random(9)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "lich"]}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(40))
    known = documents([(i, text("aa")) for i in range(100, 130)], lang="aa").unionAll(
        documents([(i, text("bb")) for i in range(200, 230)], lang="bb")).unionAll(documents(odd_rows, lang=None))
    got = {r.doc_id: r for r in language_id.identify(known, known["doc_id"] % 3 != 0).collect()}
    assert all(got[i].lang_pred == ("aa" if i < 200 else "bb") for i in got if i and i >= 100)
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[1].score == 0
    assert language_id.identify(documents([])).count() == 0


def plain_closeness(text, profile, size=language_id.PROFILE):
    """Out-of-place distance of a text to one profile, n-gram by n-gram."""
    _, found = language_id.grams(pa.array([text]))
    counts = Counter(found.tolist())
    ranked = sorted(counts, key=lambda gram: (-counts[gram], gram))[:size]
    places = {gram: place for place, gram in enumerate(profile.tolist())}
    away = [min(abs(places[gram] - i), size) if gram in places else size for i, gram in enumerate(ranked)]
    return 1 - sum(away) / (size * len(ranked))


def test_closeness_is_the_out_of_place_distance(documents):
    draw = random.Random(12)
    known = documents([(i, sentence(draw, 30)) for i in range(20)], lang="aa").unionAll(
        documents([(i, "sie lief über den See und sang") for i in range(20, 30)], lang="bb"))
    profiles = language_id.learn(known)
    texts = ["w1 w2 w33", "über den See", "ж", "a", sentence(draw, 500), "1 2"]
    names, scores = language_id.Profiles(profiles).predict(pa.array(texts))
    for text, name, score in zip(texts[:-1], names, scores):
        want = {lang: plain_closeness(text, profile) for lang, profile in profiles.items()}
        assert name == max(sorted(want), key=want.get) and abs(score - want[name]) < 1e-12
    assert scores[2] == 0 and names[-1] == "und"  # nothing of the third text is in a profile


def test_every_mask_set_finds_two_replaced_words():
    for a in range(12):
        for b in range(12):
            same = [i not in (a, b) for i in range(12)]
            assert any(all(same[at + i] for i, c in enumerate(mask) if c == "1")
                       for mask in decontamination.MASKS for at in range(12 - len(mask) + 1))


@pytest.mark.parametrize("size, replaced", [(15, 3), (20, 4)])
def test_masks_find_longer_runs_with_a_fifth_replaced(size, replaced):
    for gone in itertools.combinations(range(size), replaced):
        assert any(all(at + i not in gone for i, c in enumerate(mask) if c == "1")
                   for mask in decontamination.MASKS for at in range(size - len(mask) + 1))


def test_leaks_are_found_wherever_one_or_two_words_are_replaced():
    draw = random.Random(13)
    for size in range(12, 21):
        item = sentence(draw, size, 10_000).split()
        places = [*itertools.combinations(range(size), 1), *itertools.combinations(range(size), 2)]
        texts = [" ".join(["before", *("other" if i in gone else w for i, w in enumerate(item)), "after"])
                 for gone in places]
        got = list(decontamination.SeedIndex([[1]], [" ".join(item)]).leaks(pa.array(texts)))
        assert sorted(got) == [(i, 0, 1, size, size - len(gone)) for i, gone in enumerate(places)]


def test_the_longest_run_with_enough_equal_words():
    draw = np.random.default_rng(1)
    for _ in range(300):
        equal = draw.random(draw.integers(0, 30)) < 0.7
        runs = [(a, b) for a in range(len(equal)) for b in range(a + 1, len(equal) + 1)
                if 5 * equal[a:b].sum() >= 4 * (b - a)]
        start, end = decontamination.longest(equal)
        assert end - start == max((b - a for a, b in runs), default=0)
        assert start == end or (start, end) in runs
    assert decontamination.longest(np.arange(40) % 5 != 4) == (0, 40)


@pytest.mark.parametrize("block", [decontamination.BLOCK_BYTES, 100])
def test_leaks_are_found_with_words_replaced(spark, documents, odd_rows, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    draw = random.Random(10)
    items = [(i, sentence(draw, 30, 10_000)) for i in range(8)]
    benchmark = spark.createDataFrame([*items, (50, items[0][1]), (51, None), (52, "too short")],
                                      "item_id long, text string")
    rows = [*odd_rows, *((i, sentence(draw, 100, 10_000)) for i in range(20, 40))]
    for i, text in items:
        words = text.split()
        for at in draw.sample(range(30), 3):
            words[at] = "other"
        rows.append((100 + i, " ".join([sentence(draw, 10 * i), *words, sentence(draw, 5)]).upper()))
    got = decontamination.find_leaks(documents(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted([*((100 + i, i) for i in range(8)), (100, 50)])
    assert all(abs(r.first_word - 10 * (r.doc_id - 100)) < 12 and r.n_equal >= 0.8 * r.n_words for r in got)
    assert decontamination.find_leaks(documents([]), benchmark).count() == 0


def test_short_items_are_found_whole_and_under_every_id(spark, documents):
    benchmark = spark.createDataFrame(
        [(1, "who wrote it"), (2, "who wrote it"), (2, "who wrote it"), (3, "Who  wrote IT"), (4, "it"), (5, " "),
         (6, "a b c d e f g h i j k"), (None, "no id")], "item_id long, text string")
    rows = [(10, "so who wrote it and who wrote it"), (11, "who wrote"), (12, "it then"), (13, "no id"),
            (14, "x a b c d e f g h i j k"), (15, "a b c d e other g h i j k"), (16, None)]
    got = [tuple(r) for r in decontamination.find_leaks(documents(rows), benchmark).collect()]
    assert sorted(got, key=str) == sorted(
        [*((10, i, 1, 3, 3) for i in (1, 2, 3)), (10, 4, 3, 1, 1), (12, 4, 0, 1, 1), (13, None, 0, 2, 2),
         (14, 6, 1, 11, 11)], key=str)


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    index = hilbert_shards.curve(3, 4)
    assert sorted(index) == list(range(16 ** 3))
    at = np.argsort(index)
    steps = np.abs(np.diff(np.stack([at // 256, at // 16 % 16, at % 16]), axis=1)).sum(axis=0)
    assert (steps == 1).all()


def test_shards_are_equal_and_numbered_without_gaps(documents, odd_rows):
    rows = [*odd_rows, *((i, "t" * (i % 50)) for i in range(20, 200))]
    docs = documents(rows[:90], source="a").unionAll(documents(rows[90:], source="b"))
    got = hilbert_shards.shard(docs, 8).toPandas()
    assert len(got) == len(rows)
    slots = got.groupby("shard")["slot"].apply(sorted)
    assert all(x == list(range(len(x))) for x in slots) and len(slots) == 8
    assert slots.map(len).max() - slots.map(len).min() <= 1
    assert hilbert_shards.shard(documents([])).count() == 0


def test_a_shared_beginning_of_sources_changes_nothing(documents):
    rows = [(i, "t" * (i % 50)) for i in range(320)]
    docs = documents(rows).withColumn("source", F.format_string("%02d", F.col("doc_id") % 16))
    long = docs.withColumn("source", F.concat(F.lit("https://www.example.org/"), "source"))
    short, got = ({r.doc_id: r.curve for r in hilbert_shards.shard(d, columns=("source",)).collect()}
                  for d in (docs, long))
    assert got == short and len(set(got.values())) == 15
    assert all(got[i] == got[i % 16] for i in got)


def test_sparse_places_say_little_and_noise_goes(documents, odd_rows, labels):
    draw = random.Random(11)
    good = [(i, sentence(draw, 80)) for i in range(100, 300)]
    bad = [(i, " ".join(w + "###" for w in sentence(draw, 80).split())) for i in range(300, 400)]
    docs = documents(good, source="good").unionAll(documents(bad, source="bad")).unionAll(
        documents([(400, sentence(draw, 80))], source="rare")).unionAll(documents(odd_rows, source=None))
    known = labels([(i, int(i < 300), 0) for i in range(100, 400)])
    got = {r.doc_id: r for r in site_quality.classify(docs, known).collect()}
    assert len(got) == 401 - 100 + len({i for i, _ in odd_rows})
    assert all(got[i].kept == (i < 300) for i in range(100, 400)) and got[400].kept
    assert got[300].site_rate < got[400].site_rate < got[100].site_rate
    assert site_quality.classify(documents([]), known).count() == 0


def test_evidence_of_a_null_text_is_that_of_an_empty_one():
    rows = site_quality.evidence(pa.array([None, "", "a b"]))
    assert (rows[0] == rows[1]).all() and (rows[0] != rows[2]).any()


def plain_prior_weight(places):
    """Weight of the wider rate from (good, n, wider rate) of each place."""
    total = more = 0
    for good, n, wider in places:
        rate = min(max(wider, 0.02), 0.98)
        total += (good - n * rate) ** 2 / (n * rate * (1 - rate))
        more += n - 1
    alike = (total - len(places)) / more
    return min(max(1 / alike - 1, 2), 2000) if alike > 0 else 2000


def test_quality_scores_equal_the_plain_formula(documents, labels):
    draw = random.Random(21)
    rows, docs = [], None
    for site, share in (("a", 0.9), ("b", 0.2), ("c", 0.5), ("rare", 0.5)):
        for lang in ("en", "de"):
            own = [(len(rows) + i, " ".join(w + "#%" * (draw.random() > share) for w in sentence(draw, 30).split()))
                   for i in range(3 if site == "rare" else 40)]
            rows += [(i, site, lang) for i, _ in own]
            part = documents(own, lang=lang, source=site)
            docs = part if docs is None else docs.unionAll(part)
    known = labels([(i, int(draw.random() < 0.7), 0) for i, _, _ in rows])
    got = {r.doc_id: r for r in site_quality.classify(docs, known).collect()}

    good = lambda ids: sum(got[i].text_score for i in ids)
    ids = lambda *place: [i for i, *at in rows if at[:len(place)] == list(place)]
    corpus = good(ids()) / len(rows)
    sites = sorted({s for _, s, _ in rows})
    weight = plain_prior_weight([(good(ids(s)), len(ids(s)), corpus) for s in sites])
    site_rate = {s: (good(ids(s)) + weight * corpus) / (len(ids(s)) + weight) for s in sites}
    sections = [(s, lang) for s in sites for lang in ("en", "de")]
    inner = plain_prior_weight([(good(ids(*x)), len(ids(*x)), site_rate[x[0]]) for x in sections])
    base = np.mean([r.quality for r in known.collect()])
    odds = lambda p: np.log(p / (1 - p))
    for i, site, lang in rows:
        rate = (good(ids(site, lang)) + inner * site_rate[site]) / (len(ids(site, lang)) + inner)
        margin = odds(min(max(got[i].text_score, 1e-9), 1 - 1e-9)) - odds(base) + odds(min(max(rate, 0.02), 0.98))
        assert abs(got[i].score - 1 / (1 + np.exp(-margin))) < 1e-9
        assert got[i].kept == (got[i].score >= 0.5)


def test_labels_that_tell_nothing_apart(documents, odd_rows, labels):
    docs = documents(odd_rows)
    for known, kept in (([], True), ([(1, 1, 0), (4, 1, 0)], True), ([(1, 0, 0), (4, 0, 0)], False), ([(1, None, 0)], True)):
        got = site_quality.classify(docs, labels(known)).collect()
        assert len(got) == len(odd_rows) and {r.kept for r in got} == {kept}


def test_shards_carry_size_and_checksum_of_each_text(documents, odd_rows):
    got = hilbert_shards.shard(documents(odd_rows), shards=3).collect()
    want = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in odd_rows]
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in got), key=str) == sorted(want, key=str)
    slots = [sorted(r.slot for r in got if r.shard == shard) for shard in range(3)]
    assert [s == list(range(len(s))) for s in slots] == [True] * 3 and {len(s) for s in slots} <= {4, 5}
