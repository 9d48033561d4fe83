"""Source mixing, spelling variants and periodic runs against brute force over made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import periodic_runs, source_mix, spelling_groups


# ------------------------------------------------------------------ periodic runs


def runs_by_hand(words, least=12):
    """Check every stretch at every period."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = q
        while i < n:
            if words[i] != words[i - q]:
                i += 1
                continue
            first = i
            while i < n and words[i] == words[i - q]:
                i += 1
            if i - first + q >= max(least, 2 * q):
                found.setdefault((first - q, i - first + q), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_every_stretch_checked():
    rng = random.Random(4)
    cases = [[], list("a" * 11), list("a" * 12), list("ab" * 300), list(("a" * 30 + "b") * 9), list(("abab" * 4 + "a") * 6)]
    for _ in range(400):
        words = [rng.choice("abc") for _ in range(rng.randrange(1, 30))]
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words))
            words = words[:start] + words[start:] * rng.randrange(1, 5) + [rng.choice("abcd") for _ in range(rng.randrange(12))]
            words = words[:400]
        cases.append(words)
    for words in cases:
        assert periodic_runs.find_runs(words) == runs_by_hand(words), words


def test_runs_are_cut_to_their_first_period(spark):
    phrase = "one two three four five six"
    rows = [(1, f"start {phrase}\n{phrase} \t{phrase} end", 7), (2, None, 7), (None, "", 7), (4, "é " * 20, 7), (4, "é " * 20, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = periodic_runs.periodic_runs(docs).collect()
    assert [[tuple(r) for r in g["runs"]] for g in got] == [[(1, 18, 6)], [], [], [(0, 20, 1)], [(0, 20, 1)]]
    assert [g["collapsed"] for g in got] == [f"start {phrase} end", "", "", "é", "é"]
    report = periodic_runs.run_report(periodic_runs.periodic_runs(docs)).collect()
    assert [(r["n_runs"], r["start"], r["exponent_milli"]) for r in report] == [(1, 1, 3000), (0, None, None), (0, None, None), (1, 0, 20000), (1, 0, 20000)]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


# ------------------------------------------------------------------ spelling variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_groups_equal_all_pairs(spark):
    rng = random.Random(9)
    words = {"".join(rng.choice("aeé") for _ in range(rng.randrange(5, 9))): rng.choice([1, 4, 5, 6, 30, 200]) for _ in range(150)}
    words |= {"receive": 900, "recieve": 5, "receve": 30, "recve": 50, "receivee": 5}
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)]
    got = spelling_groups.spelling_groups(spark.createDataFrame(rows, "word string, n int"))
    kept = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    want = {}
    for w, n in kept.items():
        near = sorted((-m, v) for v, m in kept.items() if one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        want[w] = (form, n, len(near), kept.get(form))
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"]) for r in got.collect()} == want
    for r in got.collect():
        root = r["word"]
        while want[root][0]:
            root = want[root][0]
        assert r["root"] == root


def test_words_keep_accents_and_length(spark):
    docs = spark.createDataFrame([(1, "Éclairs GRANDES short naïveté2x"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling_groups.words_of(docs).collect()] == [(1, "Éclairs"), (1, "grandes"), (1, "naïveté")]
    assert spelling_groups.spelling_groups(spelling_groups.words_of(docs.limit(0))).count() == 0


# ------------------------------------------------------------------ source mixing


def targets_by_hand(sizes, weights=(5, 2, 1)):
    """Share by weight, stop the sources above twice their size, share again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(order)
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in free}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= full
    return target


@pytest.fixture(scope="module")
def mixed_docs(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 40, 900])), rng.choice(["a", "b", "c", "d", "é", "hot", "hot", "hot", None]), 5) for i in range(700)]
    rows += [(None, "no id here", "a", 5), (3, None, "b", 5), (7, "twice the same", "z", 5), (7, "twice the same", "z", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)


@pytest.mark.parametrize("shard_words", [1 << 17, 5000])
def test_mix_meets_its_targets(spark, mixed_docs, monkeypatch, shard_words):
    monkeypatch.setattr(source_mix, "SHARD_WORDS", shard_words)
    got = source_mix.mix_sources(mixed_docs).collect()
    assert len(got) == mixed_docs.count()
    sizes, taken = {}, {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    want = targets_by_hand(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    for s, n in taken.items():
        assert abs(n - want[s]) <= 4 * source_mix.BLOCK_WORDS
    again = source_mix.mix_sources(mixed_docs.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mixed_texts_hold_the_words_taken(spark, mixed_docs):
    mix = source_mix.mix_sources(mixed_docs)
    texts = source_mix.mixed_texts(mixed_docs, mix)
    assert texts.columns == mixed_docs.columns
    count = F.sum(source_mix.n_words(F.col("text")))
    assert texts.groupBy("source").agg(count).orderBy("source").collect() == [
        tuple(r) for r in mix.where("taken > 0").groupBy("source").agg(F.sum("taken")).orderBy("source").collect()
    ]


def test_mix_of_nothing(spark, mixed_docs):
    assert source_mix.mix_sources(mixed_docs.limit(0)).count() == 0
    empty = source_mix.mix_sources(mixed_docs.where("text = ''"))
    assert {r["taken"] for r in empty.collect()} == {0}


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(1)
    rows = [(g, p, float(rng.choice([0, 3, 10, 500, 7000])), rng.choice([2, 10**6]), 40 + 9 * g) for g in range(8) for p in range(6)]
    got = source_mix.apportion(spark.createDataFrame(rows, "g int, party int, votes double, most long, seats long"), ["g"]).collect()
    for g in range(8):
        party = {p: (v, m) for h, p, v, m, _ in rows if h == g}
        held = dict.fromkeys(party, 0)
        for _ in range(40 + 9 * g):
            open_ones = [p for p in party if held[p] < party[p][1] and party[p][0]]
            if not open_ones:
                break
            held[max(open_ones, key=lambda p: (party[p][0] / (2 * held[p] + 1), -p))] += 1
        if sum(held.values()) == 40 + 9 * g and all(m > 2 for _, m in party.values()):
            assert {r["party"]: r["quota"] for r in got if r["g"] == g} == held
