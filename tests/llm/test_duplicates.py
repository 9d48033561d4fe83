"""Duplicate removal against brute force over small made-up texts."""

import random

import pytest

from starmart.llm import line_dedup, simhash, substring_dedup
from starmart.llm.storage import RunTables
from tests.helpers import planned

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("bel", "dor", "fen", "gil", "has", "jun", "köl", "最")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [sentence(rng, 60) for _ in range(12)]
    near = [b.replace(b.split()[k], "changed", 1) for k, b in enumerate(base)]
    common = sentence(rng, 15)
    mixed = [f"{sentence(rng, 9)}\n{common}\n{sentence(rng, 8)}" for _ in range(6)]
    return [*base, *near, *mixed, base[0], base[0], None, "", " \n\t", "one two", "x" * 130, "y" * 20 + "x" * 60, "of " * 3000]


def table(spark, texts):
    rows = [(i, t, "kept as it is") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)


@pytest.mark.parametrize("crowd", [512, 2])
def test_simhash_groups_equal_all_pairs(spark, texts, crowd):
    prints = [simhash.fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    got = {r["doc_id"]: (r["fp"], r["component_id"]) for r in simhash.simhash_groups(table(spark, texts), crowd=crowd).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}


@pytest.mark.parametrize("crowd", [512, 2])
def test_no_machine_gets_all_keys_or_points_of_the_fingerprints(spark, crowd):
    """A few stored fingerprints look small, but each has 35 keys and 2,081 points around it."""
    tables = RunTables(spark, "test-links")
    prints = tables.keep(spark.range(200).selectExpr("id as fp", "id as node"), "prints")
    plan = planned(simhash.similar_links(prints, 4, crowd, tables))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_one_document_of_each_group_stays(spark, texts):
    docs = table(spark, texts)
    kept = simhash.keep_one_per_group(docs, simhash.simhash_groups(docs))
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns
    assert 0 in ids and not ids & {30, 31}  # exact copies of the first text
    unnamed = docs.limit(2).selectExpr("bigint(null) as doc_id", "text", "component_id")
    docs = docs.unionByName(unnamed)
    assert simhash.keep_one_per_group(docs, simhash.simhash_groups(docs)).where("doc_id is null").count() == 2


def cut_by_hand(texts):
    first, out = {}, []
    for i, t in enumerate(texts):
        data = (t or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_strings_of_earlier_documents_are_cut(spark, texts):
    got = substring_dedup.cut_repeated_strings(table(spark, texts)).collect()
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got) == cut_by_hand(texts)


def test_repeated_and_nearly_repeated_lines_are_cut(spark):
    rng = random.Random(8)
    long_line = " ".join(f"{a}{b}" for a in rng.sample(WORDS, 40) for b in ("", "ing", "s", "ed", "er", "un"))
    typo = long_line[:200] + long_line[201:]
    rows = [
        (1, f"{long_line}\n--\nfirst own line", "a"),
        (2, f"second own line\n--\n{long_line.upper()}!", "b"),
        (3, typo, "c"),
        (4, None, "d"),
        (5, "", None),
        (6, "first own line\nfirst own line\nlast", "f"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line_no string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {
        1: (f"{long_line}\n--\nfirst own line", 0),
        2: ("second own line\n--", 1),
        3: ("", 1),
        4: (None, 0),
        5: ("", 0),
        6: ("last", 2),
    }


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(docs).count() == 0
    assert substring_dedup.cut_repeated_strings(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0


def test_near_copies_of_a_line_leave_the_first(spark):
    rng = random.Random(5)
    line = [w + str(i) for i, w in enumerate(sentence(rng, 120).split())]  # made-up words, all different
    copies = [" ".join([*line[:k], "changed", *line[k + 1 :]]) for k in range(0, 120, 4)]
    other = " ".join(reversed(line))  # the same words, but another order
    docs = table(spark, [" ".join(line), *copies, other, "Two  words!", "two words", "...", "...", None, ""])
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    n = len(copies)
    assert left[0] == " ".join(line) and left[n + 1] == other
    assert all(left[i] == "" for i in range(1, n + 1))
    assert [left[n + i] for i in range(2, 8)] == ["Two  words!", "", "...", "...", None, ""]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_short_lines_equal_all_pairs(spark):
    rng = random.Random(11)
    lines = []
    for n in [4, 5, 9, 10, 14, 20, 27, 35, 50] * 4:
        line = sentence(rng, n).split()
        lines.append(line)
        for changes in (n // 5, n // 5 + 1):
            copy = list(line)
            for _ in range(changes):
                k = rng.randrange(len(copy))
                copy[k : k + rng.choice([0, 1, 1])] = rng.choice([[], ["changed"], ["changed"]])
            lines.append(copy)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if edits(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, [" ".join(x) for x in lines])).collect()}
    assert {i for i, t in left.items() if t} == set(group)


def test_line_counts_replace_columns_of_their_name(spark):
    docs = spark.createDataFrame([(1, "one two\none two", "x"), (2, None, "y")], "doc_id long, text string, N_Lines string")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert {tuple(r) for r in got.collect()} == {(1, "one two", 2, 1), (2, None, 0, 0)}
