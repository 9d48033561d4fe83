"""URL rules, benchmark phrases, licenses and text measures on small made-up rows."""

import re
import textwrap
from collections import Counter

from starmart.llm import decontamination, license_scan, quality_rules, url_rules

RULES = [("net", "/", "block"), ("good.net", "/en/", "allow"), ("org", "/a/b/", "block"), (None, "/", "block")]


def test_longest_url_rule_decides(spark):
    urls = [
        ("http://x.NET/", "x.net", "/", "net/", "block"),
        ("https://www.good.net/en/1?q", "www.good.net", "/en/1", "good.net/en/", "allow"),
        ("https://notgood.net/en/1", "notgood.net", "/en/1", "net/", "block"),
        ("https://a.org/a/b/c/d#x", "a.org", "/a/b/c/d", "org/a/b/", "block"),
        ("https://a.org/a/bc", "a.org", "/a/bc", None, "allow"),
        ("https://x.net", "x.net", "", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://x.net/" + "a/" * 3000, "x.net", "/" + "a/" * 3000, "net/", "block"),
    ]
    pages = spark.createDataFrame([(i, u[0], "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(tuple(r) for r in url_rules.judge_urls(pages, rules).collect())
    assert got == [(i, *u[1:]) for i, u in enumerate(urls)]
    assert {r["verdict"] for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


ITEMS = [(1, "the cat sat on the mat near an old red door again"), (2, "Short one"), (3, None), (4, "..."), (2, "the the the")]


def test_benchmark_phrases(spark):
    docs = [
        (1, "Well, THE cat sat on the mat near an old red door. Again the end", 13),
        (2, "a short-one, short one", 4),
        (3, "the cat sat on the mat near an old blue door again", 0),
        (4, "the the the the", 4),
        (5, None, 0),
    ]
    table = spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination_report(table, items).collect()}
    assert {i: r["n_hit"] for i, r in got.items()} == {1: 12, 2: 4, 3: 0, 4: 4, 5: 0}
    assert got[1]["items"] == ["1"] and got[4]["items"] == ["2"] and got[5]["n_words"] == 0
    left = decontamination.drop_contaminated(table, decontamination.contamination_report(table, items))
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 5]


def test_every_copy_of_a_leaking_document_is_found(spark):
    leak, part = ITEMS[0][1], "the cat sat on the mat near an old blue door again"
    docs = spark.createDataFrame([(1, leak), (1, leak), (2, part), (2, part), (3, leak)], "doc_id long, text string")
    report = decontamination.contamination_report(docs, spark.createDataFrame(ITEMS[:1], "item_id long, text string"))
    assert sorted((r["doc_id"], r["n_hit"]) for r in report.collect()) == [(1, 12), (1, 12), (2, 0), (2, 0), (3, 12)]
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, report).collect()] == [2, 2]


def test_rare_words_near_each_other(spark):
    docs = spark.createDataFrame(
        [(1, "alpha then gamma then beta"), (2, "alpha " + "then " * 40 + "beta gamma"), (3, "beta alpha")], "doc_id long, text string"
    )
    items = spark.createDataFrame([(7, "alpha beta gamma")], "item_id long, text string")
    found = decontamination.proximity_matches(decontamination.build_index(docs, items), span=5)
    assert {(r["doc"], r["item_id"]) for r in found.collect()} == {(1, 7)}


def test_license_phrases_and_notices(spark):
    notice = "This work, as a whole, is licensed under GNU General Public License version 3"
    rows = [(1, "x Under the MIT license; under the mit license"), (2, f"code\n{notice}"), (3, None), (4, "the license"), (5, "CC BY-NC 4.0")]
    got = {r["doc_id"]: tuple(r)[1:] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert got[2][1:6] == (0, None, None, "", "gpl-3") and 0.8 <= got[2][6] < 1
    assert got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4][5] == "" and got[5][4] == "cc-by-nc"


def labels_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["labels"] for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]


def test_notices_wrapped_over_lines(spark):
    labels, wrapped = zip(*[(t[0], "int x;\n" + "\n".join(f" * {x}" for x in textwrap.wrap(t[1], 30))) for t in license_scan.TEMPLATES])
    got = labels_of(spark, wrapped)
    assert all(label in found.split(",") for label, found in zip(labels, got))


def test_related_licenses_are_told_apart(spark):
    labels, notices = zip(*[t[:2] for t in license_scan.TEMPLATES])
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    older = notices[3].replace("version 3", "version 2")
    scattered = (" filler" * 9 + " ").join(notices[0].split())
    others = [creative.format(""), creative.format("-NonCommercial-ShareAlike"), older, notices[3].replace("General", "Lesser General"), scattered]
    short = notices[3].replace(", version 3", " v3")
    assert labels_of(spark, [*notices, *others, short]) == [*labels, *[""] * len(others), "gpl-3"]


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_measures_and_votes(spark):
    clean = " ".join(f"wörd{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)) + "."
    junk = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}%%%" for i in range(80))
    texts = [clean + f" v{i}" for i in range(20)] + [junk] * 6 + ["a b c a b c\na b c\n\na b c", None, "", " \t\n", "a\u00a0b c", "x y z " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_rules.rate_quality(docs).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {i: tuple(r[n] for n in names) for i, r in got.items()} == {i: measures(t) for i, t in enumerate(texts)}
    assert [got[i]["kept"] for i in range(27)] == [True] * 20 + [False] * 7
    assert got[31]["base_failed"]
    assert quality_rules.rate_quality(docs.limit(0)).count() == 0
