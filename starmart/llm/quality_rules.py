"""Quality filtering by rules that vote, weighed by how far they can be trusted.

Each rule looks at one property of a text and votes for it, against it, or
abstains.  Nobody labels anything: expectation-maximisation over the votes of
the whole corpus estimates how often each rule votes either way on good and on
bad texts, and with it the probability that a text is good.  One odd property
so does not reject a text, as it would if all rules had to pass.

Texts enter the estimation as counts of vote patterns, at most three to the
power of the number of rules, whatever the size of the corpus.

Defined cases: a null text has no words; a text without words gets no votes on
ratios; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import RunTables
from starmart.llm.words import SPACES, spaced_words

SYMBOLS = r"[#*$%&|<>]"
PLAIN_WORD = r"(?<!\S)[\p{L}'’-]+[.,;:!?]?(?!\S)"

#: name: (measure, good up to, bad from).  Between the two a rule abstains.
RULES = {
    "symbols": ("n_symbols / word_chars", 0.02, 0.08),
    "odd_words": ("1 - n_plain_words / n_words", 0.15, 0.35),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, 0.3),
    "repeated_phrases": ("n_repeat_words / n_words", 0.1, 0.3),
    "capitals": ("n_capitals / word_chars", 0.15, 0.4),
    "exclamations": ("n_exclamations / n_words", 0.1, 0.3),
    "same_words": ("1 - n_distinct_words / n_words", 0.7, 0.85),
}
MIN_WORDS, MAX_REPEAT_SHARE = 50, 0.5
START_PRIOR, SMOOTHING, TOLERANCE = 0.8, 1.0, 1e-6
#: First guess of how often a rule that does not abstain votes against a text: hardly
#: ever if it is good, and not always if it is bad, which seldom has all faults.
START_ON_GOOD, START_ON_BAD = 0.01, 0.3


def _words_in_repeats(words: str) -> str:
    """SQL for the number of words inside three-word windows that occur twice or more.

    Windows are sorted by hash, so equal ones are neighbours and the cost stays
    near the text's length however often a phrase repeats.
    """
    windows = f"transform(sequence(0, size({words}) - 3), i -> xxhash64({words}[i], {words}[i + 1], {words}[i + 2]))"
    return f"""case when size({words}) < 4 then 0L else
        aggregate(array({windows}), 0L, (none, w) -> case when size(array_distinct(w)) = size(w) then 0L else
            aggregate(array(array_sort(transform(w, (h, i) -> struct(h, i)))), 0L, (none2, s) ->
                aggregate(
                    array_sort(transform(
                        filter(s, (x, k) -> (k > 0 and s[greatest(k - 1, 0)].h = x.h) or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].h = x.h)),
                        x -> x.i)),
                    struct(0L as n, 0 as upto),
                    (a, i) -> struct(a.n + i + 3 - greatest(a.upto, i) as n, i + 3 as upto),
                    a -> a.n))
        end) end"""


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of words, symbols, repeats and capitals of every whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(
        F.col(id_col).alias("doc_id"),
        text.alias("text"),
        spaced_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x09-\x0D\x20]"))).alias("lines"),
    )
    return read.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_words_in_repeats("words")).alias("n_repeat_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.regexp_count("text", F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
    )


def _vote(measure: str, good: float, bad: float) -> Column:
    """1 for a good text, -1 for a bad one, 0 to abstain."""
    value = F.expr(f"case when n_words > 0 then {measure} end")
    return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)


def _log_odds(params: dict) -> Column:
    """Log odds of a good text given its votes; who abstains says nothing."""
    total = F.lit(math.log(params["prior"] / (1 - params["prior"])))
    for name, (good, bad) in params["against"].items():
        total = total + F.when(F.col(name) == -1, math.log(good / bad)).when(
            F.col(name) == 1, math.log((1 - good) / (1 - bad))
        ).otherwise(0.0)
    return total


def estimate_rates(patterns: DataFrame, names: list[str], rounds: int = 100) -> dict:
    """Share of good texts, and how often each rule votes against good and against bad ones.

    ``patterns`` has one row per combination of votes and its number of texts, ``n``.
    """
    params = {"prior": START_PRIOR, "against": {name: (START_ON_GOOD, START_ON_BAD) for name in names}}
    for _ in range(rounds):
        good = F.col("n") / (1 + F.exp(-_log_odds(params)))
        sums = [F.sum("n").alias("n"), F.sum(good).alias("good")]
        for name in names:
            for what, votes in (("against", F.col(name) == -1), ("voted", F.col(name) != 0)):
                sums.append(F.sum(F.when(votes, good).otherwise(0.0)).alias(f"good_{what}_{name}"))
                sums.append(F.sum(F.when(votes, F.col("n")).otherwise(0)).alias(f"all_{what}_{name}"))
        row = patterns.agg(*sums).first()
        if not row["n"]:
            return params
        against = {}
        for name in names:
            on_good = (row[f"good_against_{name}"] + SMOOTHING) / (row[f"good_voted_{name}"] + 2 * SMOOTHING)
            bad_against = row[f"all_against_{name}"] - row[f"good_against_{name}"]
            bad_voted = row[f"all_voted_{name}"] - row[f"good_voted_{name}"]
            against[name] = (on_good, (bad_against + SMOOTHING) / (bad_voted + 2 * SMOOTHING))
        prior = (row["good"] + SMOOTHING) / (row["n"] + 2 * SMOOTHING)
        moved = abs(prior - params["prior"])
        params = {"prior": prior, "against": against}
        if moved < TOLERANCE:
            break
    return params


def rate_quality(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, votes, ``good_probability`` and ``kept`` for every document.

    Texts of under 50 words, or with over half of their words in repeated
    phrases, fail outright; the votes decide on the rest.
    """
    tables = RunTables(docs.sparkSession, "quality-rules")
    votes = [_vote(*rule).alias(f"vote_{name}") for name, rule in RULES.items()]
    names = [f"vote_{name}" for name in RULES]
    voted = tables.keep(measure_texts(docs, id_col, text_col).select("*", *votes), "votes")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words"))
    patterns = tables.keep(voted.where(~failed).groupBy(*names).agg(F.count("*").alias("n")), "patterns")
    params = estimate_rates(patterns, names)
    return (
        voted.withColumn("good_probability", 1 / (1 + F.exp(-_log_odds(params))))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold))
    )
