"""Group the spelling variants of words.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Candidates come from asymmetric chunks.  The shorter word is cut into two
disjoint halves; one edit leaves one of them as it is.  The changed half is cut in two
again, and again one part stays.  What stays, with its place, is the word's key: it has
one for each quarter that the edit may lie in.  The other word offers the strings that
stand at these places, moved by one behind the edit if it is longer.  Words that agree
in a key differ in one quarter at most, so even the commonest beginnings and endings
give short candidate lists, and each candidate is then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import RunTables
from starmart.llm.words import ascii_lower

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 6, 5, 5


def words_of(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters of ``min_length`` or more, A-Z in lower case."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _keys(length: Column, shift: int) -> Column:
    """Keys of ``word`` as a partner of words of ``length``: the quarter left out, and the rest."""
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    cuts = [c.cast("int") for c in cuts]
    word = F.col("word")
    return F.array(*[
        F.struct(
            length.cast("int").alias("length"),
            F.lit(k).alias("quarter"),
            F.concat(word.substr(F.lit(1), cuts[k]), F.lit("\x00"), word.substr(cuts[k + 1] + (1 + shift), length)).alias("rest"),
        )
        for k in range(4)
    ])


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of ``counts (word, n)`` at one edit, each in both directions, with both counts."""
    length = F.char_length("word")
    cut = counts.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_keys(length, 0)).alias("key"))
    grams = counts.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"),
        F.explode(F.concat(_keys(length, 0), _keys(length - 1, 1))).alias("key"),
    )
    same_length = F.char_length("a") == F.char_length("b")
    pairs = (
        cut.select("a", "a_n", "key.*").join(grams.select("b", "b_n", "key.*"), ["length", "quarter", "rest"])
        .where((~same_length | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
        .select("a", "a_n", "b", "b_n").distinct()
    )
    back = pairs.select("b", "b_n", "a", "a_n")
    return pairs.union(back).toDF("word", "n", "near", "near_n")


def _follow(forms: DataFrame, tables: RunTables) -> DataFrame:
    """``(word, root)``: where the forms of ``forms (word, form)`` end; each round doubles the steps."""
    now = tables.keep(forms.toDF("word", "root"), "roots")
    while True:
        ahead = now.toDF("next", "after")
        if now.join(ahead, F.col("root") == F.col("next"), "left_semi").isEmpty():
            return now
        step = now.join(ahead, F.col("root") == F.col("next"), "left")
        now = tables.keep(step.select("word", F.coalesce("after", "root").alias("root")), "roots")


def spelling_groups(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO
) -> DataFrame:
    """Usual form and root of every word among ``words (word)``, one row per occurrence.

    Takes distinct words of at least ``min_length`` characters and ``min_count``
    occurrences.  Returns ``word, form, root, n, n_near, form_n``: ``form`` is the most
    frequent near word (ties: the first in code-point order) if it is ``min_ratio`` times as
    frequent as the word, else null; ``root`` is where the forms lead, the word itself
    without a form.  Frequencies grow along the way, so it always ends.

    Null words are left out; an empty table gives no rows; other columns are ignored.
    """
    tables = RunTables(words.sparkSession, "spelling")
    counts = tables.keep(
        words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count),
        "counts",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = (-F.col("best.minus_n")) >= min_ratio * F.col("n")
    rated = tables.keep(
        counts.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _follow(rated.where(F.col("form").isNotNull()).select("word", "form"), tables)
    return rated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
