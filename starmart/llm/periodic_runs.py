"""Find stretches of a text in which a sequence of words repeats itself.

A run is a stretch of consecutive words with smallest period q, at least twice as long
as q and at least ``min_words`` long, that cannot be extended.  Texts are read word by
word.  Every earlier occurrence of the present word keeps the match at its distance (lag)
going, and a match that ends after enough words is a run.

Two facts keep the lags few.  A run of at least twelve words matches its lag for six words
or more, so what recurs is looked up as seeds of six words, and texts without a repeated
seed are done.  And once a lag has matched for a whole period, the earlier occurrences
within that stretch lie at its multiples and tell nothing new, so they are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
RUN_TYPE = "array<struct<start: long, length: long, period: long>>"


def _seeds(words: list, width: int) -> np.ndarray:
    """A number for the ``width`` words from each place on; -1 where no other place has the same."""
    numbers = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    joined, covered = ids, 1
    while covered < width:
        step = min(covered, width - covered)
        pairs = joined[: len(ids) - covered - step + 1] * len(ids) + joined[step:]
        _, joined, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        covered += step
    return np.where(counts[joined] > 1, joined, -1)


def find_runs(words: list, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words``, by start, then period."""
    width = min_words // 2
    if len(words) < min_words:
        return []
    seeds = _seeds(words, width)
    if seeds.max() < 0:
        return []
    places, active, ended = {}, {}, {}
    for i, seed in enumerate([*seeds.tolist(), -1]):
        going = {}
        if seed >= 0:
            earlier = places.setdefault(seed, [])
            k = nearest = len(earlier) - 1
            while k >= 0:
                lag = i - earlier[k]
                first = going[lag] = active.pop(lag, i)
                if k == nearest and i - first >= lag:
                    k -= (i - first) // lag
                k -= 1
            earlier.append(i)
        for lag, first in active.items():
            matched = i - first + width - 1
            if matched >= max(lag, min_words - lag):
                stretch = first - lag, matched + lag
                ended[stretch] = min(lag, ended.get(stretch, lag))
        active = going
    return sorted((start, length, period) for (start, length), period in ended.items())


def _collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    if not runs:
        return words
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [w for w, gone in zip(words, dropped.tolist()) if not gone]


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text with the first period of each run only.

    Words are divided by ASCII white space and joined by one space in ``collapsed``.  A word
    in several runs stays only if it is in the first period of each.  Null texts count as
    empty; rows are treated one by one, so repeated rows and ids do no harm.  Columns of
    ``docs`` named ``runs`` or ``collapsed`` are replaced.
    """

    @F.pandas_udf(f"runs {RUN_TYPE}, collapsed string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found, left = [], []
            for text in texts:
                words = (text or "").encode().split()
                runs = find_runs(words, min_words)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                left.append(b" ".join(_collapse(words, runs)).decode())
            yield pd.DataFrame({"runs": found, "collapsed": left})

    scanned = docs.withColumn("__scan", scan("text"))
    return scanned.withColumns({"runs": F.col("__scan.runs"), "collapsed": F.col("__scan.collapsed")}).drop("__scan")


def run_report(scanned: DataFrame) -> DataFrame:
    """Longest run of each text (ties: first start, then shortest period), and digests of all runs and of what stays."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as minus, r.start, r.period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return scanned.select("doc_id", "runs", "collapsed", longest.alias("top")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        (-F.col("top.minus")).alias("length"),
        F.col("top.period").alias("period"),
        F.floor(-1000 * F.col("top.minus") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
