"""Quality scores learned from preferences between pairs of documents.

A Bradley-Terry model gives each document a strength that is linear in its
features; the better of two wins with the logistic function of the difference.
The weights minimise the logistic loss over pairs of a labelled good and a bad text.
Strengths only rank, so the cut is a quantile: as many texts fall below it as
are labelled bad.

Every labelled text outside the held-out fold teaches.  The texts are dealt into
small groups, and each good text of a group meets each bad one.  Tasks add up
slope and curvature of the loss over their groups, so a step of Newton's method
brings a few numbers to the driver, however many texts there are.

Defined cases: a null or empty text has all features zero and a score like any
other; without labels of both kinds, every score is one half; rows that repeat
an id are scored each by its own text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.labels import held_out
from starmart.llm.storage import RunTables

RIVALS, GROUP, L2, STEPS = 20, 200, 1e-3, 30
CUT = 0.3
RANKS = 100_000
"""The cut is exact to one in so many labelled texts."""

_BYTE_GROUPS = [b"!", b"?", b"|", b"#*$%&<>", b".,;:", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b" ", b"\n"]
_GROUP_OF = np.full(256, len(_BYTE_GROUPS))
for _i, _group in enumerate(_BYTE_GROUPS):
    _GROUP_OF[list(_group)] = _i


def text_features(text: str | None) -> np.ndarray:
    """Shares of character groups, repeats and word shapes, and square roots that spread small shares."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    if not words:
        return np.zeros(2 * (len(_BYTE_GROUPS) + 6))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    groups = np.bincount(_GROUP_OF, weights=counts, minlength=len(_BYTE_GROUPS) + 1) / len(data)
    same = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    shares = [*groups, same, 1 - len(set(lines)) / len(lines), len(set(words)) / len(words), min(1, 5 / len(words)), min(1, len(data) / len(words) / 50)]
    return np.concatenate([shares, np.sqrt(shares)])


def _summed(rows: DataFrame, part: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all portions of ``rows``; each task returns one sum."""

    def of_task(portions):
        sums = [part(portion) for portion in portions if len(portion)]
        if sums:
            yield pd.DataFrame({"sums": [np.sum(sums, axis=0)]})

    return np.sum([r["sums"] for r in rows.mapInPandas(of_task, "sums array<double>").collect()], axis=0)


def _moments(portion: pd.DataFrame) -> np.ndarray:
    x = np.stack(portion["x"].to_numpy())
    return np.concatenate([x.sum(axis=0), np.square(x).sum(axis=0)])


def pair_sums(good: np.ndarray, bad: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Loss of ``w`` over all pairs of a good and a bad text, its slope, its curvature, and the number of pairs."""
    gap = np.clip((good @ w)[:, None] - bad @ w, -500, 500)
    lost = 1 / (1 + np.exp(gap))
    bend = lost * (1 - lost)
    slope = lost.sum(axis=0) @ bad - lost.sum(axis=1) @ good
    mixed = good.T @ bend @ bad
    curve = (good.T * bend.sum(axis=1)) @ good + (bad.T * bend.sum(axis=0)) @ bad - mixed - mixed.T
    return np.concatenate([[np.logaddexp(0, -gap).sum()], slope, curve.ravel(), [gap.size]])


def _groups(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """``(good, bad)``: features of the texts of each group, one after the other.

    The rarer kind is dealt out repeatedly if it is too rare to give each group ``RIVALS``.
    """
    groups = -(-max(n_good, n_bad) // GROUP)
    copies = min(groups, -(-groups * RIVALS // min(n_good, n_bad)))
    times = F.when(F.col("label") == int(n_good < n_bad), copies).otherwise(1)
    dealt = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
    of = lambda label: F.flatten(F.collect_list(F.when(F.col("label") == label, F.col("x"))))
    return dealt.groupBy(F.pmod(F.xxhash64("doc", "copy"), F.lit(groups)).alias("group")).agg(of(1).alias("good"), of(0).alias("bad"))


def learn_weights(groups: DataFrame, scale: np.ndarray) -> np.ndarray:
    """Feature weights under which good texts win against the bad ones of their group."""
    n = len(scale)

    def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def part(portion: pd.DataFrame) -> np.ndarray:
            pairs = zip(portion["good"], portion["bad"])
            return np.sum([pair_sums(g.reshape(-1, n) / scale, b.reshape(-1, n) / scale, w) for g, b in pairs], axis=0)

        sums = _summed(groups, part)
        mean = sums[:-1] / max(1, sums[-1])
        return mean[0] + L2 / 2 * w @ w, mean[1 : n + 1] + L2 * w, mean[n + 1 :].reshape(n, n) + L2 * np.eye(n)

    w = np.zeros(n)
    loss, slope, curve = at(w)
    step = -np.linalg.solve(curve, slope)
    for _ in range(STEPS):
        ahead = at(w + step)
        if ahead[0] > loss:
            step = step / 4
            continue
        gain, w = loss - ahead[0], w + step
        loss, slope, curve = ahead
        if gain < 1e-6:
            break
        step = -np.linalg.solve(curve, slope)
    return w / scale


def score_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; rows of the held-out fold teach nothing."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    tables = RunTables(docs.sparkSession, "quality")
    described = tables.keep(docs.select(F.col(id_col).alias("doc"), features(text_col).alias("x")), "features")
    named = labels.select(F.col(id_col).alias("doc"), F.col("quality").cast("int").alias("label"))
    usable = named.where(F.col("label").isin(0, 1) & ~held_out(F.col("doc"), folds, fold))
    rows = tables.keep(described.join(usable, "doc"), "labelled")
    score = _scorer(rows, tables)
    tables.drop_all_but(described)
    out = described.select(F.col("doc").alias("doc_id"), held_out(F.col("doc"), folds, fold).alias("held_out"), score.alias("score"))
    return out.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def _scorer(rows: DataFrame, tables: RunTables):
    """The score as a column over the features ``x``."""
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return F.lit(0.5)
    n = sum(sizes.values())
    total, squares = np.split(_summed(rows, _moments) / n, 2)
    scale = np.sqrt(np.maximum(0, squares - total**2)) + 1e-3
    weights = learn_weights(tables.keep(_groups(rows, sizes[1], sizes[0]), "groups"), scale)

    @F.pandas_udf("double")
    def strength(x: pd.Series) -> pd.Series:
        return pd.Series(np.stack(x.to_numpy()) @ weights if len(x) else [], dtype=float)

    ranked = tables.keep(rows.select(strength("x").alias("strength")), "strengths")
    last = ranked.agg(F.percentile_approx("strength", (sizes[0] - 0.5) / n, RANKS)).first()[0]
    following = ranked.where(F.col("strength") > last).agg(F.min("strength")).first()[0]
    cut = (last + (last if following is None else following)) / 2
    shift = float(np.log(CUT / (1 - CUT)))
    return 1 / (1 + F.exp(cut - strength("x") - shift))
