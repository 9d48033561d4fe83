"""Toxicity scores from a support vector machine over letter subsequences.

The kernel compares two words by the three-letter subsequences they share.  A
subsequence counts less the further its letters are apart, and still counts, so
an insult is recognised with letters put in between or with an unknown ending.

*Training.*  Sentences of a bounded sample of labelled documents are the
examples.  A sentence is as toxic as its worst word, and a toxic document only
says that some sentence is: the machine alternates between picking each toxic
document's worst word and learning from these witnesses against words of clean
sentences.  Kernel values against a fixed set of landmark words, whitened by
the landmarks' own kernel matrix (the Nyström method), are the features.

*Scoring.*  The learned function is linear in subsequences, so it folds into
one weight for each, and a word's score is a sum of weights.  Every word of
every text is scored, in pieces if it is very long.

Defined cases: a null or empty text scores like one without any toxic word;
without labels of both kinds every score is zero; rows that repeat an id are
scored each by its own text.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.labels import held_out, labelled_sample

DECAY, REACH, PIECE = 0.7, 7, 24
LETTERS = 32
ROWS_PER_CLASS, LANDMARKS, WITNESSES, CLEAN_WORDS, HARDEST, ROUNDS = 3000, 96, 5, 40_000, 4000, 5
CUT, FOLDS, HELD_OUT = 0.3, 4, 2
REMEMBERED_WORDS = 300_000
_NO_LETTER = re.compile(r"[\W\d_]+")
_SINGLE = re.compile(r"(?:(?<=\s)|^)((?:\w[^\w\n]+){3,}\w)(?=\s|$)")

#: Places i < j < k of a word's letters that form a subsequence, and what each is worth.
_TRIPLES = np.array([(i, j, k) for i in range(PIECE) for j in range(i + 1, PIECE) for k in range(j + 1, min(PIECE, i + REACH + 1))])
_WORTH = DECAY ** (_TRIPLES[:, 2] - _TRIPLES[:, 0] - 2).astype(float)


def _code(char: str) -> int:
    base = unicodedata.normalize("NFD", char)[0]
    return ord(base) - 96 if "a" <= base <= "z" else 27 + ord(base) % (LETTERS - 27)


class _Codes(dict):
    def __missing__(self, char: str) -> int:
        self[char] = _code(char)
        return self[char]


_codes = _Codes()


def words_of(text: str) -> set[str]:
    """Distinct words in lower case without digits or signs; letters spelled one by one are joined."""
    text = text.lower()
    joined = [re.sub(r"\W+", "", m) for m in _SINGLE.findall(text)]
    return {*text.split(), *joined}


def _pieces(word: str) -> list[str]:
    word = _NO_LETTER.sub("", word)
    return [word[i : i + PIECE] for i in range(0, max(1, len(word) - REACH), PIECE - REACH)]


def _letters(words: list[str]) -> np.ndarray:
    out = np.zeros((len(words), PIECE), np.int32)
    for row, word in zip(out, words):
        row[: len(word)] = [_codes[c] for c in word]
    return out


#: Length of the feature vector of a word of n different letters, which scales the kernel.
_NORM = np.array([np.sqrt(np.square(_WORTH[_TRIPLES[:, 2] < n]).sum()) or 1.0 for n in range(PIECE + 1)])


def _subsequences(words: list[str]) -> np.ndarray:
    """Feature vectors over all three-letter subsequences, one row a word."""
    letters = _letters(words)
    out = np.zeros((len(words), LETTERS**3), np.float32)
    for (i, j, k), worth in zip(_TRIPLES, _WORTH):
        there = np.flatnonzero(letters[:, k])
        key = (letters[there, i] * LETTERS + letters[there, j]) * LETTERS + letters[there, k]
        out[there, key] += worth
    return out / _NORM[(letters > 0).sum(axis=1)][:, None]


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Sums of subsequence weights; several columns of weights give as many sums a word."""
    letters = _letters(words)
    order = np.argsort((letters > 0).sum(axis=1), kind="stable")
    columns = np.ascontiguousarray(letters[order].T)
    sizes = (columns > 0).sum(axis=0)
    total = np.zeros((len(words), *weights.shape[1:]), weights.dtype)
    for (i, j, k), worth in zip(_TRIPLES, _WORTH):
        start = np.searchsorted(sizes, k + 1)
        if start < len(words):
            key = (columns[i, start:] * LETTERS + columns[j, start:]) * LETTERS + columns[k, start:]
            total[start:] += weights.dtype.type(worth) * weights[key]
    out = np.empty_like(total)
    out[order] = (total.T / _NORM[sizes]).T
    return out


def _hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 1e-3, steps: int = 500) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; the last one is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    step = 0.5 / (np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + cost)
    w = speed = np.zeros(x.shape[1])
    for _ in range(steps):
        ahead = w + 0.9 * speed
        slack = np.maximum(0, 1 - y * (x @ ahead))
        speed = 0.9 * speed + step * (2 * x.T @ (weight * y * slack) - cost * ahead)
        w = w + speed
    return w


def fit(witnesses: pd.DataFrame, clean: list[str], seed: int = 5) -> tuple[np.ndarray, float]:
    """Folded subsequence weights and bias from ``witnesses (doc, word, gain)`` and clean words."""
    common = witnesses.groupby("word")["gain"].sum().sort_values(ascending=False, kind="stable")
    rng = np.random.default_rng(seed)
    landmarks = [*common.index[: LANDMARKS // 2], *rng.permutation(clean)[: LANDMARKS // 2]]
    marks = _subsequences(landmarks)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-4 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = np.ascontiguousarray((whiten.T @ marks).T, np.float32)
    words = sorted(set(witnesses["word"]))
    place = {w: i for i, w in enumerate(words)}
    candidates, harmless = word_scores(words, features), word_scores(clean, features)
    hardest = np.arange(len(clean))[:HARDEST]
    rows = witnesses["word"].map(place).to_numpy()
    strength = witnesses["gain"].to_numpy()
    for _ in range(ROUNDS):
        best = witnesses.assign(row=rows, strength=strength).sort_values(["strength", "word"], ascending=[False, True]).drop_duplicates("doc")
        against = harmless[hardest]
        x = np.vstack([candidates[best["row"]], against])
        y = np.concatenate([np.ones(len(best)), -np.ones(len(against))])
        weight = np.where(y > 0, 0.5 / len(best), 0.5 / len(against))
        w = _hinge(x, y, weight)
        strength = candidates[rows] @ w[:-1]
        hardest = np.union1d(hardest, np.argsort(-(harmless @ w[:-1]), kind="stable")[:HARDEST])
    return (features @ w[:-1]).astype(np.float64), float(w[-1])


def _witnesses(words: DataFrame) -> tuple[pd.DataFrame, list[str]]:
    """The words of each toxic document that say most for toxicity, and a sample of clean words."""
    sizes = {r["label"]: r["n"] for r in words.groupBy("label").agg(F.count_distinct("doc").alias("n")).collect()}
    if len(sizes) < 2:
        return pd.DataFrame(), []
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    toxic, clean = F.col("toxic") / sizes[1], F.col("clean") / sizes[0]
    both = (F.col("toxic") + F.col("clean") + 1) / (sizes[0] + sizes[1])
    counts = counts.withColumn("gain", (toxic - clean) / F.sqrt(both))
    first = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("gain"), "word"))
    top = words.where("label = 1").join(counts, "word").withColumn("place", first).where(F.col("place") <= WITNESSES)
    harmless = counts.where("clean > 0 and gain <= 0").orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS)
    return top.select("doc", "word", "gain").toPandas(), sorted(r["word"] for r in harmless.select("word").collect())


def toxicity_column(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = FOLDS,
    fold: int = HELD_OUT,
    rows_per_class: int = ROWS_PER_CLASS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Column:
    """Learn from ``labels`` and return the toxicity of ``text_col`` as a column, 0 to 1.

    Rows of the held-out fold teach nothing.
    """
    sample = labelled_sample(docs, labels, "toxic", ~held_out(F.col("doc"), folds, fold), rows_per_class, id_col, text_col)

    @F.pandas_udf("array<string>")
    def sentence_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({p for s in re.split(r"[.!?\n]", t) for w in words_of(s) for p in _pieces(w) if len(p) > 3}) for t in texts], dtype=object)

    witnesses, clean = _witnesses(sample.select("doc", "label", F.explode(sentence_words("text")).alias("word")))
    if not len(witnesses) or not clean:
        return F.lit(0.0)
    worst = _worst_word(*fit(witnesses, clean))
    seen = sample.select("doc", "label", worst("text").alias("worst")).toPandas().sort_values("doc")
    share = labels.where(~held_out(F.col(id_col), folds, fold)).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    slope, shift = calibrate(seen["worst"].to_numpy(), seen["label"].to_numpy() == 1, share)
    return 1 / (1 + F.exp(-(slope * worst(F.col(text_col)) + shift)))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document."""
    score = toxicity_column(docs, labels, id_col=id_col, text_col=text_col)
    out = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col), FOLDS, HELD_OUT).alias("held_out"), score.alias("score"))
    return out.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those predicted toxic, columns unchanged."""
    return docs.where(toxicity_column(docs, labels, id_col=id_col, text_col=text_col) < CUT)


def calibrate(worst: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift of the logistic curve from a text's worst word to its probability."""
    weight = np.where(toxic, share / toxic.sum(), (1 - share) / (~toxic).sum())
    x = np.stack([worst, np.ones(len(worst))])
    a = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ x))
        slope = x @ (weight * (p - toxic)) + 1e-4 * a
        a = a - np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-4 * np.eye(2), slope)
    return float(a[0]), float(a[1])


def _worst_word(weights: np.ndarray, bias: float):
    scorer = _Scorer(weights, bias)

    @F.pandas_udf("double")
    def worst(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.worst_words(texts))

    return worst


class _Scorer:
    """Scores the worst word of texts and remembers words it has met."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias, self.known = weights, bias, {}

    def worst_words(self, texts: pd.Series) -> np.ndarray:
        out = np.full(len(texts), -3.0)
        for start in range(0, len(texts), 500):
            sets = [words_of(t or "") for t in texts.iloc[start : start + 500]]
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            new = list(set().union(*sets).difference(self.known))
            pieces = [(w, p) for w in new for p in _pieces(w)]
            values = word_scores([p for _, p in pieces], self.weights) + self.bias if pieces else []
            for (word, _), value in zip(pieces, values):
                self.known[word] = max(value, self.known.get(word, -np.inf))
            for i, found in enumerate(sets):
                if found:
                    out[start + i] = max(-3.0, max(map(self.known.__getitem__, found)))
        return out

