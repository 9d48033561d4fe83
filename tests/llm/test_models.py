"""Learned scores on held-out rows, and exact round trips of pieces."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from starmart.llm import pieces, quality_ranking, toxicity
from tests.helpers import planned

TEXTS = ["", "a  b ", "\n\n x\n", "日本語 ▁ x", "😀 fine\tday", "The quick brown foxes are jumping over lazy dogs.", "of " * 4000]


def test_pieces_equal_the_model_without_dropout(model_path):
    encoder = pieces.PieceEncoder.from_model(model_path, dropout=0)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for text in TEXTS:
        if pieces.MARK not in text:
            assert encoder.encode(text).tolist() == model.encode(text)


def test_dropout_varies_pieces_and_stays_lossless(spark, model_path):
    encoder = pieces.PieceEncoder.from_model(model_path, dropout=0.3, seed=2)
    rows = [(i, t, 1) for i, t in enumerate([*TEXTS, None] + [TEXTS[5]] * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces int")
    first = {r["doc_id"]: r for r in pieces.encode_and_verify(docs, encoder).collect()}
    again = {r["doc_id"]: r for r in pieces.encode_and_verify(docs.repartition(3), encoder).collect()}
    assert first == again and all(r["lossless"] for r in first.values())
    assert first[7]["pieces"] is None and first[0]["pieces"] == []
    assert len({tuple(r["pieces"]) for i, r in first.items() if i > 7}) > 1


def test_a_task_needs_one_python_process_with_few_texts(spark, model_path, monkeypatch):
    encoder = pieces.PieceEncoder.from_model(model_path)
    docs = spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string").coalesce(1)
    assert planned(pieces.encode_and_verify(docs, encoder)).count("MapInArrow") == 1
    whole = pieces.encode_and_verify(docs, encoder).collect()
    batch = pa.RecordBatch.from_pylist([{"text": t} for t in ["ab", None, "", "cde", "f" * 9, "g"]])
    monkeypatch.setattr(pieces, "BYTES_AT_ONCE", 5)
    assert [p.num_rows for p in pieces._in_portions(iter([batch]), "text")] == [4, 1, 1]
    assert pieces.encode_and_verify(docs, encoder).collect() == whole


@pytest.mark.parametrize("dropout", [0, 0.1, 0.6, 1])
def test_words_side_by_side_equal_words_alone(model_path, monkeypatch, dropout):
    encoder = pieces.PieceEncoder.from_model(model_path, dropout, seed=4)
    texts = [*TEXTS, "", "antidisestablishmentarianism " * 9, "x" * 70, "naïve\n\n  最高の 😀 ▁▁ a"]
    keys = [str(i) for i in range(len(texts))]
    ids, counts = encoder.encode_all(texts, keys)
    assert counts.sum() == len(ids) and counts[len(TEXTS)] == 0
    monkeypatch.setattr(pieces, "WIDEST", 1)
    alone = [encoder.encode(text, key).tolist() for text, key in zip(texts, keys)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == alone


def test_a_word_is_cut_anew_at_each_place(model_path, monkeypatch):
    encoder = pieces.PieceEncoder.from_model(model_path, dropout=0.1)
    whole = pieces.PieceEncoder.from_model(model_path, dropout=0).encode("the").tolist()
    text = " ".join(["the"] * 4000)
    ids = encoder.encode(text, "a").tolist()
    assert ids == encoder.encode(text, "a").tolist() != encoder.encode(text, "b").tolist()
    draw = random.Random(1)
    monkeypatch.setattr(encoder, "_skipped", lambda place, joined: draw.random() < 0.1)
    symbols = [int(encoder.char_of[ord(c)]) for c in " the"]
    drawn = sum(encoder._merge_alone(list(symbols), 0)[1:] == [-1] * 3 for _ in range(4000))
    assert len(whole) == 1 and abs(ids.count(whole[0]) - drawn) < 150
    monkeypatch.undo()
    long_text = " ".join(["internationalisation"] * 500)
    texts = encoder.texts_of_ids()
    assert b"".join(texts[i] for i in encoder.encode(long_text, "a")).decode() == " " + long_text
    assert len({len(encoder.encode("internationalisation", str(i))) for i in range(200)}) > 4


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts; toxic ones hold a made-up insult, sometimes with letters put in or an ending."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ba", "re", "ti", "on", "ul", "se", "ma", "no"]) for _ in range(rng.randint(1, 4)))
    rows, labels = [], []
    for i in range(800):
        words = [word() for _ in range(40)]
        bad, toxic = i % 5 == 0, i % 4 == 1
        if toxic:
            words[rng.randrange(40)] = rng.choice(["grumpfik", "grumpfikel", "gru-mpf.ik", "grumxpfik", "zwackdoof", "zwackdoofs"])
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), "x"))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(900, None, None), (901, "", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score, label, good", [(toxicity.score_toxicity, "toxic", 0.95), (quality_ranking.score_quality, "quality", 0.95)])
def test_held_out_accuracy(corpus, score, label, good):
    docs, labels = corpus
    rows = score(docs, labels).toPandas()
    assert len(rows) == 802 and rows["score"].between(0, 1).all()
    held = rows[rows["held_out"]].merge(labels.toPandas(), on="doc_id")
    assert (held["predicted"] == held[label]).mean() >= good


def test_scores_without_labels(corpus):
    docs, labels = corpus
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0
    assert {r["score"] for r in quality_ranking.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_learns_from_every_labelled_text(spark, monkeypatch):
    """Both kinds are dealt out whole, the rarer one repeatedly; every text meets one of the other kind."""
    monkeypatch.setattr(quality_ranking, "GROUP", 10)
    rows = spark.range(330).selectExpr("id as doc", "int(id >= 30) as label", "array(double(id)) as x")
    groups = quality_ranking._groups(rows, 300, 30).collect()
    assert len(groups) == 30 and all(g["good"] and g["bad"] for g in groups)
    assert sorted(x for g in groups for x in g["good"]) == list(range(30, 330))
    assert {x for g in groups for x in g["bad"]} == set(range(30))


def test_pair_sums_equal_single_pairs():
    rng = np.random.default_rng(1)
    good, bad, w = rng.normal(size=(5, 3)), rng.normal(size=(4, 3)), rng.normal(size=3)
    gaps = (good[:, None] - bad).reshape(-1, 3)
    lost = 1 / (1 + np.exp(gaps @ w))
    curve = (gaps.T * (lost * (1 - lost))) @ gaps
    expected = [np.log1p(np.exp(-gaps @ w)).sum(), *(-lost @ gaps), *curve.ravel(), 20]
    assert np.allclose(quality_ranking.pair_sums(good, bad, w), expected)
