"""Benchmark decontamination with a distributed positional inverted index.

The index holds one posting ``(doc, pos, term)`` for each training word that
any benchmark item uses.  A query window (``window`` consecutive item words, or
a whole shorter item) is looked up from its rarest terms: their posting lists,
each moved back by the term's offset in the item, are intersected, which
leaves few places even for windows full of common words.  The posting lists of
the item's other terms then confirm or refuse every word at those places.

Texts never move between tasks, only postings of rare terms and of documents
that already matched them.  A passage that very many documents share makes
rows in proportion to its occurrences and gathers no group by item.

Defined cases: a null text has no words; an item without words matches
nothing; items that repeat an id are searched each by its own text and count as
one; documents that repeat an id are read as one; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import RunTables
from starmart.llm.words import terms
from starmart.operators.skew import replicate_if_small

RAREST = 3


@dataclass
class PhraseIndex:
    """Stored postings of a corpus for the terms of a set of test items."""

    postings: DataFrame  # doc, pos, term
    item_terms: DataFrame  # item, item_id, q, term, length
    frequency: DataFrame  # term, count
    tables: RunTables


def build_index(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> PhraseIndex:
    """Index every word of ``docs`` that occurs in ``items``, with its position."""
    tables = RunTables(docs.sparkSession, "phrase-index")
    texts = items.select(F.col(item_id_col).alias("item_id"), terms(F.col(item_text_col)).alias("words")).distinct()
    numbered = tables.keep(texts.where(F.size("words") > 0).withColumn("item", F.monotonically_increasing_id()), "items")
    places = numbered.select("item", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("q", "word"))
    vocabulary = tables.keep(
        places.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term")), "vocabulary"
    )
    item_terms = tables.keep(places.join(vocabulary, "word").select("item", "item_id", "q", "term", "length"), "item-terms")
    places_in_docs = docs.select(F.col(id_col).alias("doc"), F.posexplode(terms(F.col(text_col))).alias("pos", "word"))
    postings = tables.keep(
        places_in_docs.join(replicate_if_small(vocabulary), "word").select("doc", "pos", "term"), "postings"
    )
    frequency = tables.keep(postings.groupBy("term").count(), "frequency")
    return PhraseIndex(postings, item_terms, frequency, tables)


def _ranked_terms(index: PhraseIndex) -> DataFrame:
    """Item terms with their corpus frequency; a term no document has counts as rarest."""
    return index.item_terms.join(index.frequency, "term", "left").fillna(0, ["count"])


def _aligned_places(index: PhraseIndex, window: int) -> DataFrame:
    """``(doc, item, shift)`` where the rarest terms of some window all stand as in the item.

    ``shift`` is the place in the document of the item's first word.  A repeated
    document has each posting several times, so more postings than terms may be
    found; ``phrase_matches`` looks at every word of the places again.
    """
    span = F.least(F.lit(window), F.col("length"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("q") - span + 1), F.least(F.col("q"), F.col("length") - span))
    in_windows = _ranked_terms(index).withColumn("start", F.explode(starts))
    rank = F.row_number().over(Window.partitionBy("item", "start").orderBy("count", "q"))
    anchors = (
        in_windows.withColumn("rank", rank)
        .where(F.col("rank") <= RAREST)
        .groupBy("item", "q", "term", "length")
        .agg(F.collect_list("start").alias("starts"))
    )
    anchors = index.tables.keep(anchors, "anchors")
    found = index.postings.join(replicate_if_small(anchors.select("item", "q", "term", "length", "starts").alias("a")), "term")
    return (
        found.select("doc", "item", (F.col("pos") - F.col("q")).alias("shift"), "length", F.explode("starts").alias("start"))
        .groupBy("doc", "item", "shift", "start", "length")
        .count()
        .where(F.col("count") >= F.least(F.lit(RAREST), F.lit(window), F.col("length")))
        .select("doc", "item", "shift")
        .distinct()
    )


def phrase_matches(index: PhraseIndex, window: int = 10) -> DataFrame:
    """``(doc, item_id, pos)``: each document word inside an exact occurrence of a window."""
    places = index.tables.keep(_aligned_places(index, window), "places")
    expected = places.join(index.item_terms, "item").select(
        "doc", "item", "item_id", "shift", "q", "term", "length", (F.col("q") + F.col("shift")).alias("pos")
    )
    touched = replicate_if_small(places.select("doc").distinct())
    standing = index.postings.join(touched, "doc", "left_semi")
    same = expected.join(standing, ["doc", "pos", "term"]).distinct()
    place = ["doc", "item", "shift"]
    run = F.col("q") - F.row_number().over(Window.partitionBy(*place).orderBy("q"))
    runs = same.withColumn("run", run)
    long_enough = F.count("*").over(Window.partitionBy(*place, "run")) >= F.least(F.lit(window), F.col("length"))
    return runs.withColumn("whole", long_enough).where("whole").select("doc", "item_id", "pos").distinct()


def proximity_matches(index: PhraseIndex, span: int = 20) -> DataFrame:
    """``(doc, item_id, pos)``: places of an item's rarest term with its next rarest ones near by.

    An item counts with its three rarest distinct terms (fewer, if it has
    fewer), which must all stand within ``span`` words of ``pos``, in any order.
    """
    once = _ranked_terms(index).groupBy("item", "item_id", "term").agg(F.first("count").alias("count"))
    ranked = once.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy("count", "term")))
    chosen = index.tables.keep(ranked.where(F.col("rank") <= RAREST), "rare-terms")
    needed = chosen.groupBy("item").agg(F.count("*").alias("needed"))
    found = index.postings.join(replicate_if_small(chosen.join(needed, "item")), "term")
    cell = F.floor(F.col("pos") / F.lit(span))
    pivots = found.where(F.col("rank") == 1).select(
        "doc", "item", "item_id", "needed", F.col("pos").alias("at"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell")
    )
    near = found.select("doc", "item", "rank", "pos", cell.alias("cell"))
    return (
        pivots.join(near, ["doc", "item", "cell"])
        .where(F.abs(F.col("pos") - F.col("at")) <= span)
        .select("doc", "item", "item_id", "at", "needed", "rank")
        .distinct()
        .groupBy("doc", "item", "item_id", "at", "needed")
        .count()
        .where(F.col("count") == F.col("needed"))
        .select("doc", "item_id", F.col("at").alias("pos"))
        .distinct()
    )


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words, the words inside benchmark windows and the items they come from."""
    index = build_index(docs, items, id_col, text_col)
    hits = index.tables.keep(phrase_matches(index, window), "hits")
    words_hit = hits.select("doc", "pos").distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    names = hits.select("doc", F.col("item_id").cast("string").alias("name")).distinct()
    items_hit = names.groupBy("doc").agg(F.count("name").alias("n_items"), F.array_sort(F.collect_list("name")).alias("items"))
    found = index.tables.keep(words_hit.join(items_hit, "doc"), "found")
    counted = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.size(terms(F.col(text_col))), F.lit(0)).cast("long").alias("n_words")
    )
    return counted.join(found, "doc", "left").select(
        F.col("doc").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, report: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those that hold a benchmark window, columns unchanged."""
    leaks = report.where(F.col("n_hit") > 0).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaks, id_col, "left_anti")
