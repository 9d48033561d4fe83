"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A document's fingerprint has one bit per bit of its shingles' 64-bit hashes,
set where more than half of them have it set.  Documents are linked when
their fingerprints differ in at most ``max_bits`` bits, and a group is
everything reachable over links.

Fingerprints are cut into ``max_bits + 3`` blocks.  Two that differ in at most
``max_bits`` bits agree in three blocks at least, so joining on every choice of
three blocks (27 of 64 bits for four differing bits) finds all links and few
other pairs.  Equal fingerprints are one row from the start.

A key shared by more than ``crowd`` fingerprints would make ever more pairs.
Its fingerprints are linked over midpoints instead: two fingerprints within
``max_bits`` bits have a point between them that is half that distance from
each.  Every fingerprint lists the points around it, a fixed number, and those
that list the same point are linked.  This finds the same groups.

Defined cases: a null or blank text has fingerprint zero and is linked like
any other; a text shorter than a shingle is one shingle; rows that repeat a
``doc_id`` are judged each by its own text; other columns are not looked at.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import RunTables
from starmart.operators.skew import shuffled

HASH_SEED = 42
SHARED_BLOCKS = 3
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=">u8", count=n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of three blocks, as signed 64-bit integers."""
    count = max_bits + SHARED_BLOCKS
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _points_around(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(point, node, near)``: every value within half of ``max_bits`` (rounded up) of a print."""
    flips = "array(0L)"
    for _ in range((max_bits + 1) // 2):
        flips = f"array_distinct(concat({flips}, flatten(transform({flips}, m -> transform(sequence(0, 63), b -> m ^ shiftleft(1L, b))))))"
    return prints.select("node", "fp", F.explode(F.expr(flips)).alias("flip")).select(
        (F.col("fp").bitwiseXOR(F.col("flip"))).alias("point"),
        "node",
        (F.bit_count("flip") <= max_bits // 2).alias("near"),
    )


def similar_links(prints: DataFrame, max_bits: int, crowd: int, tables: RunTables) -> DataFrame:
    """Links ``(u, v)`` that connect the distinct fingerprints ``(fp, node)`` as all close pairs do."""
    keys = prints.select(
        "fp",
        "node",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in block_masks(max_bits)])).alias("choice", "key"),
    )
    crowded = tables.keep(
        keys.groupBy("choice", "key").count().where(F.col("count") > crowd).select("choice", "key"), "crowded"
    )
    any_crowded = not crowded.isEmpty()
    sparse = keys.join(shuffled(crowded), ["choice", "key"], "left_anti") if any_crowded else keys
    a, b = sparse.alias("a"), sparse.alias("b")
    links = a.join(
        shuffled(b),
        (F.col("a.choice") == F.col("b.choice"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits),
    ).select(F.col("a.node").alias("u"), F.col("b.node").alias("v"))
    if any_crowded:
        dense = keys.join(shuffled(crowded), ["choice", "key"], "left_semi").select("fp", "node").distinct()
        points = _points_around(dense, max_bits)
        centres = points.groupBy("point").agg(F.min("node").alias("v"), F.max("near").alias("near"), F.count("*").alias("n"))
        links = links.unionAll(
            points.join(shuffled(centres.where("near and n > 1").select("point", "v")), "point").select(F.col("node").alias("u"), "v")
        )
    return links.distinct()


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    crowd: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row ``(doc_id, fp, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id in the row's group, its own included.
    """
    tables = RunTables(docs.sparkSession, "simhash")
    marked = tables.keep(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fp")), "prints"
    )
    prints = tables.keep(marked.groupBy("fp").agg(F.min("id").alias("node")), "distinct")
    groups = connected_components(similar_links(prints, max_bits, crowd, tables), tables)
    labelled = prints.join(shuffled(groups), "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(shuffled(labelled), "fp").select(F.col("id").alias("doc_id"), "fp", "component_id")


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is the smallest of its group, columns unchanged; rows without an id stay."""
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(kept, id_col, "left_semi").select(*docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
