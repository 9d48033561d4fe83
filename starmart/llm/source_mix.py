"""Mix the sources of a corpus to target weights.

Sources share a budget of words by weight.  No document may be taken more than
``max_repeats`` times, so a small source stops at that many times its size and
the others share what it leaves.

Words are dealt in equal blocks, small next to any source, so that quotas meet the
targets closely.  Sainte-Laguë apportionment gives every source
a whole number of blocks: seat after seat goes to the highest of ``votes / (2 x
seats + 1)``.  The same rule then deals the blocks of a source to its shards.
Within a shard the documents stand in a seeded random order, as one ring of words;
its blocks are taken one after another from the start of the ring, several times
round where the quota is larger than the shard.  Most documents are so taken whole,
and at most one in a shard is cut.

Shards hold a bounded number of words while a source has fewer than ``MAX_SHARDS``
of them, so a source with most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import RunTables

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 8
SHARD_WORDS = 1 << 17
MAX_SHARDS = 4096


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str]) -> DataFrame:
    """Deal ``seats`` to the parties of every group by Sainte-Laguë quotients.

    ``parties`` has a unique ``party``, its ``votes``, the most seats it can use
    (``most``) and the ``seats`` of its whole group; the result adds ``quota``.

    A party's quota lies near its exact share, so only the seats around that
    share are ranked; the sure ones below are given at once.
    """
    every = Window.partitionBy(*group)
    part = F.try_divide("votes", "all_votes")
    exact, margin = part * F.col("seats"), 2 + 2 * part * F.col("n_parties")
    ranged = (
        parties.withColumn("all_votes", F.sum("votes").over(every))
        .withColumn("n_parties", F.count("*").over(every))
        .withColumn("sure", F.when(part > 0, F.least("most", F.greatest(F.lit(0), F.floor(exact - margin)))).otherwise(0))
        .withColumn("last", F.when(part > 0, F.least("most", F.ceil(exact + margin))).otherwise(0))
        .withColumn("open", F.col("seats") - F.sum("sure").over(every))
    )
    seats = ranged.select(
        *group, "party", "votes", "open",
        F.explode(F.expr("sequence(sure, greatest(sure, last))")).alias("held"), "last",
    ).where(F.col("held") < F.col("last"))
    best = Window.partitionBy(*group).orderBy(F.desc(F.col("votes") / (2 * F.col("held") + 1)), "party", "held")
    won = seats.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.col("open"))
    contested = won.groupBy(*group, "party").agg(F.count("*").alias("contested"))
    return (
        ranged.join(contested, [*group, "party"], "left")
        .withColumn("quota", F.col("sure") + F.coalesce("contested", F.lit(0)))
        .select(*parties.columns, "quota")
    )


def source_targets(sizes: DataFrame, weights, share: float, max_repeats: int) -> DataFrame:
    """Words that the mix wants of every source; one row per source, few enough for one task.

    Sources stand in code-point order, null last, and take the weights in turn.
    Those that reach ``max_repeats`` times their size first are set aside in that
    order, until the rest can take what is left by weight.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "party")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("party", F.row_number().over(named))
        .withColumn("weight", F.element_at(cycle, (F.col("party") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("budget", F.sum("source_size").over(everything) * float(share))
    )
    left = F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return rows.withColumn("level", F.max(fits).over(everything)).select(
        "source", "party", "source_size", "n_docs",
        F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights=WEIGHTS,
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes of every row of ``docs (doc_id, text, source)``.

    Returns ``doc_id, mark, source, size, source_size, target, taken``: ``target`` is
    the source's, ``taken`` the row's words with repeats counted, ``mark`` a hash that
    tells rows with one ``doc_id`` apart (see ``mixed_texts``).  The same rows and seed
    give the same mix, however the table is partitioned.

    Null and empty texts have no words and are never taken; rows without a source form
    a source of their own; repeated rows count each; other columns are ignored.
    """
    spark = docs.sparkSession
    tables = RunTables(spark, "source-mix")
    sizes = tables.keep(
        docs.select("doc_id", F.xxhash64(F.lit(seed), "doc_id", "text").alias("mark"), "source", n_words(F.col("text")).alias("size")),
        "sizes",
    )
    targets = source_targets(sizes, weights, share, max_repeats)
    shards = F.least(F.lit(MAX_SHARDS), F.ceil((F.col("source_size") + F.col("n_docs")) / SHARD_WORDS))
    voted = targets.select(
        "*", shards.cast("int").alias("n_shards"), F.col("target").alias("votes"),
        F.floor(F.col("source_size") * max_repeats / block_words).alias("most"),
        F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long").alias("seats"),
    )
    sources = tables.keep(apportion(voted, []), "sources")

    placed = sizes.join(sources.drop("votes", "most", "seats"), sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "mark", sizes["source"], "size", "source_size", "target",
        F.col("party").alias("source_no"), F.expr("int(pmod(mark, n_shards))").alias("shard"),
    )
    lengths = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("votes"))
    dealt = lengths.join(sources.select(F.col("party").alias("source_no"), F.col("quota").alias("seats")), "source_no").select(
        "source_no", F.col("shard").alias("party"), "votes", "seats",
        F.floor(F.col("votes") * max_repeats / block_words).alias("most"),
    )
    quotas = tables.keep(apportion(dealt, ["source_no"]), "quotas").select(
        "source_no", F.col("party").alias("shard"), F.col("votes").alias("length"), (F.col("quota") * block_words).alias("wanted")
    )
    ring = Window.partitionBy("source_no", "shard").orderBy("mark", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_ring = placed.withColumn("end", F.sum("size").over(ring)).join(quotas, ["source_no", "shard"])
    rounds = F.when(F.col("length") > 0, F.floor(F.col("wanted") / F.col("length"))).otherwise(0)
    rest = F.col("wanted") - F.col("rounds") * F.col("length") - (F.col("end") - F.col("size"))
    return on_ring.withColumn("rounds", rounds).select(
        "doc_id", "mark", "source", "size", "source_size", "target",
        (F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long").alias("taken"),
    )


def mixed_texts(docs: DataFrame, mix: DataFrame, seed: int = 17) -> DataFrame:
    """The texts of the mix: a row of ``docs`` for every time it is taken, the last one cut if need be.

    ``mix`` comes from ``mix_sources`` with the same ``seed``.  Rows keep their columns.
    """
    whole = F.expr("if(size > 0, taken div size, 0)")
    parts = F.expr("filter(concat(array_repeat(size, int(whole)), array(taken - whole * size)), n -> n > 0)")
    wanted = mix.withColumn("whole", whole).select(
        F.col("doc_id").alias("__id"), F.col("mark").alias("__mark"), F.col("size").alias("__size"), F.explode(parts).alias("__words")
    )
    marked = docs.withColumn("__key", F.xxhash64(F.lit(seed), "doc_id", "text")).dropDuplicates(["doc_id", "__key"])
    pieces = F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.slice(pieces, 1, F.col("__words").cast("int")), "")
    text = F.when(F.col("__words") < F.col("__size"), cut).otherwise(F.col("text"))
    joined = marked.join(wanted, (F.col("__key") == F.col("__mark")) & F.col("doc_id").eqNullSafe(F.col("__id")))
    return joined.withColumn("text", text).select(*docs.columns)
