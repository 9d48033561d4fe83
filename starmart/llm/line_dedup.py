"""Fuzzy removal of repeated lines across a corpus.

Lines are normalised (lower case, words of letters and digits only) and
hashed, so exact copies are one class from the start.  Two lines are near copies
when their edit similarity, counted in words, is at least ``similarity``.  Of
each connected group the first occurrence stays, by document id and line number.

Candidates come from an exact prefix filter.  An edited word changes at most two
of a line's pairs of neighbouring words, so of two near copies with at most ``d``
edits, each has at most ``2 d`` word pairs that the other lacks.  With all word
pairs in one fixed order, the first they share is among the first ``2 d + 1`` of
both lines.  Long word pairs come first, because few lines share them.

Lines that share a word pair are first compared with one of them, the centre.
Only lines that this leaves in different groups are then compared with each
other, so the work does not grow with the square of a group of near copies.
Before two texts are fetched, 256 bits of each line are compared: every word
flips one bit, so ``d`` edits leave at most ``2 d`` bits different.  Unlike 64
bits, they also tell lines of a hundred words and more apart.

Defined cases: a null text stays null; a line without letters or digits is
never a copy; a text may lose all its lines and is then empty; rows that
repeat a ``doc_id`` are read as one document; other columns are kept as they are,
but ``n_lines`` and ``n_removed`` are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import RunTables
from starmart.operators.skew import replicate_if_small, shuffled

LEAST_SIMILARITY = 0.75
"""Below this, near copies need not share any two neighbouring words."""

BITS = ["bits0", "bits1", "bits2", "bits3"]
"""Columns of 64 bits each, in which every word of a line flips one bit."""

KEY_PASSES = 4
"""Parts in which the keys of all lines are compared; more parts need less disk at a time."""


def words_of(line: Column) -> Column:
    """The normalised line as its words."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{N}]++"), F.lit(0))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))


def _in_order(a: Column, b: Column) -> Column:
    """Number of a word pair: the longer the pair the smaller, and a hash among equally long ones."""
    shortness = 63 - F.least(F.octet_length(a) + F.octet_length(b), F.lit(63))
    return F.shiftleft(shortness.cast("long"), 57).bitwiseOR(F.shiftrightunsigned(F.xxhash64(a, b), 7))


def line_table(docs: DataFrame, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """``(doc, line_no, class, length, keys)`` and ``BITS`` of every line that has a word.

    ``length`` counts words; near copies have one of their ``keys`` in common and few different bits.
    """
    # Asking the words themselves would find them a second time, below this selection.
    filled = _lines(docs, id_col, text_col).where(F.col("line").rlike(r"[\p{L}\p{N}]"))
    words = filled.select("doc", "line_no", words_of(F.col("line")).alias("words")).withColumn("class", F.xxhash64("words"))
    length = F.size("words")
    pairs = F.zip_with(F.slice("words", 1, length - 1), F.slice("words", 2, length - 1), _in_order)
    # A longer near copy may allow one edit more than the line's own length does.
    edits = F.floor((1 - similarity) * (length + 1) + F.lit(1e-9)).cast("int")
    first = F.slice(F.sort_array(F.array_distinct(pairs)), 1, 2 * edits + 1)
    keys = F.when(edits > 0, first).otherwise(F.array().cast("array<bigint>"))
    hashed = words.withColumns({"length": length, "keys": keys, "hashes": F.transform("words", lambda w: F.hash(w))})
    return hashed.select("doc", "line_no", "class", "length", "keys", *[_flipped(F.col("hashes"), i).alias(c) for i, c in enumerate(BITS)])


def _flipped(hashes: Column, part: int) -> Column:
    """64 bits, flipped by the words whose hash falls to this part."""
    own = F.filter(hashes, lambda h: F.pmod(h, F.lit(len(BITS))) == part)
    one = F.lit(1).cast("long")
    return F.aggregate(own, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", one, F.shiftright(h, 2))))


def _word_codes(line: Column) -> Column:
    """The line with one character for each word, the same for equal words."""
    codes = F.transform(words_of(line), lambda w: F.lpad(F.hex(F.lit(0x100) + F.pmod(F.xxhash64(w), F.lit(0xD600))), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _allowed(similarity: float, a: str, b: str) -> Column:
    """Largest edit distance of two lines of these lengths."""
    return F.floor((1 - similarity) * F.greatest(a, b) + F.lit(1e-9)).cast("int")


def _may_match(similarity: float, a: str, b: str) -> Column:
    """Whether lengths and bits allow two lines to be near copies; ``a`` and ``b`` end the column names."""
    allowed = _allowed(similarity, f"length{a}", f"length{b}")
    differing = reduce(Column.__add__, [F.bit_count(F.col(f"{c}{a}").bitwiseXOR(F.col(f"{c}{b}"))) for c in BITS])
    return (F.abs(F.col(f"length{a}") - F.col(f"length{b}")) <= allowed) & (differing <= 2 * allowed)


def _shared_keys(lines: DataFrame, similarity: float, tables: RunTables) -> list[DataFrame]:
    """Stored tables ``(key, class, length, centre, fits, alone)`` and ``BITS`` of lines that share a key with a smaller class.

    The centre is the smallest class with the same key; ``fits`` tells whether the two may be near copies, and
    ``alone`` whether no third line has the key.  The keys are taken in ``KEY_PASSES`` parts one after the other,
    because far more keys are looked at than are shared.
    """
    by_class = Window.partitionBy("key").orderBy("class")
    so_far = by_class.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = []
    for part in range(KEY_PASSES):
        keys = lines.select("class", "length", *BITS, F.explode("keys").alias("key")).where(F.pmod("key", F.lit(KEY_PASSES)) == part)
        met = keys.select(
            "*",
            F.first("class").over(so_far).alias("centre"),
            *[F.first(c).over(so_far).alias(f"{c}_c") for c in ("length", *BITS)],
            ((F.row_number().over(by_class) == 2) & F.lead("class").over(by_class).isNull()).alias("alone"),
        )
        rated = met.where(F.col("class") != F.col("centre")).withColumn("fits", _may_match(similarity, "", "_c"))
        # Two lines that are alone with a key and cannot match need no further look.
        parts.append(tables.keep(rated.where("fits or not alone").drop("length_c", *[f"{c}_c" for c in BITS]), "shared-keys"))
    return parts


def _pairs_with_centres(shared: DataFrame) -> DataFrame:
    """Candidates ``(u, v)``: each line with the centres of its keys."""
    return shared.where("fits").select(F.col("class").alias("u"), F.col("centre").alias("v")).distinct()


def _pairs_across_groups(shared: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Candidates ``(u, v)`` that share a key but are not in one group yet.

    One of the two is always outside the group of the centre, so a large group
    of near copies is met only by the few lines that it has not taken in.  Pairs
    with the centre itself have been compared before.
    """
    of_line = groups.select(F.col("node").alias("class"), F.col("component").alias("group"))
    of_centre = groups.select(F.col("node").alias("centre"), F.col("component").alias("centre_group"))
    grouped = (
        shared.where("not alone")
        .join(of_line, "class", "left")
        .join(of_centre, "centre", "left")
        .select(
            "key", "class", "length", *BITS, F.coalesce("group", "class").alias("group"), F.coalesce("centre_group", "centre").alias("centre_group")
        )
    )
    outside = grouped.where(F.col("group") != F.col("centre_group")).select("key", *[F.col(c).alias(f"{c}_a") for c in ("class", "length", *BITS, "group")])
    met = outside.join(grouped, "key").where((F.col("group_a") != F.col("group")) & _may_match(similarity, "_a", ""))
    return met.select(F.least("class_a", "class").alias("u"), F.greatest("class_a", "class").alias("v")).distinct()


def _similar_enough(
    pairs: DataFrame, classes: DataFrame, docs: DataFrame, similarity: float, id_col: str, text_col: str, tables: RunTables
) -> DataFrame:
    """Pairs whose edit distance in words is within ``1 - similarity`` of the longer line."""
    asked = pairs.select(F.col("u").alias("class")).unionAll(pairs.select(F.col("v").alias("class"))).distinct()
    places = tables.keep(classes.join(asked, "class").select("class", "first.doc", "first.line_no"), "asked")
    sources = docs.join(replicate_if_small(places.select(F.col("doc").alias(id_col)).distinct()), id_col, "left_semi")
    lines = _lines(sources, id_col, text_col).join(replicate_if_small(places), ["doc", "line_no"])
    texts = tables.keep(lines.select("class", _word_codes(F.col("line")).alias("codes")).dropDuplicates(["class"]), "texts")
    both = pairs.join(texts.select(F.col("class").alias("u"), F.col("codes").alias("a")), "u").join(
        texts.select(F.col("class").alias("v"), F.col("codes").alias("b")), "v"
    )
    sized = both.withColumns({"m": F.length("a"), "n": F.length("b")}).withColumn("allowed", _allowed(similarity, "m", "n"))
    links = tables.keep(sized.where(F.expr("levenshtein(a, b, allowed)") >= 0).select("u", "v"), "links")
    tables.drop(places)
    tables.drop(texts)
    return links


def drop_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated lines cut from the text, plus ``n_lines`` and ``n_removed``."""
    if similarity < LEAST_SIMILARITY:
        raise ValueError(f"similarity must be at least {LEAST_SIMILARITY}")
    tables = RunTables(docs.sparkSession, "line-dedup")
    lines = tables.keep(line_table(docs, similarity, id_col, text_col), "lines")
    classes = tables.keep(
        lines.groupBy("class").agg(F.min(F.struct("doc", "line_no")).alias("first")), "classes"
    )
    places = tables.keep(lines.select("doc", "line_no").distinct(), "places")
    firsts = shuffled(classes.select("first.doc", "first.line_no", "class"))
    distinct_lines = tables.keep(lines.where(F.size("keys") > 0).join(firsts, ["doc", "line_no", "class"], "left_semi"), "distinct-lines")
    tables.drop(lines)
    parts = _shared_keys(distinct_lines, similarity, tables)
    tables.drop(distinct_lines)  # its keys take more room than all that follows
    shared = reduce(DataFrame.unionAll, parts)

    def verified(stored: DataFrame) -> DataFrame:
        links = _similar_enough(stored, classes, docs, similarity, id_col, text_col, tables)
        tables.drop(stored)
        return links

    links = verified(tables.keep(_pairs_with_centres(shared), "candidates"))
    groups = connected_components(links, tables)
    across = []
    for part in parts:  # no key is in two parts, and the joins of one part need less disk
        across.append(tables.keep(_pairs_across_groups(part, groups, similarity), "across"))
        tables.drop(part)
    rest = verified(tables.keep(reduce(DataFrame.unionAll, across).distinct(), "candidates"))
    if not rest.isEmpty():
        groups = connected_components(links.unionAll(rest), tables)
    kept = (
        classes.join(groups, F.col("class") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "class").alias("component"))
        .agg(F.min("first").alias("first"))
        .select("first.doc", "first.line_no", F.lit(True).alias("stays"))
    )
    cut = places.join(kept, ["doc", "line_no"], "left").where(F.col("stays").isNull())
    cuts = tables.keep(cut.groupBy("doc").agg(F.array_sort(F.collect_list("line_no")).alias("cut")), "cuts")
    tables.drop_all_but(cuts)
    return _without(docs, cuts.withColumnRenamed("doc", id_col), id_col, text_col)


def _without(docs: DataFrame, cuts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Cut the listed lines from each text.

    The stretches between them are copied whole, so the cost follows the length
    of the text and the number of cuts, not their product.
    """
    lines = F.split(F.col(text_col), "\n")
    cut = F.col("__cut")
    ends = F.concat(cut, F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda i: i + 1))
    gaps = F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, F.greatest(b - a, F.lit(0))))
    text = F.when(cut.isNull(), F.col(text_col)).otherwise(F.array_join(F.flatten(gaps), "\n"))
    joined = docs.join(cuts.withColumnRenamed("cut", "__cut"), id_col, "left")
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c.lower() not in ("n_lines", "n_removed")],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(cut), F.lit(0)).cast("long").alias("n_removed"),
    )
