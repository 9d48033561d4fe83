"""Record framing: split raw text into the JSON objects it holds.

A line (or a catalogue file body) holds zero or more complete JSON objects.
Spark's JSON parser stops after the first value, so ``{..}{..}`` would
silently lose the second object.  Framing instead wraps the text in an array
with a marker element at every ``}``-``{`` boundary and at the end, and parses
that once in the JVM.  The parse is accepted only when values and markers strictly
alternate: trailing text loses the last marker, a comma between objects adds a
value, and a boundary inside a string value hides its marker.  Text with a
boundary that fails this is handed, alone, to a small Python framer that walks
it with the standard JSON decoder, so accepted text is never changed.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need no install of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOUNDARY = r"\}\s*\{"
BLANK = r"^\s*$"
MARKER = "\ue000end of record\ue000"


def _frame_text(text: str):
    """Object texts of ``text`` in order, [] for blank text, None when malformed."""
    dec = json.JSONDecoder()
    out, i, n = [], 0, len(text)
    while True:
        while i < n and text[i] in " \t\r\n":
            i += 1
        if i >= n:
            return out
        if text[i] != "{":
            return None
        try:
            _, j = dec.raw_decode(text, i)
        except ValueError:
            return None
        out.append(text[i:j])
        i = j


@F.pandas_udf(T.ArrayType(T.StringType()))
def frame_objects_py(texts: pd.Series) -> pd.Series:
    return texts.map(_frame_text, na_action="ignore")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parsing costs far more CPU than moving the raw text, so a few large
    files (one Parquet row group each) are round-robined over all cores
    first.  A scan of many files is left exactly as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def frame_records(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``__blank`` (bool), ``__malformed`` (bool) and ``__objs`` (array<variant>).

    Blank or all-space text has no objects and is not malformed.  Each text
    is parsed once; every element is an object because the text starts with
    ``{`` and elements begin right after a boundary.  The Python framer
    receives only ambiguous texts (all others are passed as NULL).
    """
    text = F.col(text_col)
    wrapped = F.concat(F.lit("["), F.regexp_replace(text, BOUNDARY, f'}},"{MARKER}",{{'), F.lit(f',"{MARKER}"]'))
    parsed = df.select(
        "*",
        text.rlike(BLANK).alias("__blank"),
        F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>").alias("__arr"),
        F.regexp_count(text, F.lit(BOUNDARY)).alias("__nb"),
    )
    arr, nb, blank = F.col("__arr"), F.col("__nb"), F.col("__blank")
    checked = parsed.select(
        "*",
        (
            arr.isNotNull()
            & (F.size(arr) == 2 * (nb + 1))
            & text.rlike(r"^\s*\{")
            & ~text.contains(MARKER)
            & (F.size(F.filter(arr, lambda v, i: (i % 2 == 1) & (F.try_variant_get(v, "$", "string") == MARKER))) == nb + 1)
        ).alias("__ok"),
    )
    ok = F.col("__ok")
    ambiguous = ~blank & ~ok & ((nb > 0) | text.contains(MARKER))
    slow = checked.select("*", frame_objects_py(F.when(ambiguous, text)).alias("__texts"))
    slow = slow.withColumn("__walked", F.transform("__texts", lambda t: F.try_parse_json(t)))
    walked = F.col("__walked")
    unreadable = walked.isNull() | F.exists(walked, lambda v: v.isNull())
    return slow.select(
        *df.columns,
        "__blank",
        (~blank & ~F.coalesce(ok, F.lit(False)) & unreadable).alias("__malformed"),
        F.when(blank, F.array().cast("array<variant>"))
        .when(ok, F.filter(arr, lambda v, i: i % 2 == 0))
        .when(~unreadable, walked)
        .alias("__objs"),
    )


def explode_records(framed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per framed object, and one per malformed text.

    Columns: ``keep``, ``rec_no`` (1-based position of the object in its text,
    0 for malformed text), ``__malformed`` and the object variant ``v`` (NULL
    for malformed text).  Blank text yields no row.
    """
    return (
        framed.where(~F.col("__blank"))
        .select(*keep, "__malformed", F.posexplode_outer("__objs").alias("__pos", "v"))
        .select(*keep, F.coalesce(F.col("__pos") + 1, F.lit(0)).alias("rec_no"), "__malformed", "v")
    )
