"""Removal of long byte strings that an earlier document already has.

Positions are put in buckets by the bytes that follow them, as in suffix
sorting by bucket-pointer refinement: the bucket of a position for ``a + b``
bytes is named by its bucket for ``a`` bytes and the bucket of the position
``a`` further on.  Buckets for 5 bytes so give those for 10, 20, 40 and, with an
overlap, 50 bytes, each step reusing the last.

Only few positions need to be sorted across documents.  A 50-byte string is
filed under the smallest 20-byte bucket inside it, which is the same wherever the
string stands, and neighbouring strings mostly share it.  Such a run of strings
is one row.  Runs are sorted by their 20-byte bucket, then refined by the bucket
of their whole stretch:

* a stretch that an earlier document has whole is covered;
* a bucket with a single stretch, or a single document, needs no more work;
* of the others, one run per stretch is refined down to single 50-byte strings.

Buckets are named by 64-bit hashes; no text is compared twice.

Defined cases: a null text is empty; texts under 50 bytes keep all bytes; equal
texts keep the one with the smallest id; an id names one text, so rows that
repeat it do not shorten each other; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import RunTables

LENGTH, ANCHOR = 50, 20
STRINGS = LENGTH - ANCHOR + 1
ROWS_AT_ONCE = 1_000_000
_MIX, _STEP = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)


def _refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets named by a position's bucket and that of the position ``offset`` further on."""
    both = buckets[:-offset] * _STEP + buckets[offset:]
    both ^= both >> np.uint64(32)
    both *= _MIX
    return both ^ (both >> np.uint64(29))


def _anchor_buckets(data: bytes) -> np.ndarray:
    buckets = _BYTES[np.frombuffer(data, np.uint8)]
    for offset in (1, 2, 1, 5, 10):  # 2, 4, 5, 10 and 20 bytes
        buckets = _refine(buckets, offset)
    return buckets


def _string_buckets(anchors: np.ndarray) -> np.ndarray:
    return _refine(_refine(anchors, 20), 10)


def _smallest(buckets: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among each ``width`` neighbours."""
    size, out = 1, buckets
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return np.minimum(out[: len(buckets) - width + 1], out[width - size :])


def string_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, anchor bucket and stretch bucket of each run."""
    anchors = _anchor_buckets(data)
    strings, smallest = _string_buckets(anchors), _smallest(anchors, STRINGS)
    new = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    counts = np.diff(np.append(new, len(smallest)))
    # Longer runs, in periodic text, are cut so that first and last string overlap.
    pieces = -(-counts // STRINGS)
    start = np.repeat(new, pieces) + STRINGS * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    end = np.minimum(start + STRINGS, np.repeat(new + counts, pieces))
    stretch = (strings[start] * _STEP + strings[end - 1]) * _MIX + (end - start).astype(np.uint64)
    return start, end - start, smallest[start], stretch


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "start", "strings", "bucket", "stretch"]
    for batch in batches:
        held, size = [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = (text or "").encode()
            if len(data) >= LENGTH:
                runs = string_runs(data)
                held.append((np.full(len(runs[0]), doc, np.int64), *runs))
                size += len(runs[0])
            if size >= ROWS_AT_ONCE:
                yield _joined(held, names)
                held, size = [], 0
        if held:
            yield _joined(held, names)


def _joined(held: list[tuple], names: list[str]) -> pa.RecordBatch:
    doc, start, count, bucket, stretch = (np.concatenate(x) for x in zip(*held))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), _long(bucket), _long(stretch)], names
    )


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, runs in zip(*(batch.column(i) for i in range(3))):
            strings = _string_buckets(_anchor_buckets(text.as_py().encode()))
            starts, counts = (runs.values.field(i).to_numpy() for i in range(2))
            at = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), doc.as_py(), np.int64)), pa.array(at.astype(np.int32)), _long(strings[at])],
                ["doc", "start", "string"],
            )


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2)):
            data = np.frombuffer((text or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int32)
            if runs.is_valid:
                starts, counts = (runs.values.field(i).to_numpy() for i in range(2))
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + counts + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        sizes, removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def covered_runs(docs: DataFrame, tables: RunTables) -> DataFrame:
    """``(doc, start, strings)``: runs of 50-byte strings that a smaller id has too."""
    rows = docs.mapInArrow(_run_rows, "doc long, start int, strings int, bucket long, stretch long")
    stretch, bucket = Window.partitionBy("bucket", "stretch"), Window.partitionBy("bucket")
    sorted_rows = (
        rows.repartition("bucket")
        .withColumn("earliest", F.min("doc").over(stretch))
        .withColumn("first_doc", F.min("doc").over(bucket))
        .withColumn("last_doc", F.max("doc").over(bucket))
        .withColumn("one_stretch", F.min("stretch").over(bucket) == F.max("stretch").over(bucket))
    )
    repeated = tables.keep(
        sorted_rows.where(F.col("first_doc") < F.col("last_doc"))
        .withColumn("covered", F.col("earliest") < F.col("doc"))
        .where(F.col("covered") | ~F.col("one_stretch"))
        .select("doc", "start", "strings", "covered"),
        "repeated",
    )
    open_runs = repeated.where(~F.col("covered")).groupBy("doc").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    texts = docs.toDF("doc", "text").join(open_runs, "doc")
    strings = texts.select("doc", "text", "runs").mapInArrow(_string_rows, "doc long, start int, string long")
    earliest = F.min("doc").over(Window.partitionBy("string"))
    single = strings.withColumn("earliest", earliest).where(F.col("earliest") < F.col("doc"))
    single = tables.keep(single.select("doc", "start", F.lit(1).alias("strings")), "strings")
    return repeated.where("covered").select("doc", "start", "strings").unionAll(single)


def cut_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``; ``kept`` holds the bytes that stay."""
    tables = RunTables(docs.sparkSession, "substring-dedup")
    named = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    runs = covered_runs(named, tables).groupBy("doc").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    joined = named.join(tables.keep(runs, "covered"), "doc", "left").select("doc", "text", "runs")
    return joined.mapInArrow(_cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def kept_digest(cut: DataFrame) -> DataFrame:
    """Replace the kept bytes by their SHA-256 digest."""
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
