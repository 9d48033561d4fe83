"""Byte-pair pieces of a SentencePiece model, with seeded merge-dropout.

Encoding keeps an agenda of the merges that two neighbouring symbols allow and
takes the best-scored one first.  With dropout, each merge that comes up is
skipped with a fixed probability.  A hash of the seed, the document's id, the
place in its text and the merged piece decides, so a model trained on such text
sees the same word cut in many ways, and a rerun or a retried task cuts a text
in exactly the same way.

Merges never reach across the start of a word.  Words of similar length are
therefore merged side by side, as columns of an array, and nothing has to be
remembered from one text to the next.  Decoding restores every text exactly:
characters without a piece, line ends and the word mark itself among them,
are written as bytes.

Defined cases: a null text has null pieces; an empty text has none; other
columns stay as they are, and a column named like the result is replaced.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"
BYTES_AT_ONCE = 1 << 20
"""Texts are taken together up to this many bytes; a longer text is taken alone."""

WIDEST = 64
"""Longest word, in characters, that is merged side by side with others; must be a power of two."""

_WIDTHS = [2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 32, 48, 64]
_NEVER = np.int32(2**31 - 1)
_GONE = -1
_BITS = 2**64 - 1


def _mixed(x):
    """Spread the bits of 64-bit keys; takes an array or a Python integer."""
    x = ((x ^ (x >> 32)) * 0xD6E8FEB86659FD93) & _BITS
    x = ((x ^ (x >> 29)) * 0xCF1BBCDCB7A56463) & _BITS
    return x ^ (x >> 32)


class PieceEncoder:
    """Vocabulary of a model and its merge rules, ready to send to every task.

    Symbols are numbered from the best piece to the worst, so the merge with
    the smallest result comes first.  The number after the last stands for
    characters that no piece holds.
    """

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int], dropout: float, seed: int):
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in scores):
            raise ValueError("the model has pieces that span words")
        self.ids, self.byte_ids = ids, np.array(byte_ids, np.int32)
        self.dropout, self.seed = dropout, seed
        symbols = sorted(scores, key=lambda p: (-scores[p], p))
        symbols += sorted(set("".join(scores)) - set(scores))
        number = {p: i for i, p in enumerate(symbols)}
        self.none = len(symbols)
        self.id_of = np.array([*(ids.get(p, -1) for p in symbols), -1], np.int32)
        chars = {ord(p): i for p, i in number.items() if len(p) == 1}
        self.char_of = np.full(max(chars) + 2, self.none, np.int32)
        self.char_of[list(chars)] = list(chars.values())
        self.char_of[ord(" ")], self.char_of[ord(MARK)] = number.get(MARK, self.none), self.none
        self._index_pairs([(number[p[:i]], number[p[i:]], n) for p, n in number.items() for i in range(1, len(p)) if p[:i] in number and p[i:] in number])

    def _index_pairs(self, pairs: list[tuple[int, int, int]]) -> None:
        """Lay the rows of the sparse table left x right over each other where they leave gaps."""
        left, right, joined = np.array(pairs, np.int64).reshape(-1, 3).T
        size = 8 << max(len(pairs), 1).bit_length()
        self.slots = np.full(size + self.none + 1, -1, np.int64)
        self.offset = np.zeros(self.none + 1, np.int32)
        order = np.argsort(left, kind="stable")
        rows = np.split(order, np.flatnonzero(np.diff(left[order])) + 1) if len(pairs) else []
        draw = random.Random(0)
        for row in sorted(rows, key=len, reverse=True):
            at = right[row]
            while (self.slots[at] >= 0).any():
                at = right[row] + draw.randrange(size)
            self.offset[left[row[0]]] = at[0] - right[row[0]]
            self.slots[at] = left[row] << 32 | joined[row]

    @classmethod
    def from_model(cls, path: str, dropout: float = 0.1, seed: int = 0) -> "PieceEncoder":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = {model.id_to_piece(i): i for i in plain}
        bytes_of = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, bytes_of)):
            raise ValueError("the model has no pieces for single bytes")
        return cls({p: model.get_score(i) for p, i in pieces.items()}, pieces, bytes_of, dropout, seed)

    def _skipped(self, place, joined):
        """Whether the merge into ``joined`` at a place of a document is left out."""
        return (_mixed((place + joined * 0x9E3779B97F4A7C15) & _BITS) >> 11) < self.dropout * 2.0**53

    def _candidates(self, left: np.ndarray, right: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Agenda entries of neighbouring symbols: the piece they join to, then the row."""
        found = self.slots[self.offset[left] + right]
        return np.where(found >> 32 == left, (found & 0xFFFFFFFF) * WIDEST + row, _NEVER).astype(np.int32)

    def _merge_side_by_side(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray, width: int) -> None:
        """Carry out the merges of many short words, one merge of each word at a time.

        Every word is a column; the row below the last holds no symbol and
        serves as the neighbour of both ends.
        """
        n = len(starts)
        rows = np.arange(width)[:, None]
        inside = rows < sizes
        cells = np.where(inside, starts + rows, 0)
        part = np.full((width + 1, n), self.none, np.int32)
        part[:-1][inside] = symbols[cells[inside]]
        agenda = np.full((width + 1, n), _NEVER, np.int32)
        agenda[:-1] = self._candidates(part[:-1], part[1:], rows)
        cell = np.arange((width + 1) * n).reshape(width + 1, n)
        after, before = np.roll(cell, -1, 0).ravel(), np.roll(cell, 1, 0).ravel()
        flat, offers = part.ravel(), agenda.ravel()
        while True:
            best = agenda.min(axis=0)
            word = np.flatnonzero(best != _NEVER)
            if not len(word):
                break
            joined, row = np.divmod(best[word], WIDEST)
            at = row * n + word
            if self.dropout > 0:
                skipped = self._skipped(places[word] + row.astype(np.uint64), joined.astype(np.uint64))
                offers[at[skipped]] = _NEVER
                at, row, joined = at[~skipped], row[~skipped], joined[~skipped]
            gone = after[at]
            right, left = after[gone], before[at]
            flat[at], flat[gone], offers[gone] = joined, _GONE, _NEVER
            after[at], before[right] = right, at
            offers[at] = self._candidates(joined, flat[right], row)
            offers[left] = self._candidates(flat[left], joined, left // n)
        symbols[cells[inside]] = part[:-1][inside]

    def _merge_alone(self, parts: list[int], place: int) -> list[int]:
        """The same for one word of any length, with its agenda in a heap."""
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        agenda = []

        def offer(left: int, right: int) -> None:
            found = self.slots.item(self.offset.item(parts[left]) + parts[right])
            if found >> 32 == parts[left]:
                heappush(agenda, (found & 0xFFFFFFFF, left, right, parts[left], parts[right]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while agenda:
            joined, left, right, a, b = heappop(agenda)
            if after[left] != right or parts[left] != a or parts[right] != b or self._skipped(place + left, joined):
                continue
            parts[left], parts[right] = joined, _GONE
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return parts

    def encode_all(self, texts: list[str], keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has.

        The seed, a text's key and the place in the text decide which merges are skipped.
        """
        spaced = [" " + text if text else "" for text in texts]
        points = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        ends = np.cumsum([len(text) for text in spaced])
        begins = np.concatenate([[0], ends[:-1]])

        # The mark stands for a blank; a mark in the text itself must come back as one.
        blank, alone = points == ord(" "), (points == ord(MARK)) | (points == ord("\n"))
        first = blank | alone
        first[1:] &= ~(blank[1:] & blank[:-1])
        first[1:] |= alone[:-1]
        first[begins[ends > begins]] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(points))
        symbols = self.char_of[np.minimum(points, len(self.char_of) - 1)]
        text_of = np.searchsorted(ends, starts, side="right")
        hashes = np.array([xxhash.xxh64_intdigest(key, self.seed) for key in keys], np.uint64)
        places = hashes[text_of] + (starts - begins[text_of]).astype(np.uint64)

        shortest = 2
        for width in (w for w in _WIDTHS if w <= WIDEST):
            chosen = np.flatnonzero((sizes >= shortest) & (sizes <= width))
            step = max(1, (1 << 17) // width)
            for i in range(0, len(chosen), step):
                some = chosen[i : i + step]
                self._merge_side_by_side(symbols, starts[some], sizes[some], places[some], width)
            shortest = width + 1
        for i in np.flatnonzero(sizes >= shortest).tolist():
            word = slice(starts[i], starts[i] + sizes[i])
            symbols[word] = self._merge_alone(symbols[word].tolist(), int(places[i]))

        stays = np.flatnonzero(symbols != _GONE)
        ids = self.id_of[symbols[stays]]
        spelt = points[stays[ids < 0]]
        counts = np.ones(len(ids), np.int64)
        counts[ids < 0] += (spelt >= 0x80).astype(np.int64) + (spelt >= 0x800) + (spelt >= 0x10000)
        ids = np.repeat(ids, counts)
        ids[ids < 0] = self.byte_ids[np.frombuffer(spelt.tobytes().decode("utf-32-le").encode(), np.uint8)]
        so_far = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(stays, np.concatenate([[0], ends]))]
        return ids, np.diff(so_far)

    def encode(self, text: str, key: str = "") -> np.ndarray:
        """Ids of one whole text."""
        return self.encode_all([text], [key])[0]

    def texts_of_ids(self) -> list[bytes]:
        table = [b""] * (max(max(self.ids.values()), *self.byte_ids.tolist()) + 1)
        for piece, i in self.ids.items():
            table[i] = piece.replace(MARK, " ").encode()
        for value, i in enumerate(self.byte_ids):
            table[i] = bytes([value])
        return table


def _in_portions(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in portions with up to ``BYTES_AT_ONCE`` in one text column, or one row."""
    for batch in batches:
        begin = size = 0
        for i, more in enumerate(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_pylist()):
            if i > begin and size + more > BYTES_AT_ONCE:
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += more
        if batch.num_rows:
            yield batch.slice(begin)


def _pieces_of(encoder: PieceEncoder, keys: pa.Array, texts: pa.Array) -> pa.Array:
    ids, counts = encoder.encode_all([text or "" for text in texts.to_pylist()], [str(key) for key in keys.to_pylist()])
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    absent = pa.array(texts.is_null().to_pylist(), pa.bool_())  # a mask must not be part of a longer array
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)), mask=absent)


def _texts_of(table: list[bytes], pieces: pa.Array) -> pa.Array:
    texts = []
    for row in pieces:
        if not row.is_valid:
            texts.append(None)
            continue
        # The first piece starts with the blank that every text is given.
        texts.append(b"".join(map(table.__getitem__, row.values.to_numpy(zero_copy_only=False).tolist()))[1:].decode())
    return pa.array(texts, pa.string())


def _replace(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [i for i, column in enumerate(batch.schema.names) if column != name]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), values], [*(batch.schema.names[i] for i in kept), name])


def _with_field(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in docs.schema.fields if f.name != name), T.StructField(name, kind)])


def encode_pieces(
    docs: DataFrame, encoder: PieceEncoder, id_col: str = "doc_id", text_col: str = "text", pieces_col: str = "pieces"
) -> DataFrame:
    """``docs`` with the piece ids of each whole text in an array column."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_portions(batches, text_col):
            yield _replace(batch, pieces_col, _pieces_of(shared.value, batch.column(id_col), batch.column(text_col)))

    return docs.mapInArrow(run, _with_field(docs, pieces_col, T.ArrayType(T.IntegerType())))


def decode_pieces(docs: DataFrame, encoder: PieceEncoder, pieces_col: str = "pieces", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that each array of piece ids stands for."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder.texts_of_ids())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _replace(batch, text_col, _texts_of(shared.value, batch.column(pieces_col)))

    return docs.mapInArrow(run, _with_field(docs, text_col, T.StringType()))


def encode_and_verify(docs: DataFrame, encoder: PieceEncoder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, pieces, n_pieces, lossless)``: the pieces, and whether they decode to the text.

    One Python process does both for a portion of texts, so that a task needs no second one
    and holds few texts at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast((encoder, encoder.texts_of_ids()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value
        for batch in _in_portions(batches, "text"):
            ids, texts = batch.columns
            pieces = _pieces_of(model, ids, texts)
            same = [a == b for a, b in zip(texts.to_pylist(), _texts_of(table, pieces).to_pylist())]
            yield pa.RecordBatch.from_arrays([ids, pieces, pa.array(same, pa.bool_())], ["doc_id", "pieces", "lossless"])

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = [named.schema["doc_id"], T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("lossless", T.BooleanType())]
    encoded = named.mapInArrow(run, T.StructType(found))
    return encoded.select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "lossless")
