"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths (at most ``capacity`` entries) reaches the driver.  There the
plan is made: for the longest open piece, single lengths, pairs and triples are looked up by their
sum to fill the gap exactly, as often as their counts allow; what has no exact complement is
filled best fit first.  Pieces then find their place by their rank within their length, so packing
needs no pass over sequences and no length, however common, meets in one task.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.chunk_encoder import encoder
from feedlake.llm.common import documents, record_groups, stage, text_bytes, tokenizer_file

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut only where longer than ``capacity``."""

    def encode(batches):
        for b in record_groups(batches, 4 << 20):
            ids, counts = encoder(tokenizer).encode([t.decode("utf-8", "replace") for t in b.column("text").to_pylist()])
            rows, at = [], 0
            for doc, n in zip(b.column("doc_id").to_pylist(), counts.tolist()):
                own = np.append(ids[at : at + n], end_id).astype("<u4")
                at += n
                for i, s in enumerate(range(0, len(own), capacity)):
                    raw = own[s : s + capacity].tobytes()
                    rows.append((doc, i, s, len(raw) // 4, zlib.crc32(raw), *([raw] if with_ids else [])))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return text_bytes(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(encode, PIECES + ", ids binary" * with_ids)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each; together they use every piece once."""
    left = Counter({k: n for k, n in counts.items() if n})
    open_ = sum(1 << k for k in left)  # bit k: a piece of length k is left
    mirror = sum(1 << capacity - k for k in left)  # bit capacity - k, to look up all complements at once

    def take(length: int, times: int = 1) -> None:
        """Use up pieces; a negative number puts them back."""
        nonlocal open_, mirror
        had = left[length] > 0
        left[length] -= times
        if had != (left[length] > 0):
            open_ ^= 1 << length
            mirror ^= 1 << capacity - length

    def pair(gap: int) -> tuple[int, int] | None:
        """Two open lengths of sum ``gap``, the most unequal first."""
        both = open_ & mirror >> capacity - gap & ~1
        if gap % 2 == 0 and left[gap // 2] == 1:
            both &= ~(1 << gap // 2)
        low = (both & -both).bit_length() - 1
        return (gap - low, low) if both else None

    def complement(gap: int) -> tuple[int, ...] | None:
        """One, two or three open lengths of sum ``gap``."""
        if left[gap] > 0:
            return (gap,)
        if two := pair(gap):
            return two
        rest = open_ & (1 << gap) - 1
        while rest:
            first = rest.bit_length() - 1
            if 3 * first < gap:  # the longest of three is at least a third
                break
            rest ^= 1 << first
            take(first)
            two = pair(gap - first)
            take(first, -1)
            if two:
                return (first, *two)
        return None

    plan = []
    while open_:
        items = [open_.bit_length() - 1]
        take(items[0])
        while gap := capacity - sum(items):
            fits = open_ & (2 << gap) - 1
            if not fits:
                break
            for length in (found := complement(gap)) or (fits.bit_length() - 1,):
                items.append(length)
                take(length)
            if found:
                break
        uses = Counter(items)
        more = min(left[x] // n for x, n in uses.items())
        for x, n in uses.items():
            take(x, n * more)
        plan.append((tuple(items), 1 + more))
    return plan


def place(pieces: DataFrame, capacity: int, rows_per_group: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (a stored table with ``doc_id``, ``piece``, ``length``).

    Lengths over ``capacity`` cannot occur.  Pieces of one length are interchangeable, so ties and
    repeated rows are placed in any order, each once.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots: dict[int, list[tuple[int, int, int]]] = {}  # by length: first rank, first sequence, offset
    used: Counter = Counter()
    sequence = 0
    for items, times in plan_sequences(counts, capacity):
        offset = 0
        for length in items:
            slots.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = {k: np.array(v, np.int64) for k, v in slots.items()}

    salts = 1 + sum(counts.values()) // rows_per_group
    dealt = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n")).withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1).join(
        firsts.drop("_n"), ["length", "_salt"]
    )

    columns = pieces.columns

    def find(batches):
        for b in batches:
            length = b.column("length").to_numpy()
            rank = b.column("_rank").to_numpy() + b.column("_first").to_numpy()
            out = np.zeros((2, len(length)), np.int64)
            for x in np.unique(length):
                own, where = table[x], np.flatnonzero(length == x)
                slot = own[np.searchsorted(own[:, 0], rank[where], "right") - 1]
                out[0, where], out[1, where] = slot[:, 1] + rank[where] - slot[:, 0], slot[:, 2]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in columns), pa.array(out[0]), pa.array(out[1])], [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(find, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``) with their place in a sequence of ``capacity`` tokens.

    A null or empty text is one piece that holds only ``end_id``.  Other columns are ignored, an
    empty table gives no rows, and repeated documents are packed as often as they occur.
    ``with_ids`` adds the ids themselves as little-endian unsigned 32-bit integers.
    """
    return place(stage(cut_documents(docs, tokenizer, end_id, capacity, with_ids), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens of the lower-case word vocabulary."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
