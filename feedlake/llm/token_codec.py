"""Token ids as compact files: an adaptive context-mixing range coder over independent blocks.

Each id is coded in one step, by a mixture of three predictions: the counts of all ids so far; the id
that last followed the previous id; and the one that last followed the previous two.  The hit rates of
the latter two, kept per confidence, are their weights.  A range coder spends bits by the mixed
frequencies.  Numpy advances thousands of blocks by one id at a time, and all of them share one model,
so that each learns from the others.  Every block carries a checksum.

A segment (one row of the stored table) holds whole documents: a header of document ids, lengths,
block sizes and checksums, then the coded words of its blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.chunk_encoder import encoder
from feedlake.llm.common import documents, record_groups, stage, text_bytes, tokenizer_file

MAGIC = b"IDS3"
BLOCK, TOGETHER = 1024, 4096
PAIRS = 1 << 18  # places for the id that follows two others
_TOP, _BOTTOM, _16 = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)


class _Model:
    """What each of ``n`` blocks expects next, from what all of them held so far.

    The range is shared out among the id that last followed the previous one, the id that last followed the
    previous two, and the counts of all ids.  How often the first two were right before, for each pair of
    confidences, decides how much of the range they get.
    """

    def __init__(self, n: int, vocabulary: int):
        self.vocabulary, self.units = vocabulary, 16 << int(vocabulary - 1).bit_length()
        self.counts, self.rights = np.zeros(vocabulary, np.int64), np.tile([1, 1, 8], (128, 1))
        self.after_one, self.after_two = np.zeros(1 << 16, np.int32), np.zeros(PAIRS, np.int32)  # the id times 8, plus the confidence
        self.last, self.before = np.zeros(n, np.int32), np.zeros(n, np.int32)
        self.weigh()

    def weigh(self) -> None:
        """Share out the range anew by the counts so far."""
        size = 1 + self.counts * (self.units - self.vocabulary) // max(1, int(self.counts.sum()))
        self.size, self.start = size.astype(np.int32), (np.cumsum(size) - size).astype(np.int32)
        self.id_at = np.repeat(np.arange(self.vocabulary, dtype=np.min_scalar_type(self.vocabulary)), size)
        one, two, none = self.rights.T
        self.one = np.clip(len(self.id_at) * one // none, 1, 64 * self.units).astype(np.int32)
        self.both = self.one + np.clip(len(self.id_at) * two // none, 1, 64 * self.units).astype(np.int32)

    def predict(self, n: int) -> np.ndarray:
        """Look up the predictions of the first ``n`` blocks; returns the units that each shares out."""
        self.place = self.last[:n] & 0xFFFF, (self.last[:n] * 0x9E3B ^ self.before[:n] * 0x6A2F1) >> 5 & PAIRS - 1
        self.held = self.after_one.take(self.place[0]), self.after_two.take(self.place[1])
        self.first, self.second = (h >> 3 for h in self.held)
        self.case = (self.held[0] & 7) << 3 | self.held[1] & 7 | (self.first == self.second) * np.int32(64)
        self.w1, self.w2 = self.one.take(self.case), self.both.take(self.case)
        return self.w2 + np.int32(len(self.id_at))

    def find(self, unit: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold ``unit``."""
        ids = self.id_at.take(np.maximum(unit - self.w2, 0)).astype(np.int32)
        return np.where(unit < self.w1, self.first, np.where(unit < self.w2, self.second, ids))

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First unit and size of the ids' intervals."""
        self.hits = self.first == ids, self.second == ids
        low = np.where(self.hits[0], 0, np.where(self.hits[1], self.w1, self.w2 + self.start.take(ids)))
        return low, np.where(self.hits[0], self.w1, np.where(self.hits[1], self.w2 - self.w1, self.size.take(ids)))

    def learn(self, ids: np.ndarray, judge: bool) -> None:
        """Take in the ids last asked for in ``interval``; ``judge`` also counts which predictions were right."""
        for table, place, held, hit in zip((self.after_one, self.after_two), self.place, self.held, self.hits):
            table[place] = np.where(hit, np.minimum(held + 1, held | 7), np.where(held & 7 > 1, held - 2, ids << 3))
        if judge:
            outcome = np.where(self.hits[0], 0, np.where(self.hits[1], 1, 2))
            self.rights += np.bincount(self.case * 3 + outcome, minlength=384).reshape(128, 3)
        self.before[: len(ids)] = self.last[: len(ids)]
        self.last[: len(ids)] = ids


def _blocks(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the blocks for ``n`` ids, larger ones first, and where each begins."""
    blocks = max(1, -(-n // BLOCK))
    sizes = np.full(blocks, n // blocks) + (np.arange(blocks) < n % blocks)
    return sizes, np.cumsum(sizes) - sizes


def _settle(low: np.ndarray, span: np.ndarray, shift) -> None:
    """Move finished high words out of the intervals; ``shift`` is told which blocks move."""
    todo = np.flatnonzero(((low ^ (low + span)) < _TOP) | (span < _BOTTOM))
    while todo.size:
        a, b = low[todo], span[todo]
        same = (a ^ (a + b)) < _TOP
        b = np.where(same, b, (~a + np.uint64(1)) & (_BOTTOM - np.uint64(1)))
        shift(todo, a)
        a, b = a << _16, b << _16
        low[todo], span[todo] = a, b
        todo = todo[((a ^ (a + b)) < _TOP) | (b < _BOTTOM)]


def _code_blocks(grid: np.ndarray, sizes: np.ndarray, vocabulary: int, low: np.ndarray, span: np.ndarray, shift, code: np.ndarray | None = None) -> None:
    """Narrow the blocks' intervals by one row of ``grid`` after the other; with ``code``, find the rows' ids from it first."""
    model = _Model(len(sizes), vocabulary)
    weighed = 0
    for i in range(sizes[0]):
        if i - weighed > weighed // 4:
            model.counts += np.bincount(grid[weighed:i].ravel(), minlength=vocabulary)
            model.weigh()
            weighed = i
        n = np.count_nonzero(sizes > i) if i == sizes[0] - 1 else len(sizes)
        total = model.predict(n)
        unit = span[:n] // total.astype(np.uint64)
        if code is not None:
            grid[i, :n] = model.find(np.minimum((code[:n] - low[:n]) // unit, (total - 1).astype(np.uint64)).astype(np.int32))
        ids = grid[i, :n]
        first, size = model.interval(ids)
        low[:n] += first.astype(np.uint64) * unit
        span[:n] = size.astype(np.uint64) * unit
        _settle(low[:n], span[:n], shift)
        model.learn(ids, i % 4 == 0 or i < 16)


def _encode_blocks(ids: np.ndarray, sizes: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words each block takes, and the words of all in a row."""
    blocks = len(sizes)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, ~np.uint64(0))
    out, used = np.zeros((sizes[0] * 2 + 12, blocks), np.uint16), np.zeros(blocks, np.int64)

    def shift(which, a):
        out[used[which], which] = a >> np.uint64(48)
        used[which] += 1

    grid = np.zeros((blocks, sizes[0]), np.int32)
    grid[np.arange(sizes[0]) < sizes[:, None]] = ids
    _code_blocks(np.ascontiguousarray(grid.T), sizes, vocabulary, low, span, shift)
    for _ in range(4):
        shift(np.arange(blocks), low)
        low <<= _16
    return used, out.T[np.arange(len(out)) < used[:, None]]


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ``ids`` (each below ``vocabulary``) as a header of block sizes and checksums, then the blocks."""
    ids = np.asarray(ids, np.int32)
    sizes, starts = _blocks(len(ids))
    groups = [slice(k, k + TOGETHER) for k in range(0, len(sizes), TOGETHER)]
    used, words = zip(*(_encode_blocks(ids[starts[g][0] :][: sizes[g].sum()], sizes[g], vocabulary) for g in groups))
    raw = ids.astype("<u4")
    sums = np.array([zlib.crc32(raw[s : s + n]) for s, n in zip(starts, sizes)], "<u4")
    return struct.pack("<QI", len(ids), vocabulary) + np.concatenate(used).astype("<u4").tobytes() + sums.tobytes() + np.concatenate(words).astype("<u2").tobytes()


def _decode_blocks(sizes: np.ndarray, words: np.ndarray, at: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids of the blocks whose words begin at ``at``."""
    blocks = len(sizes)
    low, span, code = np.zeros(blocks, np.uint64), np.full(blocks, ~np.uint64(0)), np.zeros(blocks, np.uint64)

    def shift(which, _):
        code[which] = code[which] << _16 | words[np.minimum(at[which], len(words) - 1)]
        at[which] += 1

    for _ in range(4):
        shift(np.arange(blocks), None)
    grid = np.zeros((sizes[0], blocks), np.int32)
    _code_blocks(grid, sizes, vocabulary, low, span, shift, code)
    return grid.T[np.arange(sizes[0]) < sizes[:, None]]


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of ``encode_ids``; raises ValueError if a block does not match its checksum."""
    count, vocabulary = struct.unpack_from("<QI", data)
    sizes, starts = _blocks(count)
    blocks = len(sizes)
    used = np.frombuffer(data, "<u4", blocks, 12).astype(np.int64)
    sums = np.frombuffer(data, "<u4", blocks, 12 + 4 * blocks)
    words = np.append(np.frombuffer(data, "<u2", -1, 12 + 8 * blocks), np.zeros(8, np.uint16)).astype(np.uint64)
    at = np.cumsum(used) - used
    groups = [slice(k, k + TOGETHER) for k in range(0, blocks, TOGETHER)]
    out = np.concatenate([_decode_blocks(sizes[g], words, at[g], vocabulary) for g in groups]).astype("<u4")
    for b, (s, n) in enumerate(zip(starts, sizes)):
        if zlib.crc32(out[s : s + n]) != sums[b]:
            raise ValueError(f"block {b} does not match its checksum")
    return out


def pack_segment(doc_ids: list[int], lengths: np.ndarray, ids: np.ndarray, vocabulary: int) -> bytes:
    return MAGIC + struct.pack("<I", len(doc_ids)) + np.array(doc_ids, "<i8").tobytes() + np.asarray(lengths, "<i8").tobytes() + encode_ids(ids, vocabulary)


def unpack_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, lengths, and all ids in a row."""
    if data[:4] != MAGIC:
        raise ValueError("not a segment of token ids")
    (n,) = struct.unpack_from("<I", data, 4)
    return np.frombuffer(data, "<i8", n, 8), np.frombuffer(data, "<i8", n, 8 + 8 * n), decode_ids(data[8 + 16 * n :])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, segment_ids: int = 4 << 20) -> DataFrame:
    """Encode all ``docs`` in ascending ``doc_id`` order and return the stored table of segments.

    Columns: ``part`` and ``before`` (the range of ids and the tokens before the segment within it),
    ``n_ids`` and ``segment``.  Null and empty texts hold only ``end_id``; documents with one id stand
    side by side in any order; an empty table gives no segments.
    """

    def write(batches):
        vocabulary, part, before = None, TaskContext.get().partitionId(), 0
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def segment():
            data = pack_segment([d for d, _ in held], np.array([len(x) for _, x in held]), np.concatenate([x for _, x in held]), vocabulary)
            columns = [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([size], pa.int64()), pa.array([data], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "before", "n_ids", "segment"])

        for b in record_groups(batches, 4 << 20):
            own = encoder(tokenizer)
            vocabulary = max(own.tokenizer.get_vocab_size(), end_id + 1)
            ids, counts = own.encode([t.decode("utf-8", "replace") for t in b.column("text").to_pylist()])
            at = 0
            for doc, n in zip(b.column("doc_id").to_pylist(), counts.tolist()):
                held.append((doc, np.append(ids[at : at + n], end_id).astype(np.int32)))
                at, size = at + n, size + n + 1
                if size >= segment_ids:
                    yield segment()
                    held, before, size = [], before + size, 0
        if held:
            yield segment()

    ordered = text_bytes(docs, F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stage(ordered.mapInArrow(write, "part int, before long, n_ids long, segment binary"), "token-files")


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """Per document of ``write_token_files``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``."""
    sizes = {r["part"]: r["n"] for r in files.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    first, total = {}, 0
    for part in sorted(sizes):
        first[part], total = total, total + sizes[part]

    def read(batches):
        for b in batches:
            for part, before, segment in zip(*(b.column(c) for c in ("part", "before", "segment"))):
                doc_ids, lengths, ids = unpack_segment(segment.as_py())
                ends = np.cumsum(lengths)
                raw = [ids[e - n : e].tobytes() for n, e in zip(lengths, ends)]
                columns = [pa.array(doc_ids), pa.array(first[part.as_py()] + before.as_py() + ends - lengths), pa.array(lengths), pa.array([zlib.crc32(r) for r in raw], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(raw, pa.binary())] * with_ids, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: 4 + with_ids])

    return files.select("part", "before", "segment").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def stored_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' byte-level token ids as coded files, then read back where each document lies."""
    return read_token_files(write_token_files(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), end_id=2))
