"""Byte-level BPE ids of whole texts, and texts back from ids, by the last token of every prefix.

The merges leave exactly one way to cut a byte string, and dropping its last token leaves the cut
of the shorter string.  So one token per byte prefix, the one it ends in, holds the cut of every
prefix.  It is found by trying the tokens that end there: only one fits behind the token that the
prefix before it ends in.  Text can then be appended without a second look at what came before,
and after an edit only the words around it are cut anew.

Vocabularies are rank files: a line per token, its bytes in base 64 and its id, which is also its
place in the order of merges.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, record_groups, tokenizer_file

#: Each match is cut into tokens by itself; the pattern belongs to the vocabulary files.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A place where a piece always starts, whatever stands further away: white space after something else.
WORD_END = regex.compile(r"(?<=\S)(?=\s)")

NEVER = float("inf")
STRIDE = 64


class ByteBpe:
    """Cuts text into the tokens of one rank file."""

    def __init__(self, path: str, max_pieces: int = 300_000):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        #: The longest token for each way to end: by the last three bytes, or by the whole of a shorter token.
        self.longest: dict[bytes, int] = {}
        for token, i in self.ranks.items():
            self.tokens[i] = token
            self.longest[token[-3:]] = max(len(token), self.longest.get(token[-3:], 0))
        self.sizes = [len(t) for t in self.tokens]
        self.lengths = np.array(self.sizes)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.max_pieces = max_pieces
        self.edges: dict[bytes, tuple[list, list] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _edges(self, token: bytes) -> tuple[list, list] | None:
        """The first and the last parts that a token has while it is merged from single bytes.

        Each part comes with the rank of the merge that ends it.  None if merging its bytes never
        gives the token: then no text ends in it.
        """
        if token not in self.edges:
            parts = [token[i : i + 1] for i in range(len(token))]
            first, last, now = [], [], -1
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(pairwise(parts)))
                if rank == NEVER:
                    break
                now = max(now, rank)
                if at == 0:
                    first.append((parts[0], now))
                if at == len(parts) - 2:
                    last.append((parts[-1], now))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = [(token, NEVER)]
            self.edges[token] = (first + whole, last + whole) if len(parts) == 1 else None
        return self.edges[token]

    def _fits(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart when their bytes stand side by side.

        Both grow by their own merges.  They fit if at no moment the two parts at the border would
        merge before either of them is taken up by its own side; of equal merges the left one goes first.
        """
        own = self._edges(self.tokens[token])
        if own is None:
            return False
        left, right = self._edges(self.tokens[before])[1], own[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def last_token(self, data: bytes, last: list[int | None], end: int) -> int:
        """The token that the first ``end`` bytes end in.

        ``last`` has a place for every prefix, by its length.  What is missing there is found out and
        stored, so a longer text goes on with the table of the shorter one.
        """
        find = self.ranks.get
        for start in range(max(0, end - self.longest.get(data[max(0, end - 3) : end], 2)), end):
            token = find(data[start:end])
            if token is None:
                continue
            if start:
                before = last[start]
                pair = (self.last_token(data, last, start) if before is None else before, token)
                fits = self.pairs.get(pair)
                if fits is None:
                    fits = self.pairs[pair] = self._fits(*pair)
            else:
                fits = self._edges(data[:end]) is not None
            if fits:
                last[end] = token
                return token
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def cut(self, data: bytes, last: list[int | None] | None = None) -> list[int]:
        """The tokens of a byte string; ``last`` is the table of a string that it begins with, if there is one."""
        last = [] if last is None else last
        last.extend([None] * (len(data) + 1 - len(last)))
        for end in range(STRIDE, len(data), STRIDE):  # keeps the search for earlier tokens short
            if last[end] is None:
                self.last_token(data, last, end)
        ids, end = [], len(data)
        while end:
            token = last[end]
            if token is None:
                token = self.last_token(data, last, end)
            ids.append(token)
            end -= self.sizes[token]
        return ids[::-1]

    def _packed(self, piece: bytes) -> bytes:
        whole = self.ranks.get(piece)
        return array("i", self.cut(piece) if whole is None else [whole]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text.  Each distinct piece is cut once and kept as packed ids, in a bounded table
        whose entries outlive it once if they are still in use."""
        pieces = PIECES.findall(text)
        if len(self.pieces) > self.max_pieces:
            self.older, self.pieces = self.pieces, {}
        if len(self.pairs) > self.max_pieces:
            self.pairs.clear()
        for p in set(pieces).difference(self.pieces):
            self.pieces[p] = self.older.get(p) or self._packed(p.encode())
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids in a row."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def edit(self, text: str, ids: np.ndarray, start: int, stop: int, new: str) -> tuple[str, np.ndarray]:
        """The text with ``new`` in place of ``text[start:stop]``, and its ids.

        Only the stretch from the last word end before the edit to the first one after it is encoded.
        """
        start, stop = min(start, len(text)), min(max(start, stop), len(text))
        lo = next((i for i in range(start - 1, 0, -1) if WORD_END.match(text, i)), 0)
        after = WORD_END.search(text, stop + 1)
        hi = after.start() if after else len(text)
        ends = np.cumsum(self.lengths[ids])
        kept = int(np.searchsorted(ends, len(text[:lo].encode()), "right"))
        rest = int(np.searchsorted(ends, len(text[:hi].encode()), "right"))
        return text[:start] + new + text[stop:], np.concatenate([ids[:kept], self.encode(text[lo:start] + new + text[stop:hi]), ids[rest:]])


_ENCODERS: dict[str, ByteBpe] = {}


def encoder(path: str) -> ByteBpe:
    """One encoder per file and Python worker, so that its table serves every task there."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ByteBpe(path)
    return _ENCODERS[path]


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each whole text, in one pass without a shuffle.

    A null text is empty and has no ids.  Repeated rows and null ids stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for b in record_groups(batches, 1 << 22):
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), _lists([bpe.encode(t) for t in b.column("text").to_pylist()])], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``decoded`` bytes; null ids decode to nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                ids = part.column("ids").fill_null([])
                flat = ids.flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(bpe.lengths[flat])])[np.cumsum([0, *ids.value_lengths().to_pylist()])].astype(np.int32)
                decoded = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(bpe.decode(flat))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def edit_texts(edits: DataFrame, path: str) -> DataFrame:
    """Texts and ids after an edit each: ``doc_id``, ``text``, ``ids``.

    ``edits`` has ``doc_id``, the old ``text`` with its ``ids``, and ``new``, which replaces the
    characters from ``start`` up to ``stop``; an append starts and stops at the text's length.  Nulls
    in ``text`` and ``new`` are empty; places beyond the text mean its end, null ones its beginning.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for b in record_groups(batches, 1 << 22):
            rows = zip(*(b.column(c).to_pylist() for c in ("text", "ids", "start", "stop", "new")))
            done = [bpe.edit(text, np.array(ids or [], np.int32), start, stop, new) for text, ids, start, stop, new in rows]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([t for t, _ in done], pa.string()), _lists([i for _, i in done])], ["doc_id", "text", "ids"])

    given = edits.select(
        F.col("doc_id").cast("long").alias("doc_id"), "ids", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "new")),
        *(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("long").alias(c) for c in ("start", "stop")),
    )
    return given.mapInArrow(run, "doc_id long, text string, ids array<int>")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(documents(spark, tables_dir), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
