"""Find and cut benchmark passages in training texts with a generalised suffix automaton.

All items' words form one automaton.  Streaming a text's words through it gives, at each word, the
longest run that occurs in any item; runs of at least ``window`` words (or a whole shorter item)
mark the words they cover.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, row_key, table, text_bytes

#: Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z.
_FOLD = bytes(c if chr(c).isdigit() or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class SuffixAutomaton:
    """Longest matches of a word stream against a set of items, and the items they come from."""

    def __init__(self, items: dict[str, bytes], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        texts = {k: [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(t)] for k, t in items.items()}
        texts = {k: t for k, t in texts.items() if t}
        self.shortest = min((min(len(t), window) for t in texts.values()), default=0)
        for t in texts.values():
            last = 0
            for word in t:
                last = self._extend(last, word)
        self.items: list[set[str]] = [set() for _ in self.next]
        self.whole: dict[int, list[tuple[int, str]]] = {}  # state: short items that end there
        for k, t in texts.items():
            state = 0
            for word in t:
                state = up = self.next[state][word]
                while up > 0 and k not in self.items[up]:
                    self.items[up].add(k)
                    up = self.link[up]
            if len(t) < window:
                self.whole.setdefault(state, []).append((len(t), k))

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, q: int, word: int) -> int:
        """The state that ``word`` leads to from ``p`` with exactly one word more than ``p``."""
        if self.length[p] + 1 == self.length[q]:
            return q
        clone = self._copy(q, self.length[p] + 1)
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        new, p = len(self.next) - 1, last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, self.next[p][word], word)
        return new

    def _run(self, ids: list[int], start: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        state = size = 0
        for i, word in enumerate(ids, start + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word not in self.next[state]:
                size = 0
                continue
            state, size = self.next[state][word], size + 1
            hit, up = 0, state
            if size >= self.window:
                hit = self.window
                while self.length[self.link[up]] >= self.window:
                    up = self.link[up]
                found |= self.items[up]
            if self.whole:
                while up > 0:
                    for n, item in self.whole.get(up, ()):
                        if n <= size:
                            hit = max(hit, n)
                            found.add(item)
                    up = self.link[up]
            if hit and spans and i - hit <= spans[-1][1]:
                spans[-1] = (min(spans[-1][0], i - hit), i)
                while len(spans) > 1 and spans[-1][0] <= spans[-2][1]:
                    spans[-2:] = [(min(spans[-2][0], spans[-1][0]), i)]
            elif hit:
                spans.append((i - hit, i))

    def scan(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Covered word ranges in order, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        ids = np.fromiter(map(self.vocabulary.get, text, repeat(-1)), np.int32, len(text))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids >= 0, [0]])))
        for a, b in edges.reshape(-1, 2):
            if b - a >= self.shortest:
                self._run(ids[a:b].tolist(), int(a), spans, found)
        return spans, found


def _automata(items: DataFrame, window: int, max_bytes: int) -> list:
    """One broadcast automaton per block of items, each block of about ``max_bytes`` of text at most."""
    spark = items.sparkSession
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, out = 1 + total // max_bytes, []
    for k in range(blocks):
        own: dict[str, bytes] = {}
        for n, r in enumerate(items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toLocalIterator()):
            own[f"{r['id']}\0{n}"] = bytes(r["text"])
        out.append(spark.sparkContext.broadcast(SuffixAutomaton(own, window)))
    return out


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_bytes: int = 8 << 20) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` covered words, the ``items`` found (sorted) and the covered ``spans``
    as byte ranges of the UTF-8 text.

    A null text has no words, an item without words matches nothing, items of fewer than ``window``
    words match whole, and repeated item ids count once.  Items beyond ``max_bytes`` are searched
    in blocks, one after the other within each task.
    """
    automata = _automata(items, window, max_bytes)

    def search(batches):
        for b in batches:
            rows = []
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                own = words(text)
                hit, names = np.zeros(0, bool), set()
                for a in automata:
                    spans, found = a.value.scan(own)
                    if spans:
                        hit = hit if hit.size else np.zeros(len(own), bool)
                        names |= {x.rpartition("\0")[0] for x in found}
                        for s, e in spans:
                            hit[s:e] = True
                ranges = []
                if hit.size:
                    at = [m.span() for m in _WORD.finditer(text)]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                    ranges = [{"start": at[s][0], "end": at[e - 1][1]} for s, e in edges.reshape(-1, 2)]
                rows.append((doc, len(own), int(hit.sum()), sorted(names), ranges))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_words", "n_hit", "items", "spans"])

    schema = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
    return text_bytes(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(search, schema)


def cut_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: covered spans are cut out, and documents of which more than
    ``max_share`` of the words are covered are dropped.  Texts without a hit stay as they are.
    Rows without a ``doc_id`` are searched too."""
    found = find_passages(docs.withColumn("doc_id", row_key()), items, window).where("n_hit > 0")
    hits = found.select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"), (F.col("n_hit") > max_share * F.col("n_words")).alias("_drop")).dropDuplicates(["_doc"])

    @F.udf("string")
    def without(text, spans):
        if text is None or spans is None:  # Spark may also ask for rows whose result it does not use
            return text
        raw, out, at = text.encode("utf-8", "surrogatepass"), [], 0
        for s in spans:
            out.append(raw[at : s["start"]])
            at = s["end"]
        return b"".join([*out, raw[at:]]).decode("utf-8", "surrogatepass")

    joined = docs.join(hits, row_key() == F.col("_doc"), "left").where("_drop is null or not _drop")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(without("text", "_spans"))
    return joined.withColumn("text", text).select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document repeats in runs of ten words, and how many words that covers."""
    found = find_passages(documents(spark, tables_dir), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
