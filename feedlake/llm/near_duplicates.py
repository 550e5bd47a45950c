"""Group documents whose sets of word shingles are similar, with PartEnum signatures.

The shingle domain is cut into partitions, as many as a size band needs: two similar sets of one band
differ in fewer shingles than there are partitions in use, so at least one partition has the same
content in both.  Every set enumerates such one-partition subsets, fullest first and no more than can
be damaged plus one, and similar sets are sure to share a signature.  Signatures only propose pairs;
the shingles themselves decide.

Copies are set aside by fingerprint.  In a group with one signature, all are first compared with one
member; of the others, only sets that stay in different components are compared with each other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.common import documents, record_groups, row_key, stage, text_bytes

WORDS = 5
SKETCH = 16  # longs of parity bits per set
LONG_SET = 1024  # shingles above which a set has a second sketch that grows with it
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return (x ^ (x >> _U(29))) * _U(0x9E3779B97F4A7C15)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles: ``WORDS`` words, or all words where there are fewer.

    Spark starts Python workers with one hash seed, so the same word has the same hash everywhere.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, _U)
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(_U)
    size = min(WORDS, len(words))
    n = len(words) - size + 1
    out = h[:n] + _U(size)
    for i in range(1, size):
        out = out * _U(0x9E3779B97F4A7C15) + h[i : i + n]
    return np.unique(_mix(out))


def signatures(items: np.ndarray) -> np.ndarray:
    """Signatures of a set at a Jaccard similarity of 0.75: sets that similar share at least one.

    Sets of a and b shingles that similar differ in at most (a + b) / 7.  Size bands end at powers of
    two; a set also signs for the next band if a similar set may lie there.  Signatures have 48 bits, since
    they make up most of what is shuffled and a chance match only proposes a pair.
    """
    n = len(items)
    if not n:
        return np.zeros(0, _U)
    band, most, out = (n - 1).bit_length(), n * 4 // 3, []
    for tag in range(band, max(band, (most - 1).bit_length()) + 1):
        cap = 1 << tag
        damage = (n + min(cap, most)) // 7
        parts = cap * 2 // 5 + 3
        part = ((items >> _U(32)) * _U(parts)) >> _U(32)  # rises with the sorted hashes
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sign = _mix(np.add.reduceat(items, starts) ^ _mix(part[starts] * _U(64) + _U(tag)))
        if len(starts) <= damage:  # too few partitions in use: single shingles sign as well
            out.append(_mix(items[: n - -(-3 * n // 4) + 1]))
        if len(starts) > damage + 1:
            filled = np.diff(np.append(starts, n))
            key = (_U(255) - np.minimum(filled, 255).astype(_U) << _U(56)) | (sign >> _U(8))
            sign = sign[np.argpartition(key, damage)[: damage + 1]]
        out.append(sign)
    return np.concatenate(out) >> _U(16)


def _signed_sets(docs: DataFrame, with_signatures: bool) -> DataFrame:
    """Per document: size and fingerprint of its set and, if asked for, its signatures unless a copy before it gave them.

    Signatures take more room than any other part, so they are made on the way into their shuffle and never stored.
    """

    def sign(batches):
        seen: set[int] = set()
        for b in record_groups(batches, 2 << 20):
            sizes, prints, rows = [], [], []
            for text in b.column("text").to_pylist():
                items = shingles(text)
                key = int(np.bitwise_xor.reduce(_mix(items + _U(len(items))))) if len(items) else 0
                new = with_signatures and len(items) > 0 and key not in seen
                if new:
                    seen.add(key)
                sizes.append(len(items))
                prints.append(key - (1 << 63))
                rows.append(signatures(items).view(np.int64) if new else np.zeros(0, np.int64))
            if len(seen) > 500_000:
                seen.clear()
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            columns = [b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(rows))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "print", "signatures"])

    return text_bytes(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(sign, "doc_id long, n_shingles long, print long, signatures array<long>")


def _chosen(docs: DataFrame, ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Texts of the documents in ``ids``, which are broadcast up to ``most`` rows."""
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return text_bytes(own.join(F.broadcast(ids) if ids.count() <= most else ids, "doc_id", "left_semi"), "doc_id")


def wide_parities(items: np.ndarray) -> bytes | None:
    """Parities over at least as many places as a long set has shingles; None for other sets."""
    if len(items) <= LONG_SET:
        return None
    places = 1 << (len(items) - 1).bit_length()
    odd = np.bincount((items >> _U(20)).astype(np.int64) % places, minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def fewest_differences(left: bytes, right: bytes) -> int:
    """Places whose parities differ: at most the number of shingles that only one of two sets has.

    Places are powers of two, so the halves of the longer sketch add up to one of half its length.
    """
    if len(left) < len(right):
        left, right = right, left
    while len(left) > len(right):
        half = len(left) // 2
        left = (int.from_bytes(left[:half]) ^ int.from_bytes(left[half:])).to_bytes(half)
    return (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()


def _sketches(texts: DataFrame) -> DataFrame:
    """Size of each set and the parities of how many of its shingles fall on each of ``SKETCH`` times 64 places."""

    def read(batches):
        for b in record_groups(batches, 2 << 20):
            sets = [shingles(t) for t in b.column("text").to_pylist()]
            places = np.zeros((len(sets), SKETCH * 64), np.uint8)
            for row, items in zip(places, sets):
                row[:] = np.bincount((items >> _U(20)).astype(np.int64) % (SKETCH * 64), minlength=SKETCH * 64) & 1
            bits = np.packbits(places, axis=1).view(np.int64)
            columns = [b.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(wide_parities, sets), pa.binary()), *(pa.array(np.ascontiguousarray(c)) for c in bits.T)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "wide", *(f"s{i}" for i in range(SKETCH))])

    return texts.mapInArrow(read, "doc_id long, n long, wide binary, " + ", ".join(f"s{i} long" for i in range(SKETCH)))


def _may_be_similar(a: str, b: str):
    """Sizes and parity sketches allow a similarity of 0.75; a differing parity bit is a differing shingle."""
    differing = sum(F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SKETCH))
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (7 * differing <= n + m)


def _wide_sketches_allow(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) without those of long sets that their wide sketches rule out."""
    wide = sketches.where(F.col("wide").isNotNull())
    left, right = wide.select(F.col("doc_id").alias("a"), F.col("n").alias("n"), F.col("wide").alias("left")), wide.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("wide").alias("right"))

    def compare(batches):
        for b in batches:
            rows = zip(*(b.column(c).to_pylist() for c in ("left", "right", "n", "m")))
            keep = [x is None or y is None or 7 * fewest_differences(x, y) <= n + m for x, y, n, m in rows]
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a", "left").join(right, "b", "left").select("a", "b", "left", "right", "n", "m").mapInArrow(compare, "a long, b long")


def _linked(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets are similar: 100 times the common ones >= 75 times all.

    Only documents in pairs that their sketches allow are read again.  Their texts travel, as these are smaller than their shingles.
    """
    near = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id")).join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
    near = stage(_wide_sketches_allow(near.where(_may_be_similar("x", "y")).select("a", "b"), sketches), "near")
    texts = stage(_chosen(docs, near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), "texts")
    both = near.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b").select("a", "b", "left", "right")

    def compare(batches):
        items = lru_cache(16)(shingles)
        for b in batches:
            keep = []
            for left, right in zip(b.column("left"), b.column("right")):
                x, y = items(left.as_py()), items(right.as_py())
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= 75 * (len(x) + len(y) - common))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``links`` (a, b).

    Alternates joining larger and smaller neighbours to the least one until nothing moves.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stage(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(small.union(least.select("a", "m")).distinct(), "links")


def group_similar(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links
    between documents whose 5-word shingle sets have a Jaccard similarity of 0.75 or more.

    Null texts and texts without words are linked with nothing.  Repeated ids give repeated rows.
    """
    signed = stage(_signed_sets(docs, False).drop("signatures"), "signed")
    bucket = Window.partitionBy("signature")
    shared = _signed_sets(docs, True).select("doc_id", F.explode("signatures").alias("signature")).select("signature", "doc_id", F.min("doc_id").over(bucket).alias("first"), F.max("doc_id").over(bucket).alias("last"), F.count("doc_id").over(bucket).alias("size"))
    shared = stage(shared.where("first <> last").select("signature", "doc_id", "first", "size"), "shared")
    sketches = stage(_sketches(_chosen(docs, shared.select("doc_id").distinct())), "sketches")

    real = signed.where("n_shingles > 0")
    firsts = real.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = stage(real.join(firsts, ["print", "n_shingles"]).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "copies")
    links = copies.union(stage(_linked(shared.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(), sketches, docs), "links"))
    groups = stage(components(links), "groups")

    # The first of each group has been compared with all others, so a group of two needs nothing more.
    others = shared.where("size > 2 and doc_id <> first").select("signature", "doc_id")
    placed = others.join(groups, F.col("doc_id") == F.col("node"), "left").select("signature", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("signature")
    rest = stage(placed.join(mixed, "signature").join(sketches.drop("wide"), "doc_id").distinct(), "rest")
    close = (F.col("x.signature") == F.col("y.signature")) & (F.col("x.component") < F.col("y.component")) & _may_be_similar("x", "y")
    pairs = rest.alias("x").join(rest.alias("y"), close).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    more = stage(_linked(pairs, sketches, docs), "links")
    if not more.isEmpty():
        groups = stage(components(links.union(more)), "groups")
    return signed.join(groups, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones: the one with the smallest id.

    A row without a ``doc_id`` goes by a hash of its text.  Rows with one id and text stay or go together.
    """
    away = group_similar(docs.withColumn("doc_id", row_key())).where("component_id <> doc_id").select(F.col("doc_id").alias("_away")).distinct()
    return docs.join(away, row_key() == F.col("_away"), "left_anti")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return group_similar(documents(spark, tables_dir))
