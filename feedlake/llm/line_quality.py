"""Document quality from a linear-chain conditional random field over lines.

Every line gets features of its own and of its neighbours; the field learns how good and bad lines
look and how they follow each other.  A document's score is the mean probability that a line is
good, weighted by line length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import crc_bucket, documents, record_groups, table, text_bytes

_BLANKS = b" \t\n\v\f\r"
_SETS = [bytes(range(65, 91)), bytes(range(48, 58)), b"#*$%&|<>~^_=+", b".,;:", b"!?", bytes(range(128, 256))]
N_OWN = len(_SETS) + 7


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features (with the neighbours' beside them) and lengths of the lines that hold a word; an empty text is one empty line."""
    lines = [x for x in text.split(b"\n") if x.strip(_BLANKS)] or [b""]
    own = np.zeros((len(lines), N_OWN), np.float32)
    seen: set[bytes] = set()
    for row, line in zip(own, lines):
        words = line.split()
        n, size = len(words) or 1, len(line) or 1
        for i, chars in enumerate(_SETS):
            row[i] = ((size - len(line.translate(None, chars))) / size) ** 0.5
        row[len(_SETS) :] = (
            np.log1p(n) / 4, np.log1p(size / n) / 2, len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
            line in seen, line[:1].islower(), line[-1:] in b".!?\"",
        )
        seen.add(line)
    around = np.zeros((len(lines) + 2, N_OWN), np.float32)
    around[1:-1] = own
    ends = np.zeros((len(lines), 2), np.float32)
    ends[0, 0] = ends[-1, 1] = 1
    return np.hstack([own, around[:-2], around[2:], ends, np.ones((len(lines), 1), np.float32)]), np.array([len(x) + 1 for x in lines], np.float64)


def marginals(odds: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``odds`` holds each line's log-odds of being good, ``sizes`` the lines per chain, ``moves`` the
    2 x 2 log-weights of one label after another.  Returns the probability of good per line, and
    the expected number of each move.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = [int(n) for n in np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")]
    emit = np.ones((len(odds), 2))
    emit[:, 1] = np.exp(np.clip(odds, -30, 30))
    emit /= emit.sum(1, keepdims=True)
    step = np.exp(moves)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = emit[at] * (forward[at - 1] @ step if t else 1)
        forward[at] = now / now.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        later = emit[at] * backward[at]
        joint = forward[at - 1][:, :, None] * step * later[:, None, :]
        expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        before = later @ step.T
        backward[at - 1] = before / before.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


class LineField:
    """Weights of the field, fitted by gradient ascent on the likelihood of whole chains."""

    def __init__(self, width: int):
        self.weights, self.moves = np.zeros(width), np.zeros((2, 2))

    def fit(self, features: list[np.ndarray], labels: list[int], rounds: int = 250, penalty: float = 1e-4) -> LineField:
        if not features:
            return self
        x, sizes = np.concatenate(features).astype(np.float64), np.array([len(f) for f in features])
        y = np.repeat(np.array(labels, float), sizes)
        share = np.repeat(1 / sizes, sizes)[:, None]  # every document counts alike, however long
        seen = np.zeros((2, 2))
        for label in (0, 1):
            seen[label, label] = (sizes - 1)[np.array(labels) == label].sum()
        pull, speed = np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)
        for i in range(1, rounds + 1):
            good, expected = marginals(x @ self.weights, sizes, self.moves)
            now = np.concatenate([((y - good)[:, None] * share * x).sum(0) / len(sizes) - penalty * self.weights, (seen - expected).ravel() / len(x) - penalty * self.moves.ravel()])
            pull, speed = 0.9 * pull + 0.1 * now, 0.99 * speed + 0.01 * now**2
            move = 0.1 * (pull / (1 - 0.9**i)) / (np.sqrt(speed / (1 - 0.99**i)) + 1e-8)
            self.weights += move[:-4]
            self.moves += move[-4:].reshape(2, 2)
        return self

    def score(self, features: list[np.ndarray], lengths: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(f) for f in features])
        good, _ = marginals(np.concatenate(features) @ self.weights, sizes, self.moves)
        ends = np.cumsum(sizes) - sizes
        weight = np.concatenate(lengths)
        return np.clip(np.add.reduceat(good * weight, ends) / np.add.reduceat(weight, ends), 0, 1)


def fit_field(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> LineField:
    """Learn from ``sample`` labelled documents, chosen by a hash of their ids; rows without a label or text are skipped."""
    chosen = labels.where("quality is not null").select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_good"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    texts = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).where("text is not null")

    def features(batches):
        for b in batches:
            own = [line_features(t)[0] for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("_good"), pa.array([x.tobytes() for x in own], pa.binary())], ["good", "features"])

    rows = text_bytes(texts, "_good").mapInArrow(features, "good int, features binary").collect()
    width = 3 * N_OWN + 3
    return LineField(width).fit([np.frombuffer(r["features"], np.float32).reshape(-1, width) for r in rows], [int(r["good"] > 0) for r in rows])


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text; null and empty texts score as one empty line."""

    def score(batches):
        for b in record_groups(batches, 8 << 20):
            lines = [line_features(t) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(field.score(*zip(*lines)))], ["doc_id", "score"])

    return text_bytes(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(score, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out quarter."""
    docs = documents(spark, tables_dir)
    labels = table(spark, tables_dir, "labels").where(crc_bucket("doc_id", 4) != 2)
    scored = score_documents(docs, fit_field(docs, labels))
    return scored.select("doc_id", (crc_bucket("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
