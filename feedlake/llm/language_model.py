"""Score whole documents with a gated recurrent language model.

Word counts come from every training document.  Frequent words, found in a sample, are counted and
looked up inside the tasks; all other words travel by hash to meet their counts.  The network reads a
document word by word, carrying its state over windows to the end.  Its output is factored: first a
class of words by frequency, then the word within the class.  Words outside its vocabulary share one
class, in which they are as likely as their counts say, so the score is the probability of any text.

Training is truncated backpropagation in numpy over every training document: each round takes
another part of them, its tasks learn side by side, and their weights are averaged after it.
"""

from __future__ import annotations

import math
from collections import Counter
from copy import deepcopy
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.common import crc_bucket, documents, record_groups, stage, text_bytes

END = b""  # closes every text; no word is empty
SIZE, PER_CLASS, CLASSES = 16, 64, 64
VOCABULARY = PER_CLASS * CLASSES
SMOOTH = 0.1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _choose(x: np.ndarray, chosen: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the ``chosen`` column of each row under a softmax; with ``learn``, also its gradient."""
    rows = np.arange(len(x))
    x -= x.max(1, keepdims=True)
    value = x[rows, chosen]
    shares = np.exp(x, out=x)
    total = shares.sum(1)
    if learn:
        shares /= -total[:, None]
        shares[rows, chosen] += 1
    return value - np.log(total), shares if learn else None


class RecurrentModel:
    """Weights by name; word ids run by falling frequency, and ``VOCABULARY`` stands for any other word."""

    def __init__(self, counts: np.ndarray, seed: int = 5):
        """``counts``: how often each word id (and, last, any other word) occurs in training texts."""
        rng = np.random.default_rng(seed)
        start = np.log(counts + 1.0)
        classes = np.append(np.add.reduceat(counts[:-1], np.arange(0, VOCABULARY, PER_CLASS)), counts[-1])
        self.w = {
            "input": rng.normal(0, 0.1, (VOCABULARY + 1, 3 * SIZE)), "state": rng.normal(0, 0.2, (SIZE, 3 * SIZE)),
            "class": np.zeros((SIZE + 1, CLASSES + 1)), "word": np.zeros((CLASSES, SIZE + 1, PER_CLASS)),
        }
        self.w["class"][-1] = np.log(classes + 1.0) - np.log(counts.sum() + 1.0)
        self.w["word"][:, -1] = start[:-1].reshape(CLASSES, PER_CLASS) - start[:-1].reshape(CLASSES, PER_CLASS).max(1, keepdims=True)
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def step(self, state: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state after words whose input weights are ``given``, and what learning needs of the step."""
        own = state @ self.w["state"]
        gates = _sigmoid(given[:, : 2 * SIZE] + own[:, : 2 * SIZE])
        keep, reset = gates[:, :SIZE], gates[:, SIZE:]
        new = np.tanh(given[:, 2 * SIZE :] + reset * own[:, 2 * SIZE :])
        return new + keep * (state - new), (state, own, keep, reset, new)

    def output(self, states: np.ndarray, ids: np.ndarray, learn: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each id after its state; with ``learn``, also adds up gradients."""
        one = np.hstack([states, np.ones((len(states), 1), np.float32)])
        group = ids // PER_CLASS
        total, off = _choose(one @ self.w["class"], group, learn is not None)
        back = None
        if learn is not None:
            learn["class"] += one.T @ off
            back = off @ self.w["class"].T
        order = np.argsort(group.astype(np.uint8), kind="stable")
        bounds = np.searchsorted(group[order], np.arange(CLASSES + 1))
        order = order[: bounds[-1]]
        # Each class has its own weights; all else is done for all classes at once.
        own, inner = one[order], np.empty((len(order), PER_CLASS), np.float32)
        parts = [(c, slice(bounds[c], bounds[c + 1])) for c in np.flatnonzero(np.diff(bounds))]
        for c, at in parts:
            np.matmul(own[at], self.w["word"][c], out=inner[at])
        log, off = _choose(inner, ids[order] % PER_CLASS, learn is not None)
        total[order] += log
        if learn is not None:
            for c, at in parts:
                learn["word"][c] += own[at].T @ off[at]
                np.matmul(off[at], self.w["word"][c].T, out=own[at])
            back[order] += own
        return total, None if back is None else back[:, :-1]

    def score(self, ids: np.ndarray, sizes: np.ndarray, window: int = 24) -> np.ndarray:
        """Natural log-probability of each text; ``ids`` holds the texts in a row, each with its end."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        total, state = np.zeros(len(sizes)), np.zeros((len(sizes), SIZE), np.float32)
        before = np.zeros(len(sizes), np.int64)
        at, longest = 0, int(sizes[0]) if len(sizes) else 0
        while at < longest:
            states, texts, wanted = [], [], []
            steps = window if len(state) > 64 else 16 * window
            for t in range(at, min(at + steps, longest)):
                n = int(np.searchsorted(-sizes, -t, "left"))
                state, before = state[:n], before[:n]
                state, _ = self.step(state, self.w["input"][before])
                before = ids[starts[:n] + t]
                states.append(state)
                texts.append(np.arange(n))
                wanted.append(before)
            log, _ = self.output(np.concatenate(states), np.concatenate(wanted))
            total += np.bincount(np.concatenate(texts), log, len(total))
            at += steps
        out = np.empty(len(total))
        out[order] = total
        return out

    def learn(self, ids: np.ndarray, sums: dict[str, np.ndarray], lanes: int = 128, window: int = 16, rate: float = 0.05) -> None:
        """Truncated backpropagation over texts in a row, read by ``lanes`` readers side by side."""
        lanes = min(lanes, -(-len(ids) // window))
        steps = -(-len(ids) // lanes)
        given, wanted, real = np.zeros((3, lanes * steps), np.int64)
        given[: len(ids)], wanted[: len(ids) - 1], real[: len(ids)] = ids, ids[1:], 1  # the last text ends, too
        table, wanted, real = (x.reshape(lanes, steps).T for x in (given, wanted, real))
        state = np.zeros((lanes, SIZE), np.float32)
        for at in range(0, steps, window):
            end = min(at + window, steps)
            states, kept = [], []
            given, inside = self.w["input"][table[at:end]], (table[at:end] != 0)[:, :, None].astype(np.float32)
            for t in range(end - at):
                state = state * inside[t]  # the end of a text clears the state
                state, own = self.step(state, given[t])
                states.append(state)
                kept.append(own)
            grad = {k: np.zeros_like(v) for k, v in self.w.items() if k != "input"}
            filled = np.flatnonzero(real[at:end])
            back, later = np.zeros(((end - at) * lanes, SIZE), np.float32), np.zeros((lanes, SIZE), np.float32)
            _, back[filled] = self.output(np.concatenate(states)[filled], wanted[at:end].ravel()[filled], grad)
            back, to_input = back.reshape(-1, lanes, SIZE), np.empty((end - at, lanes, 3 * SIZE), np.float32)
            to_state = np.empty((lanes, 3 * SIZE), np.float32)
            for t in range(end - at - 1, -1, -1):
                before, own, keep, reset, new = kept[t]
                d, drop = back[t] + later, 1 - keep
                inner = d * drop * (1 - new**2)
                to_state[:, :SIZE] = d * (before - new) * keep * drop
                to_state[:, SIZE : 2 * SIZE] = inner * own[:, 2 * SIZE :] * reset * (1 - reset)
                to_state[:, 2 * SIZE :] = inner
                to_input[t] = to_state
                to_state[:, 2 * SIZE :] *= reset
                grad["state"] += before.T @ to_state
                later = (d * keep + to_state @ self.w["state"].T) * inside[t]
            for k, g in grad.items():
                g /= lanes
                sums[k] += g * g
                self.w[k] += rate * g / np.sqrt(sums[k] + 1e-6)
            words = table[at:end].ravel()
            order = np.argsort(words, kind="stable")
            seen, first = np.unique(words[order], return_index=True)
            g = np.add.reduceat(to_input.reshape(-1, 3 * SIZE)[order], first) / lanes
            sums["input"][seen] += g * g
            self.w["input"][seen] += rate * g / np.sqrt(sums["input"][seen] + 1e-6)


def frequent_words(docs: DataFrame, sample: int = 5000, most: int = 131_072) -> list[bytes]:
    """The end mark and up to ``most`` words that are frequent in ``sample`` documents.

    Only where a word is counted depends on this list, never a count."""

    def count(batches):
        found = Counter()
        for b in batches:
            for text in b.column("text").to_pylist():
                found.update(text.lower().split())
        top = found.most_common(most)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample)
    words = text_bytes(docs.join(F.broadcast(ids), "doc_id", "left_semi"), "doc_id").mapInArrow(count, "word binary, n long")
    top = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [END, *(bytes(r["word"]) for r in top.select("word").collect())]


def _key(doc: int | None, text: bytes) -> int:
    """Tells documents apart, also where an id repeats with another text."""
    return hash((doc, text))


def count_words(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """Training counts of all words, as stored rows of (``doc``, ``n``, ``count``, ``first``).

    A row with a null ``doc`` is a frequent word, with its place in ``words`` as ``n``; the others are a
    document's other words.  ``first`` marks one row per word.
    """
    known = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(words)})
    names = ["word", "doc", "n", "trained"]

    def count(batches):
        place, total = known.value, np.zeros(len(known.value), np.int64)
        for b in record_groups(batches, 8 << 20):
            rows, trained = [], [np.zeros(0, np.int64)]
            for doc, train, text in zip(*(b.column(c).to_pylist() for c in ("doc_id", "train", "text"))):
                own = text.lower().split()
                at = np.fromiter(map(place.get, own, repeat(-1)), np.int64, len(own))
                other = [own[i] for i in np.flatnonzero(at < 0)]
                hashes, n = np.unique(np.fromiter(map(hash, other), np.int64, len(other)), return_counts=True)
                rows.append((hashes, np.full(len(n), _key(doc, text)), n, n * train))
                if train:
                    trained.append(at[at >= 0])
            total += np.bincount(np.concatenate(trained), minlength=len(total))
            total[0] += len(trained) - 1  # one end per text
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names)
        at = np.flatnonzero(total)
        frequent = list(place)
        hashes = pa.array([hash(frequent[i]) for i in at.tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays([hashes, pa.nulls(len(at), pa.int64()), pa.array(at), pa.array(total[at])], names)

    rows = text_bytes(docs, "doc_id", "train").mapInArrow(count, "word long, doc long, n long, trained long")
    word = Window.partitionBy("word")
    return stage(rows.select("doc", "n", F.sum("trained").over(word).alias("count"), (F.row_number().over(word.orderBy("doc")) == 1).alias("first")), "words")


def train_model(docs: DataFrame, words: list[bytes], counts: np.ndarray, rounds: int = 2, bytes_per_task: int = 16 << 20, together: int = 32) -> RecurrentModel:
    """Learn from every training document once, another part of them in each round; tasks grow with the data,
    and their weights are averaged in steps of about ``together`` tasks.

    ``words`` and ``counts``: the vocabulary by falling frequency, and how often all other words occur (last).
    """
    spark = docs.sparkSession
    model = RecurrentModel(counts)
    names = list(model.w)
    for r in range(rounds):
        given = spark.sparkContext.broadcast((words, model))

        def learn(batches):
            own, start = given.value[0], deepcopy(given.value[1])  # later tasks in this worker begin from the same weights
            place, sums, learned = {w: i for i, w in enumerate(own)}, {k: np.full_like(v, 1e-3) for k, v in start.w.items()}, 0
            for b in record_groups(batches, 4 << 20):
                texts = [[END, *t.lower().split()] for t in b.column("text").to_pylist()]
                flat = [w for t in texts for w in t]
                start.learn(np.fromiter(map(place.get, flat, repeat(VOCABULARY)), np.int64, len(flat)), sums)
                learned += len(flat)
            if learned:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), *(pa.array([x] * len(names), pa.int64()) for x in (TaskContext.get().partitionId(), learned)), pa.array([start.w[k].tobytes() for k in names], pa.binary())],
                    ["name", "task", "n", "weights"],
                )

        def average(frame: pd.DataFrame) -> pd.DataFrame:
            n = frame["n"].sum()
            mean = sum(np.frombuffer(w, np.float32) * (own / n) for w, own in zip(frame["weights"], frame["n"]))
            return pd.DataFrame({"name": frame["name"][:1], "task": frame["task"][:1], "n": [n], "weights": [mean.astype(np.float32).tobytes()]})

        part = docs.where(F.col("train") & (F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == r))
        size = part.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        tasks, schema = 1 + size // bytes_per_task, "name string, task long, n long, weights binary"
        found = text_bytes(part.repartition(tasks, F.xxhash64("doc_id", "text")), "doc_id").mapInArrow(learn, schema)
        while tasks:
            tasks //= together
            found = found.withColumn("task", F.pmod("task", F.lit(max(tasks, 1)))).groupBy("name", "task").applyInPandas(average, schema)
        for row in found.collect():
            model.w[row["name"]] = np.frombuffer(row["weights"], np.float32).reshape(model.w[row["name"]].shape).copy()
    return model


def score_documents(docs: DataFrame, train) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens`` (with the end), ``n_known``, ``train_tokens``, ``base_score`` by
    word counts alone and ``score`` by the network, both as log10 of the text's probability.

    ``train`` says which rows to learn from.  Null texts are empty and hold only the end.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    words = frequent_words(docs.where("train"))
    rows = count_words(docs, words)
    counts = np.zeros(len(words), np.int64)
    for r in rows.where("doc is null").groupBy("n").agg(F.max("count").alias("count")).collect():
        counts[r["n"]] = r["count"]
    every = rows.where("first and count > 0").agg(F.sum("count"), F.count(F.lit(1))).first()
    tokens, distinct = every[0] or 0, every[1]

    order = np.concatenate([[0], 1 + np.argsort(-counts[1:], kind="stable")])[:VOCABULARY]
    inside = np.append(counts[order], np.zeros(VOCABULARY - len(order), np.int64))
    rest, rest_distinct = int(tokens - inside.sum()), int(distinct - (inside > 0).sum())
    model = train_model(docs, [words[i] for i in order], np.append(inside, rest))
    ids = np.full(len(words), VOCABULARY)
    ids[order] = np.arange(len(order))
    given = spark.sparkContext.broadcast(({w: i for i, w in enumerate(words)}, counts, ids, model))
    rest_mass = math.log10(rest + SMOOTH * (rest_distinct + 1))

    def score(batches):
        place, counts, ids, model = given.value
        logs = np.log10(counts + SMOOTH)
        for b in record_groups(batches, 12 << 20):
            texts, docs_ = b.column("text").to_pylist(), b.column("doc_id").to_pylist()
            split = [t.lower().split() + [END] for t in texts]
            sizes = np.array([len(x) for x in split])
            at = np.fromiter(map(place.get, (w for x in split for w in x), repeat(-1)), np.int64, int(sizes.sum()))
            starts, frequent = np.cumsum(sizes) - sizes, at >= 0
            network = np.where(frequent, ids[at], VOCABULARY)
            own = np.where(frequent, logs[at], 0)
            outside = network == VOCABULARY
            total = lambda x: np.add.reduceat(x, starts)
            value = model.score(network, sizes) / math.log(10) + total(own * outside) - total(outside.astype(float)) * rest_mass
            columns = [docs_, [_key(d, t) for d, t in zip(docs_, texts)], sizes, total((frequent & (counts[at] > 0)).astype(np.int64)), total((~frequent).astype(np.int64)), total(own), value]
            kinds = [pa.int64()] * 5 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "doc", "n_tokens", "known", "others", "own", "value"])

    scored = text_bytes(docs, "doc_id").mapInArrow(score, "doc_id long, doc long, n_tokens long, known long, others long, own double, value double")
    # Repeated rows add up to a multiple of one row's words; ``others`` brings them back to one.
    rare = rows.where("doc is not null").groupBy("doc").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("met"), F.sum(F.col("n") * F.log10(F.col("count") + SMOOTH)).alias("logs")
    )
    part = F.coalesce(F.col("others") / F.col("n"), F.lit(0.0))
    logs = part * F.coalesce("logs", F.lit(0.0))
    mass = math.log10(tokens + SMOOTH * (distinct + 1))
    return scored.join(rare, "doc", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.round(part * F.coalesce("met", F.lit(0)))).cast("long").alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("own") + logs - F.col("n_tokens") * mass).alias("base_score"), (F.col("value") + logs).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, learned from nine tenths of them; the last tenth is held out."""
    held_out = crc_bucket("doc_id", 10) == 0
    scores = score_documents(documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
