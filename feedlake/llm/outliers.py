"""Quality rules: drop documents whose text statistics lie far from those of their language and source.

Every (language, source) group gets a robust centre and covariance by minimum covariance
determinant: starting from medians, each step keeps the three quarters of the group's documents
nearest to the estimate and estimates again.  Documents are judged by their Mahalanobis distance.
Groups too small for an estimate of their own are judged by that of their language, or of all documents.
All sums are combined before they are shuffled, so a source that holds most documents costs no more
than any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, row_key, stage, text_bytes

_BLANKS = b" \t\n\v\f\r"
_NOT_IN_WORDS = _BLANKS + bytes(range(0x80, 0xC0))  # and continuation bytes, so that code points are counted
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))

#: The judged statistics, each with its least standard deviation: most texts repeat nothing, so their own spread
#: would reject a clean text for a single repeated line.  Any of the five can lead to a rejection by itself.
STATISTICS = {"word_length": 0.08, "symbols": 0.06, "capitals": 0.08, "repeated_lines": 0.10, "repeated_words": 0.06}
GROUP = ["lang", "source"]


def repeated_window_words(words: list[bytes], size: int) -> int:
    """Words inside ``size``-word windows that occur at least twice."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = h[:n].copy()
    for i in range(1, size):
        window *= np.uint64(0x9E3779B97F4A7C15)
        window += h[i : i + n]
    order = np.sort(window)
    twice = order[1:][order[1:] == order[:-1]]
    if not twice.size:
        return 0
    starts = np.flatnonzero(np.isin(window, twice))
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + size, -1)
    return int((np.cumsum(cover)[:-1] > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """Words, their code points, symbols, repeated lines, words in repeated windows, and capitals."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip(_BLANKS)]
    return (
        len(words), len(text.translate(None, _NOT_IN_WORDS)), len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)), repeated_window_words(words, 8), len(text) - len(text.translate(None, _UPPER)), len(lines),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]

    def count(batches):
        for b in batches:
            columns = list(zip(*map(measure, b.column("text").to_pylist()))) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([b.column(c) for c in ("doc_id", *GROUP)] + [pa.array(c, pa.int64()) for c in columns], ["doc_id", *GROUP, *names])

    keys = [F.col("doc_id").cast("long").alias("doc_id"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP)]
    return text_bytes(docs, *keys).mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{n} long" for n in names))


def _vector() -> list[Column]:
    """The statistics as roots of rates (which evens out their spread); the added 20 words steady short texts."""
    words = F.col("n_words") + 20
    return [
        F.log((F.col("word_chars") + 120) / words), F.sqrt(F.col("n_symbols") / (words * 6)), F.sqrt(F.col("n_capitals") / (words * 6)),
        F.col("n_dup_lines") / (F.col("n_lines") + 1), F.col("n_repeat_words") / words,
    ]


def _distance(k: int) -> Column:
    """Squared Mahalanobis distance of the x columns from a group's ``center`` and ``inverse``."""
    off = [F.col(f"x{i}") - F.col("center")[i] for i in range(k)]
    return sum(off[i] * off[j] * F.col("inverse")[i * k + j] for i in range(k) for j in range(k))


def _estimates(sums: DataFrame, k: int, least: list[float]) -> DataFrame:
    """Per group: its mean and inverse covariance, with the least variances added."""

    def invert(frames):
        for f in frames:
            out = []
            for r in f.itertuples(index=False):
                mean = np.array([getattr(r, f"m{i}") for i in range(k)])
                cov = np.array([[getattr(r, f"p{min(i, j)}{max(i, j)}") for j in range(k)] for i in range(k)]) - np.outer(mean, mean)
                out.append((r.lang, r.source, mean, np.linalg.inv(cov + np.diag(np.square(least))).ravel()))
            yield pd.DataFrame(out, columns=[*GROUP, "center", "inverse"])

    return sums.mapInPandas(invert, "lang string, source string, center array<double>, inverse array<double>")


def robust_distances(points: DataFrame, least: list[float], keep: float = 0.75, steps: int = 4) -> DataFrame:
    """``points`` (a stored table with ``lang``, ``source`` and x0, x1, ...) with their squared ``distance``,
    scaled so that a group's median distance is at most that of normally spread data."""
    k = len(least)
    x = [f"x{i}" for i in range(k)]
    sums = [F.avg(c).alias(f"m{i}") for i, c in enumerate(x)] + [F.avg(F.col(x[i]) * F.col(x[j])).alias(f"p{i}{j}") for i in range(k) for j in range(i, k)]
    flat = F.array(*(F.lit(float(i == j) / least[i] ** 2) for i in range(k) for j in range(k)))
    now = points.groupBy(GROUP).agg(F.array(*(F.percentile_approx(c, 0.5, 1000) for c in x)).alias("center")).withColumn("inverse", flat)
    for _ in range(steps):
        now = stage(now, "estimates")
        near = points.join(now, GROUP).withColumn("distance", _distance(k))
        limit = near.groupBy(GROUP).agg(F.percentile_approx("distance", keep, 1000).alias("limit"))
        limits = stage(now.join(limit, GROUP), "limits")
        near = points.join(limits, GROUP).where(_distance(k) <= F.col("limit"))
        now = _estimates(near.groupBy(GROUP).agg(*sums), k, least)
    now = stage(now, "estimates")
    near = points.join(now, GROUP).withColumn("distance", _distance(k))
    usual = k * (1 - 2 / (9 * k)) ** 3  # median of the chi-squared distribution
    scale = near.groupBy(GROUP).agg(F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 1000) / usual).alias("scale"))
    return near.join(stage(scale, "scales"), GROUP).withColumn("distance", F.col("distance") / F.col("scale")).drop("center", "inverse", "scale")


def with_judging_groups(points: DataFrame, fewest: int = 20) -> DataFrame:
    """``points`` once for every group whose estimate they enter, named by ``lang`` and ``source``; ``judges``
    marks the one that judges them: their own from ``fewest`` documents on, else their language, else all."""
    sizes = stage(points.groupBy(GROUP).agg(F.count(F.lit(1)).alias("n_own")), "sizes")
    languages = stage(sizes.groupBy("lang").agg(F.sum("n_own").alias("n_lang"), F.min("n_own").alias("n_least")), "languages")
    small = bool(languages.where(F.col("n_lang") < fewest).head(1))
    own, language = F.col("n_own") >= fewest, F.col("n_lang") >= fewest

    def group(lang: Column, source: Column, judges: Column) -> Column:
        return F.struct(lang.alias("lang"), source.alias("source"), judges.alias("judges"))

    # Names begin with "=", so that no language or source is taken for the groups above it.
    lang, source, every = F.concat(F.lit("="), "lang"), F.concat(F.lit("="), "source"), F.lit("")
    groups = F.array(
        F.when(own, group(lang, source, own)), F.when(language & (F.col("n_least") < fewest), group(lang, every, ~own)),
        F.when(F.lit(small), group(every, every, ~own & ~language)),
    )
    rows = points.join(sizes, GROUP).join(languages, "lang").withColumn("group", F.explode(F.array_compact(groups)))
    return rows.select(*(c for c in points.columns if c not in GROUP), F.struct(*GROUP).alias("named"), "group.*")


def judge_documents(docs: DataFrame, limit: float = 20.5) -> DataFrame:
    """Per document its statistics, ``base_failed``, the ``distance`` from its group and the verdict ``kept``.

    Fails outright: fewer than 20 words, or over 30 % of the words in repeated 8-word windows.  The
    others form the groups and are kept up to the squared distance ``limit`` (by default the 0.999
    quantile of the chi-squared distribution with five degrees of freedom).  A null text has no
    words; a null language or source is a group of its own; repeated rows are judged alike.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    points = stage(text_statistics(docs).select("*", failed.alias("base_failed"), *(c.alias(f"x{i}") for i, c in enumerate(_vector()))), "statistics")
    grouped = stage(with_judging_groups(points.where("not base_failed")), "groups")
    judged = robust_distances(grouped, list(STATISTICS.values())).where("judges").withColumn("kept", F.col("distance") <= limit)
    judged = judged.withColumns({c: F.col(f"named.{c}") for c in GROUP}).drop("named", "judges")
    out = judged.unionByName(points.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)}))
    return out.drop(*(f"x{i}" for i in range(len(STATISTICS))))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject; rows without a ``doc_id`` are judged too."""
    bad = judge_documents(docs.withColumn("doc_id", row_key())).where("not kept").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(bad, row_key() == F.col("_rejected"), "left_anti")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judge_documents(documents(spark, tables_dir)).select(columns)
