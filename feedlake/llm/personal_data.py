"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for the rest.

The field scores whole candidate spans (their shape, digits, check digits and surroundings) and
chooses boundaries and types together by dynamic programming over spans of bounded length.  It
learns from the fixed patterns' matches in the texts and from altered copies of them, such as a
phone number without its country code, and adds such spans where no fixed match lies.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import documents, text_bytes

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A match can only begin where a run of digits begins, so long runs are tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    double = "0246813579"
    return sum(int(double[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            out.append((start, end := m.end()))
        at = text.find("@", max(at + 1, end))
    return out


def fixed_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Matches of the fixed patterns by kind: each kind leftmost first and without overlap in itself."""
    out: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    if "@" in text:
        out["email"] = _emails(text)
    if _DIGIT.search(text):
        if "." in text:
            out["ip"] = [m.span() for m in _IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = re.sub("[ -]", "", m[0])
                if 16 <= len(digits) <= 19 and luhn(digits):
                    out["card"].append(m.span())
        if "+" in text:
            out["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return out


_TRIGGER = re.compile(r"[0-9@]")
_PART = re.compile(r"[^\W\d_]+|[0-9]+|.", re.S)
_SIZE, _LONGEST, _REACH = 1 << 13, 16, 48


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches around digits and at signs, up to white space or ``_REACH`` characters away."""
    out: list[list[int]] = []
    for m in _TRIGGER.finditer(text):
        at = m.start()
        if out and at < out[-1][1]:
            continue
        low = max(at - _REACH, out[-1][1] if out else 0)
        start = at
        while start > low and not text[start - 1].isspace():
            start -= 1
        end, high = at + 1, min(len(text), at + _REACH)
        while end < high and not text[end].isspace():
            end += 1
        if out and start - out[-1][1] <= 1:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _features(parts: list[str], i: int, j: int, before: str, after: str) -> list[int]:
    """Hashed features of the whole span of parts i to j and of what stands on both sides."""
    span = "".join(parts[i:j])
    digits = [p for p in parts[i:j] if p.isdigit()]
    number = "".join(digits)
    left, right = parts[i - 1] if i else before, parts[j] if j < len(parts) else after
    side = lambda p: "a" if p[:1].isalpha() else "9" if p[:1].isdigit() else p[:1]
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", span))
    grouped = "-".join(str(min(len(d), 9)) for d in digits)
    found = (
        "bias", f"shape {shape}", f"groups {grouped}", f"count {len(number)}", f"ends {side(left)} {side(right)}",
        f"card {13 <= len(number) <= 19 and luhn(number)} {'a' in shape}", f"bytes {len(digits) == 4 and all(int(d[:9]) < 256 for d in digits)} {shape.count('.')}",
        f"at {shape.count('@')} {'.' in span.partition('@')[2]} {span[-1:].isalnum()}", f"groups {grouped} {span[:1] in '+(' or span[:1].isdigit()} {side(left)} {side(right)}",
    )
    return [crc32(f.encode()) % _SIZE for f in found]


class SpanField:
    """Semi-Markov field over parts: a part outside any entity scores 0, a span scores by its features and kind."""

    def __init__(self):
        self.weights = np.zeros((len(KINDS), _SIZE))

    @staticmethod
    def candidates(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
        """Offsets of the region's parts, the spans that could be entities, and their features."""
        parts = _PART.findall(text[start:end])
        offsets = [start]
        for p in parts:
            offsets.append(offsets[-1] + len(p))
        before, after = text[max(0, start - 1) : start], text[end : end + 1]
        spans, rows = [], []
        for i, p in enumerate(parts):
            if not (p[0].isalnum() or p in "+("):
                continue
            for j in range(i + 1, min(i + _LONGEST, len(parts)) + 1):
                if parts[j - 1][0].isalnum() and (len(own := parts[i:j]) > 1 or len(p) > 6) and ("@" in own or sum(len(x) for x in own if x.isdigit()) >= 4):
                    spans.append((i, j))
                    rows.append(_features(parts, i, j, before, after))
        return offsets, spans, np.array(rows, np.int64)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights[:, features].sum(-1)

    def learn(self, examples: list[tuple[str, set[tuple[int, int, str]]]], rounds: int = 12, rate: float = 0.2) -> SpanField:
        """Stochastic gradient ascent on the likelihood of whole segmentations (forward-backward over spans)."""
        ready = []
        for text, truth in examples:
            for start, end in regions(text):
                offsets, spans, features = self.candidates(text, start, end)
                if spans:
                    gold = np.array([[(offsets[i], offsets[j], k) in truth for i, j in spans] for k in KINDS], float)
                    ready.append((len(offsets) - 1, spans, features, gold))
        order = random.Random(7)
        for r in range(rounds):
            order.shuffle(ready)
            for n, spans, features, gold in ready:
                score = self._scores(features)
                total = np.logaddexp.reduce(score, axis=0)
                forward, backward = [0.0] + [-np.inf] * n, [-np.inf] * n + [0.0]
                ends, starts = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
                for s, (i, j) in enumerate(spans):
                    ends[j].append((i, total[s]))
                    starts[i].append((j, total[s]))
                for j in range(1, n + 1):
                    forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[i] + t for i, t in ends[j])])
                for i in range(n - 1, -1, -1):
                    backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[j] + t for j, t in starts[i])])
                edge = np.array([forward[i] + backward[j] for i, j in spans]) - forward[n]
                change = (gold - np.exp(np.minimum(score + edge, 0))) * rate / (1 + r / 4)
                for k in range(len(KINDS)):
                    np.add.at(self.weights[k], features, change[k][:, None])
        return self

    def decode(self, text: str, margin: float = 2.0) -> list[tuple[int, int, str]]:
        """The best segmentation's entities; each must beat its absence by ``margin`` in log-odds."""
        out = []
        for start, end in regions(text):
            offsets, spans, features = self.candidates(text, start, end)
            if not spans:
                continue
            score = self._scores(features)
            kind, best = score.argmax(0), score.max(0) - margin
            by_end: dict[int, list[int]] = {}
            for s in np.flatnonzero(best > 0).tolist():
                by_end.setdefault(spans[s][1], []).append(s)
            value, chosen = [0.0] * len(offsets), [-1] * len(offsets)
            for j in range(1, len(offsets)):
                value[j] = value[j - 1]
                for s in by_end.get(j, ()):
                    if value[spans[s][0]] + best[s] > value[j]:
                        value[j], chosen[j] = value[spans[s][0]] + best[s], s
            j = len(offsets) - 1
            own = []
            while j > 0:
                if chosen[j] < 0:
                    j -= 1
                else:
                    i, e = spans[chosen[j]]
                    own.append((offsets[i], offsets[e], KINDS[kind[chosen[j]]]))
                    j = i
            out += own[::-1]
        return out


def _altered(found: str, kind: str, pick: random.Random) -> tuple[str, str | None]:
    """Another way to write a match, or (kind None) a harmless text that looks a little like it."""
    digits = "".join(_DIGIT.findall(found))
    ten = digits[-10:].rjust(10, "5")
    if kind == "phone":
        return pick.choice([f"({ten[:3]}) {ten[3:6]}-{ten[6:]}", f"{ten[:3]}-{ten[3:6]}-{ten[6:]}", f"{ten[:3]}.{ten[3:6]}.{ten[6:]}"]), "phone"
    if kind == "card":
        mark = pick.choice([".", "/", "  "])
        return mark.join(digits[i : i + 4] for i in range(0, len(digits), 4)), "card"
    year, small = pick.randint(1900, 2099), pick.randint(1, 28)
    return pick.choice([f"{year}-{small % 12 + 1:02}-{small:02}", f"{year}", f"{small}:{pick.randint(10, 59)}", f"{small},{digits[:3].rjust(3, '0')}.00", f"{year}-{year + 1}", f"{digits[:6].rjust(6, '1')}", f"{small}.{year}.{small}", f"v{small}.{small}.{year}", f"{pick.randint(10**9, 10**13)}", f"{small}/{small}/{year}"]), None


#: Made-up contacts to learn from besides those in the texts.
_SEEDS = (
    "Write to ann.lee@example.com from 192.0.2.17 or pay with 4111 1111 1111 1111 and call +1 (202) 555-0143, else bo_x@mail.example.org "
    "at 198.51.100.4 with 5500-0000-0000-0004 or phone +44 20 7946 0958 today, card 4111111111111111 too"
)


def train_field(texts: list[str], seed: int = 11) -> SpanField:
    """Learn from the fixed patterns' matches in ``texts``, altered copies of them and harmless numbers."""
    pick, examples = random.Random(seed), []
    for text in [*texts, *[_SEEDS] * 12]:
        spans = fixed_spans(text)
        taken: list[tuple[int, int, str]] = []
        for k in KINDS:
            taken += [(a, b, k) for a, b in spans[k] if all(b <= x or a >= y for x, y, _ in taken)]
        for a, b in regions(text)[:20]:
            low, high = max(0, a - 2), b + 2
            examples.append((text[low:high], {(s - low, e - low, k) for s, e, k in taken if low <= s and e <= high}))
        for a, b, kind in taken[:20]:
            left, right = (" " if _TRIGGER.search(side) else side for side in (text[max(0, a - 9) : a], text[b : b + 9]))
            for _ in range(4):
                new, label = _altered(text[a:b], pick.choice([kind, "none"]), pick)
                examples.append((left + new + right, {(len(left), len(left) + len(new), label)} if label else set()))
    return SpanField().learn(examples)


def find_spans(text: str, field: SpanField) -> tuple[dict[str, list[tuple[int, int]]], list[tuple[int, int, str]]]:
    """The fixed matches by kind, and the spans that the field adds beside them."""
    if not _TRIGGER.search(text):
        return {k: [] for k in KINDS}, []
    fixed = fixed_spans(text)
    taken = sorted(s for spans in fixed.values() for s in spans)
    starts = [a for a, _ in taken]
    reach = np.maximum.accumulate([b for _, b in taken]).tolist()
    added = []
    for a, b, kind in field.decode(text):
        at = bisect_right(starts, b - 1)
        if not at or reach[at - 1] <= a:
            added.append((a, b, kind))
    return fixed, added


def _field_for(docs: DataFrame, sample: int) -> SpanField:
    """Train on ``sample`` texts with digits or at signs, chosen by a hash; only stretches around those are read here."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.col("text").rlike("[0-9@]"))

    def shorten(batches):
        for b in batches:
            out = []
            for t in b.column("text").to_pylist():
                at = _TRIGGER.search(t).start()
                out.append(t[max(0, at - 200) : at + 1000])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["text"])

    ids = texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample)
    chosen = texts.join(F.broadcast(ids), "doc_id", "left_semi")
    return train_field([r["text"] for r in chosen.select("text").mapInArrow(shorten, "text string").collect()])


def find_personal_data(docs: DataFrame, sample: int = 400) -> DataFrame:
    """Per document: ``fixed`` and ``added`` spans (kind, start, end; code points, end exclusive).

    Null and empty texts have none; repeated rows are searched alike.
    """
    field = docs.sparkSession.sparkContext.broadcast(_field_for(docs, sample))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    as_row = lambda k, a, b: {"kind": k, "start": a, "end": b}

    def search(batches):
        for b in batches:
            fixed, added = [], []
            for text in b.column("text").to_pylist():
                own, more = find_spans(text.decode("utf-8", "replace"), field.value)
                fixed.append([as_row(k, *s) for k in KINDS for s in own[k]])
                added.append([as_row(k, s, e) for s, e, k in more])
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(fixed, span), pa.array(added, span)], ["doc_id", "fixed", "added"])

    one = "array<struct<kind: string, start: long, end: long>>"
    return text_bytes(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(search, f"doc_id long, fixed {one}, added {one}")


def mask_personal_data(docs: DataFrame, sample: int = 400) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[EMAIL]``; other texts stay as they are."""
    field = docs.sparkSession.sparkContext.broadcast(_field_for(docs, sample))

    @F.pandas_udf("string")
    def mask(texts):
        def one(text):
            if text is None:
                return None
            fixed, added = find_spans(text, field.value)
            spans = sorted([(a, b, k) for k in KINDS for a, b in fixed[k]] + added)
            out, at = [], 0
            for a, b, kind in spans:
                if a >= at:
                    out += [text[at:a], f"[{kind.upper()}]"]
                at = max(at, b)
            return "".join([*out, text[at:]])

        return texts.map(one)

    return docs.withColumn("text", mask("text")).select(docs.columns)


def personal_data_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed matches, and all spans as text."""
    found = find_personal_data(documents(spark, tables_dir))

    @F.pandas_udf("string")
    def written(spans):
        rank = {k: i for i, k in enumerate(KINDS)}
        return spans.map(lambda own: ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in sorted(own, key=lambda s: (rank[s["kind"]], s["start"]))))

    count = lambda k: F.size(F.filter("fixed", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("fixed").cast("binary"), 256).alias("base_sha256"), written(F.concat("fixed", "added")).alias("spans"))
