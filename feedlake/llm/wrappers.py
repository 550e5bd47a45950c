"""Main text of web pages through wrappers learned per host and page template.

Each page is a stream of tags and text slots.  Pages of one template are aligned one after the other:
neighbours that repeat become repeated groups, what only some pages have becomes optional, and
texts become slots.  The result is a union-free regular expression, held as a tree.  The wrapper,
with the amount of text in each slot over all pages, tells which slots hold the article: groups that
repeat as records beside other text (reader comments, lists of posts) are left out, and so is text that
fills no slot because all pages of the template say the same.  A host's templates are told apart first,
so that a rare one is not judged by where the others hold their text.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import record_groups, stage, table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title|select|math|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: An element that ends when one of its kind (or of the kinds beside it) begins.
_ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_BLOCKS_IN_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements that lay out a page.
_CONTAINERS = set("div section td tr table tbody center".split())
#: Elements that never hold the article, and words of class, id and role that say the same.
_OUTSIDE = set("nav footer aside form button dialog menu head".split())
_OUTSIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "complementary disqus footer login menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promotion "
    "related reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

_HEADINGS = set("h1 h2 h3 h4 h5 h6 header".split())
#: Pages of a template that must agree on a text before it counts as part of the template.
AGREEING_PAGES = 5


class Node(NamedTuple):
    """Part of a wrapper: an element, or a text slot (label ``#``)."""

    label: str
    children: tuple = ()
    optional: bool = False
    repeated: bool = False


SLOT = Node("#")


@lru_cache(maxsize=20_000)
def merge(a: Node, b: Node) -> Node:
    """The least wrapper part that covers both; their labels are equal."""
    if a == b:
        return a
    return Node(a.label, align(a.children, b.children), a.optional or b.optional, a.repeated or b.repeated)


def align(a: tuple, b: tuple) -> tuple:
    """Resolve mismatches between two token streams into optional parts."""
    if a == b:
        return a
    out: list[Node] = []
    for kind, i, j, k, m in SequenceMatcher(None, [x.label for x in a], [x.label for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += map(merge, a[i:j], b[k:m])
        else:
            out += [x._replace(optional=True) for x in (*a[i:j], *b[k:m])]
    return fold(out)


def fold(parts: list[Node]) -> tuple:
    """Turn neighbours with one label into one repeated group."""
    out: list[Node] = []
    for x in parts:
        if out and out[-1].label == x.label:
            out[-1] = merge(out[-1], x)._replace(repeated=True, optional=out[-1].optional and x.optional)
        else:
            out.append(x)
    return tuple(out)


@lru_cache(maxsize=20_000)
def _label(name: str, attributes: str) -> str:
    words = {w for m in _ATTRIBUTE.finditer(attributes) for w in re.split(r"[\s_-]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", m[2] or m[3] or m[4] or "").lower()) if w and not re.search(r"\d", w)}
    return ".".join([name, *sorted(words)])


def read_page(page: str) -> tuple[Node, list[tuple[str, str]]]:
    """The page's own wrapper, and its text blocks in order with the path of each."""
    stack: list[tuple[str, list[Node], str]] = [("html", [], "html")]  # name, children so far, path
    label_of = ["html"]
    blocks: list[tuple[str, str]] = []
    text: list[str] = []

    def end_block():
        words = entities.unescape("".join(text)).split()
        text.clear()
        if words:
            blocks.append((stack[-1][2], " ".join(words)))
            if not (own := stack[-1][1]) or own[-1] is not SLOT:
                own.append(SLOT)

    def close(depth: int):
        while len(stack) > depth:
            _, children, _ = stack.pop()
            stack[-1][1].append(Node(label_of.pop(), fold(children)))

    at = 0
    for m in _TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in _INLINE or name in ("html", "body"):
            continue
        end_block()
        if name in _VOID:
            continue
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    close(depth)
                    break
            continue
        if stack[-1][0] in _ENDED_BY and (name in _ENDED_BY[stack[-1][0]] or stack[-1][0] == "p" and name in _BLOCKS_IN_P):
            close(len(stack) - 1)
            if stack[-1][0] == "tr" and name == "tr":
                close(len(stack) - 1)
        label = _label(name, m[4] or "")
        label_of.append(label)
        stack.append((name, [], f"{stack[-1][2]}/{label}"))
    text.append(page[at:])
    end_block()
    close(1)
    return Node("html", fold(stack[0][1])), blocks


def _outside(label: str) -> bool:
    name, *words = label.split(".")
    return name in _OUTSIDE or not _OUTSIDE_WORDS.isdisjoint(words)


def _is(label: str, name: str) -> bool:
    return name in label.split(".")


def _has_text(node: Node) -> bool:
    return any(c.label == "#" or not _outside(c.label) and _has_text(c) for c in node.children)


def page_template(page: Node) -> str:
    """Which pages of a host are read alike: those with text in ``article`` elements, else those with text
    in ``main``, else those whose text stands in the same containers."""

    def has(node: Node, name: str) -> bool:
        return any(c.label != "#" and not _outside(c.label) and (_has_text(c) if _is(c.label, name) else has(c, name)) for c in node.children)

    def frame(node: Node) -> tuple[set[str], bool]:
        """The containers with text below ``node``, and whether it has text."""
        found, text = set(), False
        for c in node.children:
            if c.label == "#":
                text = True
            elif not _outside(c.label) and not _is(c.label, "header"):
                inner, filled = frame(c)
                text |= filled
                found |= {f"{c.label}({' '.join(sorted(inner))})"} if filled and c.label.split(".")[0] in _CONTAINERS else inner
        return found, text

    return next((name for name in ("article", "main") if has(page, name)), None) or f"({' '.join(sorted(frame(page)[0]))})"


def _name(node: Node) -> str:
    return node.label.split(".")[0]


def is_listing(node: Node, records: bool) -> bool:
    """Whether a part is a repeated group such as comments or posts, not sections with headings.

    With ``records``, its elements must hold text in two or more unlike parts, such as author and
    comment; paragraphs and list items have a single kind.
    """
    if not node.repeated or _name(node) not in ("div", "section", "article", *["li"] * records):
        return False
    while len(node.children) == 1 and node.children[0].label != "#":
        node = node.children[0]
    parts = {_name(c) for c in node.children if c.label == "#" or _has_text(c)} - {"ul", "ol"}
    return bool(parts) and len(parts) > records and _HEADINGS.isdisjoint(parts)


def _contains(node: Node, test) -> bool:
    return any(test(c) or _contains(c, test) for c in node.children)


def without_listings(node: Node, chars: dict[str, int], path: str = "html") -> Node:
    """The wrapper without groups of records, and without containers of repeated groups beside a part
    that holds more text than everything else."""

    def amount(c: Node, own: str) -> int:
        if c.label == "#":
            return chars.get(own, 0)
        return 0 if _outside(c.label) else sum(amount(x, f"{own}/{c.label}") for x in {x.label: x for x in c.children}.values())

    def beside(c: Node) -> bool:
        """An optional container of anything repeated, or any container of a listing; one with the title stays."""
        repeats = _contains(c, lambda x: is_listing(x, False) or c.optional and x.repeated)
        return repeats and not _contains(c, lambda x: _name(x) == "h1")

    kept = [c for c in node.children if not is_listing(c, True)]
    sizes = {c.label: amount(c, path) for c in kept}
    boxes = {c.label for c in kept if _name(c) in ("div", "section")}
    flow = sum(n for label, n in sizes.items() if label not in boxes)
    first = max(boxes, key=lambda x: sizes[x], default=None)
    lead = None if first is None or flow > sizes[first] else first
    if 2 * (sizes[lead] if lead else flow) > sum(sizes.values()):
        kept = [c for c in kept if c.label == lead or c.label not in boxes or not beside(c)]
    return node._replace(children=tuple(c if c.label == "#" else without_listings(c, chars, f"{path}/{c.label}") for c in kept))


def article_slots(wrapper: Node, chars: dict[str, int]) -> list[str]:
    """Paths of the slots that hold the article, by the amount of text in each.

    Listings are left out if a fifth of the text stands outside them; else they are the article.
    """
    slots, rest = _article_slots(wrapper, chars), _article_slots(without_listings(wrapper, chars), chars)
    return rest if 5 * sum(chars.get(p, 0) for p in rest) >= sum(chars.get(p, 0) for p in slots) else slots


def _article_slots(wrapper: Node, chars: dict[str, int]) -> list[str]:
    """What stands in ``article`` elements, else in ``main``, else in the smallest element that still
    has four fifths of the text; without navigation, notices, comments and the like.
    """
    def walk(node: Node, path: str, out: list[str], inside: bool) -> int:
        """Collect slot paths; a page header counts only inside an article."""
        total = 0
        for c in node.children:
            if c is SLOT or c.label == "#":
                out.append(path)
                total += chars.get(path, 0)
            elif not _outside(c.label) and (inside or not _is(c.label, "header")):
                total += walk(c, f"{path}/{c.label}", out, inside)
        return total

    def find(node: Node, path: str, name: str) -> list[tuple[Node, str]]:
        hits = []
        for c in node.children:
            if c.label == "#" or _outside(c.label):
                continue
            own = f"{path}/{c.label}"
            hits += [(c, own)] if _is(c.label, name) else find(c, own, name)
        return hits

    for name in ("article", "main"):
        slots: list[str] = []
        if sum(walk(n, p, slots, True) for n, p in find(wrapper, "html", name)):
            return sorted(set(slots))
    node, path = wrapper, "html"
    total = walk(node, path, slots := [], False)
    while True:
        for c in node.children:
            own = f"{path}/{c.label}"
            inner: list[str] = []
            if c.label != "#" and c.children and c.label.split(".")[0] in _CONTAINERS and not _outside(c.label):
                if walk(c, own, inner, False) >= 0.8 * total:
                    node, path, slots = c, own, inner
                    break
        else:
            return sorted(set(slots))


def _as_node(x: list) -> Node:
    return SLOT if x[0] == "#" and not x[2] and not x[3] else Node(x[0], tuple(map(_as_node, x[1])), x[2], x[3])


class Template(NamedTuple):
    """What some pages of a template have in common."""

    wrapper: Node
    chars: dict[str, int]  #: characters per slot path, over all pages
    shared: dict[str, dict[str, int]]  #: per slot path: digest and length of the texts that every page has there
    pages: int = 1

    def join(self, other: Template) -> Template:
        shared = {p: both for p, own in self.shared.items() if (both := {t: n for t, n in own.items() if t in other.shared.get(p, ())})}
        return Template(merge(self.wrapper, other.wrapper), Counter(self.chars) + Counter(other.chars), shared, self.pages + other.pages)

    def to_json(self) -> str:
        return json.dumps(self)

    @staticmethod
    def from_json(text: str) -> Template:
        wrapper, *rest = json.loads(text)
        return Template(_as_node(wrapper), *rest)

    def fixed_texts(self, slots: list[str]) -> list[str]:
        """Digests of texts in the article's slots that belong to the template.

        Pages that agree on half of their text or more are copies of one article, which stays whole.
        """
        shared = [self.shared.get(p, {}) for p in slots]
        if self.pages < AGREEING_PAGES or 2 * self.pages * sum(sum(x.values()) for x in shared) >= sum(self.chars.get(p, 0) for p in slots):
            return []
        return sorted({t for x in shared for t in x})


def _digest(path: str, text: str) -> str:
    return blake2b(f"{path}\t{text}".encode("utf-8", "replace"), digest_size=8).hexdigest()


def describe_page(wrapper: Node, blocks: list[tuple[str, str]]) -> Template:
    chars, shared = Counter(), defaultdict(dict)
    for path, text in blocks:
        chars[path] += len(text)
        shared[path][_digest(path, text)] = len(text)
    return Template(wrapper, chars, shared)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Per ``host`` and ``template``: the ``wrapper`` (JSON) of all its pages, the paths of its article ``slots``
    and the digests of ``fixed`` texts in them.

    Each task aligns its own pages first, so a host with most pages sends one partial wrapper per batch.
    """
    names = ["host", "template", "part", "found"]
    schema = "host string, template string, part int, found string"

    def partial(batches):
        for b in record_groups(batches, 32 << 20, "html"):
            found: dict[tuple[str, str], Template] = {}
            for host, page in zip(b.column("host").to_pylist(), b.column("html").to_pylist()):
                wrapper, blocks = read_page(page)
                key, own = (host, page_template(wrapper)), describe_page(wrapper, blocks)
                found[key] = found[key].join(own) if key in found else own
            columns = [[h for h, _ in found], [t for _, t in found], [hash(tuple(sorted(x.chars.items()))) % 64 for x in found.values()], [x.to_json() for x in found.values()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), pa.int32(), pa.string()])], names)

    def joined(frame: pd.DataFrame) -> Template:
        return reduce(Template.join, map(Template.from_json, frame["found"]))

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(frame["host"][0], frame["template"][0], 0, joined(frame).to_json())], columns=names)

    def decide(frame: pd.DataFrame) -> pd.DataFrame:
        whole = joined(frame)
        slots = article_slots(whole.wrapper, whole.chars)
        return pd.DataFrame([(frame["host"][0], frame["template"][0], json.dumps(whole.wrapper), slots, whole.fixed_texts(slots))], columns=["host", "template", "wrapper", "slots", "fixed"])

    parts = pages.mapInArrow(partial, schema).groupBy("host", "template", "part").applyInPandas(join, schema)
    return parts.groupBy("host", "template").applyInPandas(decide, "host string, template string, wrapper string, slots array<string>, fixed array<string>")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` of every page (``page_id``, ``url``, ``html``).

    A null or empty page has an empty text, a page without a host belongs to the host ``""``, and
    repeated rows are all returned.  Blocks are joined by one blank, as is white space inside them.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    wrappers = stage(learn_wrappers(pages).select("host", "template", "slots", "fixed"), "wrappers")

    def read(batches):
        for b in record_groups(batches, 32 << 20, "html"):
            found = [read_page(page) for page in b.column("html").to_pylist()]
            strings = pa.list_(pa.string())
            own = [
                pa.array([page_template(w) for w, _ in found], pa.string()),
                pa.array([[p for p, _ in blocks] for _, blocks in found], strings),
                pa.array([[t for _, t in blocks] for _, blocks in found], strings),
                pa.array([[_digest(*x) for x in blocks] for _, blocks in found], strings),
            ]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("page_id", "url", "host")), *own], ["page_id", "url", "host", "template", "paths", "texts", "digests"])

    blocks = pages.mapInArrow(
        read, f"page_id {dict(pages.dtypes)['page_id']}, url string, host string, template string, paths array<string>, texts array<string>, digests array<string>"
    )
    article = F.filter("texts", lambda _, i: F.array_contains("slots", F.get("paths", i)) & ~F.array_contains("fixed", F.get("digests", i)))
    return blocks.join(wrappers, ["host", "template"], "left").select("page_id", "url", F.concat_ws(" ", article).alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
