"""Whole-text token ids from a ``tokenizers`` file, each distinct word encoded once.

A pre-tokenizer that cuts at white space treats every word alike wherever it stands, so the
ids of a text are the ids of its words in a row.  The library encodes each new word; repeats
come from a bounded table.  Texts in which white space runs or special strings could change a
word's surroundings go to the library whole.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np

#: The characters that Unicode calls white space.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORDS = re.compile(f"[^{_SPACE}]+")
_BLANK_THEN_SPACE = re.compile(f" [{_SPACE}]")
#: str.split also cuts here, though Unicode does not call them white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: A Latin word and the marks after it: two pieces for byte-level pre-tokenizers, whatever stands around.
_PLAIN = re.compile("([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017e]+)([.,]*)")
#: Byte-level tokens of such words' bytes that would join two words, or a word and its marks.
_JOINING = re.compile("[{0}.,\u0120]*([{0}.,]\u0120|[{0}][.,]|[.,][{0}])[{0}.,\u0120]*".format("A-Za-z\xa1-\xbf\xc3-\xc5\u0122-\u0143"))


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()


class ChunkEncoder:
    """Encodes batches of texts into one flat id array and a length per text."""

    def __init__(self, path: str, max_words: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.max_words = max_words
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.drops_space = not self._ids(" ")
        self.lead = "" if self.drops_space else " "
        self.lower = self._ids("AB") == self._ids("ab")
        self.marks: dict[str, list[int]] = {}
        probes = ["abide", "Straße", "ÉCLAIR", "one,", "Two.,", "ž."]
        self.plain = True
        self.plain = all(self._word(p) == self._ids(self.lead + p) for p in probes)
        self.joinable = self.plain and self.lead == " " and not self.lower and not getattr(self.model, "ignore_merges", False)
        if self.joinable:
            tokens = self.tokenizer.get_vocab()
            self.joinable = not any(map(_JOINING.fullmatch, tokens))
            self.leads = np.zeros(max(tokens.values()) + 1, bool)
            self.leads[[i for t, i in tokens.items() if t.startswith("\u0120")]] = True
        self._clear()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word(self, piece: str | bytes) -> list[int] | None:
        """Ids of a plain Latin word straight from the vocabulary's merges; None for any other piece."""
        if not self.plain or isinstance(piece, bytes) or not (m := _PLAIN.fullmatch(piece)):
            return None
        word, marks = m.groups()
        word = self.lead + (word.lower() if self.lower else word)
        if self.lead or not word.isascii():
            word = word.encode().decode("latin-1").translate(_LETTERS)
        ids = [t.id for t in self.model.tokenize(word)]
        if marks:
            if marks not in self.marks:
                self.marks[marks] = self._ids(marks)
            ids += self.marks[marks]
        return ids

    def _clear(self) -> None:
        self.index: dict[str | bytes, int] = {}
        self.starts, self.counts = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.flat, self.used = np.zeros(4096, np.int32), 0

    def _pieces(self, text: str) -> list[str | bytes]:
        """Words as str (with a leading blank unless blanks are dropped); verbatim text as bytes."""
        if not text:
            return []
        if self.drops_space:
            return _WORDS.findall(text) if any(c in text for c in _SEPARATORS) else text.split()
        if any(s in text for s in self.special) or _BLANK_THEN_SPACE.search(text):
            return [text.encode("utf-8", "surrogatepass")]
        first, *rest = text.split(" ")
        return [first.encode("utf-8", "surrogatepass"), *rest] if first else rest

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids in a row and lengths of plain Latin words; no token reaches over a blank, so hundreds go to the merges at once."""
        parts = (" " + " ".join(words[k : k + 500]) for k in range(0, len(words), 500))
        ids = np.array([t.id for p in parts for t in self.model.tokenize(p.encode().decode("latin-1").translate(_LETTERS))], np.int32)
        return ids, np.diff(np.append(np.flatnonzero(self.leads[ids]), len(ids)))

    def _learn(self, pieces: list[str | bytes]) -> None:
        for at in range(0, len(pieces), 20_000):
            part = pieces[at : at + 20_000]
            if self.joinable and (words := [p for p in part if isinstance(p, str) and _PLAIN.fullmatch(p)]):
                self._store(words, *self._words(words))
                part = [p for p in part if p not in self.index]
            ids = [self._word(p) for p in part]
            rest = [i for i, x in enumerate(ids) if x is None]
            texts = [part[i].decode("utf-8", "surrogatepass") if isinstance(part[i], bytes) else self.lead + part[i] for i in rest]
            for i, e in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids[i] = e.ids
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self._store(part, np.fromiter((i for x in ids for i in x), np.int32, int(lengths.sum())), lengths)

    def _store(self, pieces: list[str | bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Add ``pieces`` to the table, with their ids in a row."""
        n, total = len(self.index), len(ids)
        if n + len(pieces) > len(self.starts):
            more = max(len(self.starts), len(pieces))
            self.starts, self.counts = (np.concatenate([a, np.zeros(more, np.int64)]) for a in (self.starts, self.counts))
        if self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(max(len(self.flat), total), np.int32)])
        self.flat[self.used : self.used + total] = ids
        self.starts[n : n + len(pieces)] = self.used + np.cumsum(lengths) - lengths
        self.counts[n : n + len(pieces)] = lengths
        self.used += total
        self.index.update(zip(pieces, range(n, n + len(pieces))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text."""
        if len(self.index) > self.max_words:
            self._clear()
        per_text = [self._pieces(t) for t in texts]
        pieces = [p for x in per_text for p in x]
        at = np.fromiter(map(self.index.get, pieces, repeat(-1)), np.int64, len(pieces))
        if (new := np.flatnonzero(at < 0)).size:
            self._learn(list(dict.fromkeys(pieces[i] for i in new)))
            at[new] = [self.index[pieces[i]] for i in new]
        counts = self.counts[at]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(self.starts[at] - (ends - counts), counts) + np.arange(total)]
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, per_text)])]
        return ids, np.diff(bounds)


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """One encoder per file and Python worker, so that its table serves every task there."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]
