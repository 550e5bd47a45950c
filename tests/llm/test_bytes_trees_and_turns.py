"""Byte-level ids, hash trees and repaired conversations against plain versions, on small made-up rows."""

import hashlib
import itertools
import random

import pytest
import tiktoken

from feedlake.llm import byte_bpe, manifest, near_duplicates, turn_repair
from feedlake.llm.common import tokenizer_file


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"), max_pieces=500)


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECES.pattern, mergeable_ranks=bpe.ranks, special_tokens={})


PARTS = ["a", "e", "th", "ing", "Z", " ", "  ", "\n", "\r\n", "\t", "'s", "'re", "0", "00", "é", "漢字", "😀", ".", "--", "　", "\x1c", "<|endoftext|>"]


def mixed(rng: random.Random, most: int) -> str:
    return "".join(rng.choices(PARTS, k=rng.randint(0, most)))


def test_byte_ids_equal_the_librarys_and_decode_to_the_text(bpe, library):
    rng = random.Random(1)
    for text in ["", "0" * 5000, "qz" * 3000, " " * 700, *(mixed(rng, 40) for _ in range(3000))]:
        ids = bpe.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids).tobytes() == text.encode()


def test_a_longer_piece_goes_on_with_the_table_of_a_shorter_one(bpe):
    word, table = b"counterrevolutionaries", []
    for end in range(1, len(word) + 1):
        assert bpe.cut(word[:end], table) == bpe.cut(word[:end])


def test_edited_texts_have_the_ids_of_the_new_text(bpe, library):
    rng = random.Random(2)
    for _ in range(3000):
        text, new = mixed(rng, 30), mixed(rng, 4)
        start = rng.randint(0, len(text) + 2)
        stop = rng.randint(start, len(text) + 2)
        edited, ids = bpe.edit(text, bpe.encode(text), start, stop, new)
        assert edited == text[:start] + new + text[stop:]
        assert ids.tolist() == library.encode_ordinary(edited)


def test_documents_with_nulls_and_repeats_are_encoded_decoded_and_edited(spark, bpe):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = [(1, "one two.", 7), (1, "one two.", 7), (None, "x", 7), (2, None, 7), (3, "", 7), (4, "long word " * 9000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert [(r.doc_id, list(r.ids), bytes(r.decoded)) for r in got] == [(d, bpe.encode(t or "").tolist(), (t or "").encode()) for d, t, _ in rows]
    assert byte_bpe.encode_texts(docs.limit(0), path).count() == 0
    edits = spark.createDataFrame([(1, "one two", bpe.encode("one two").tolist(), 7, 7, " three"), (2, None, None, None, None, None)], "doc_id long, text string, ids array<int>, start long, stop long, new string")
    got = byte_bpe.edit_texts(edits, path).collect()
    assert [(r.text, list(r.ids)) for r in got] == [("one two three", bpe.encode("one two three").tolist()), ("", [])]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings level by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            run = place - place % 3
            proofs[i].append(("".join(level[run:place]), "".join(level[place + 1 : run + 3])))
        level, at = [sha(*level[i : i + 3]) for i in range(0, len(level), 3)], [p // 3 for p in at]
    return level[0], proofs


def leaf(doc, source, lang, n_chars, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text)))


def test_hash_tree_equals_one_built_in_a_row(spark):
    sizes = {None: 1, "": 2, "a": 800, "b": 3, "é": 244}
    rows = [(i, s, "en" if i % 2 else None, i, None if i % 7 == 0 else f"text\né {i}", "clash") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows.append((5, "b", "en", 5, "same id", "clash"))
    rows.append(rows[-1])
    rows.append((None, "b", None, None, None, "clash"))
    docs = spark.createDataFrame([(*r, None if r[4] is None else r[4].replace("\n", "") if r[0] == 9 else r[4]) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, tree string, received string")
    want = []
    subs = []
    for s in sizes:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        root, proofs = plain_tree([leaf(*r[:5]) for r in own])
        subs.append(root)
        want.append([(r[0], leaf(*r[:5]), root, p) for r, p in zip(own, proofs)])
    root, tops = plain_tree(subs)
    flat = [(d, lf, sub, root, sha(*(b + a for b, a in p + top)), d != 9) for own, top in zip(want, tops) for d, lf, sub, p in own]
    got = manifest.proof_digests(manifest.proven_documents(docs)).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got), key=key) == sorted(flat, key=key)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_hash_tree_of_one_document_and_of_none(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string, received string")
    row = manifest.proof_digests(manifest.proven_documents(docs)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(1, None, None, None, None) and row.proof_sha256 == sha()
    assert manifest.proven_documents(docs.limit(0)).count() == 0


def plain_repair(turns):
    """Cheapest edits of a short conversation by trying all: (cost, audit, repaired lines)."""
    best = None
    allowed = {"", *("s" * s + "ua" * n for s in (0, 1) for n in range(1, len(turns) + 2))}

    def go(at, cost, audit, made):
        nonlocal best
        roles = "".join(r[:1] or "-" for r, _ in made)
        if best and cost > best[0] or not any(a.startswith(roles) for a in allowed):
            return
        if at == len(turns) and roles in allowed and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, made
        for role in ("user", "assistant"):
            if cost < 2 * len(turns) + 3:
                go(at, cost + 2, audit + "I", [*made, (role, "")])
        if at < len(turns):
            role, text, fault = turns[at]
            go(at + 1, cost + 3, audit + "D", made)
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                go(at + 1, cost + extra, audit + "K", [*made, (role, text)])
                for new in ("user", "assistant"):
                    go(at + 1, cost + 2 + extra, audit + "R", [*made, (new, text)])

    go(0, 0, "", [])
    return best[0], best[1], "\n".join(f"{r}:{t}" for r, t in best[2])


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def test_repairs_equal_the_cheapest_of_all_tries(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "STRETCH", 1)  # several stretches even in short conversations
    rng = random.Random(3)
    talks = [[(rng.choice(["system", "user", "user", "assistant", "assistant", ""]), rng.choice(["Yes.", "No!\n", "cut", " ", "So?", "x.", "y."])) for _ in range(rng.randint(1, 5))] for _ in range(60)]
    # Made-up turns; the last conversation has no turns left, one before has null ids and turns.
    rows = [(c, t, role or None, text, 1) for c, talk in enumerate(talks) for t, (role, text) in enumerate(talk)]
    rows += [(None, None, "user", None, 1), (None, 4, "user", "a.", 1), (None, 7, "assistant", "b", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rank int")
    known = turns.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id long"))
    got = {r.conv_id: r for r in turn_repair.repair_report(turns, known).collect()}
    for c, talk in enumerate(talks):
        found = faults(talk)
        cost, audit, lines = plain_repair([(*t, f) for t, f in zip(talk, found)])
        initials = [r[:1] or "-" for r, _ in talk]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        r = got[c]
        assert (r.cost, r.audit, r.repaired_sha256, r.illegal, r.gaps) == (cost, audit, sha(lines), illegal, 0), (talk, audit)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
    assert (got[None].gaps, got[None].audit, got[None].cost) == (2, "DKK", 4)
    assert (got[99].cost, got[99].audit, got[99].repaired_sha256) == (0, "", sha())
    assert len(got) == len(talks) + 2


def test_long_conversation_is_repaired_the_same_in_one_stretch_and_in_many(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(1, t, rng.choice(["user", "assistant", "system"]), f"{t % 700} {rng.choice(['.', '', '!'])}") for t in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    many = turn_repair.repair_report(turns, turns).collect()
    monkeypatch.setattr(turn_repair, "STRETCH", 5000)
    assert many == turn_repair.repair_report(turns, turns).collect() and many[0].cost > 0
    assert turn_repair.repair_report(turns.limit(0), turns.limit(0)).count() == 0


def test_similar_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "One two", "one  TWO", "one two three four five", "ONE two three four five"]
    bases = [[str(rng.randint(0, 400)) for _ in range(rng.choice([6, 12, 40, 200, 1500]))] for _ in range(25)]
    for words in bases:
        for _ in range(5):
            own = list(words)
            for _ in range(rng.randint(0, max(1, len(own) // 30))):
                own[rng.randrange(len(own))] = str(rng.randint(0, 400))
            texts.append(" ".join(own))
    texts += [" ".join(bases[3][:6] + bases[i]) for i in range(10)]  # a passage that several texts share
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_similar(docs).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
