"""Fill-in-the-middle, packing and the manifest, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyway.llm import bpe, fill_in_middle, manifest, packing

SCHEMA = "doc_id long, text string, lang string, n_chars long, fim_text string, proof string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and ordinary texts, shared passages, a null id and columns named like results."""
    rng = random.Random(5)
    words = ["Haus", "é", "漢字", "😀", "the", "<P", "S>", "a\n", "\0"]
    passage = " ".join(rng.choice(words) for _ in range(900))
    texts = [None, "", "x", "<", "<P>", "a <S> b", passage + " <M> " + passage, "ab" * 30_000, "漢" * 5_000, " " * 5_000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [f"{i} {passage} {i}" for i in range(20)]
    langs = ["en", "de", None, "é", "lone"]
    rows = [(i, t, langs[min(i % 4, 3)], len(t or ""), "own", "own") for i, t in enumerate(texts)]
    rows += [(None, "no id", "lone", 5, "own", "own")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def arranged(doc_id: int | None, text: str) -> tuple:
    """Form and result as plain string operations give them."""
    drawn = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", text
    if h4 % 100 < 20:
        return "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_fill_in_middle_matches_plain_strings(docs):
    found = fill_in_middle.fill_in_middle(docs)
    assert found.columns == ["doc_id", "text", "lang", "n_chars", "proof", "fim_text", "fim_form", "fim_length", "fim_prefix", "fim_middle"]
    rows = found.withColumn("restored", fill_in_middle.restored_text()).collect()
    assert {r["fim_form"] for r in rows} == {"plain", "psm", "spm"} and len(rows) == docs.count()
    for r in rows:
        text = r["text"] or ""
        assert (r["fim_form"], r["fim_text"]) == arranged(r["doc_id"], text)
        assert r["restored"] == text and r["fim_length"] == len(text)
        assert (r["fim_prefix"] is None) == (r["fim_form"] == "plain")


def test_shared_passages_share_chunks():
    rng = np.random.default_rng(1)
    shared = rng.integers(97, 123, 20_000, np.uint8).tobytes()
    chunks = []
    for before in (b"", b"something else "):
        content = before + shared
        cuts = fill_in_middle.chunk_cuts(content)
        chunks.append({content[a:b] for a, b in zip(cuts[:-1], cuts[1:])})
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1 > 10


def test_marker_across_chunks(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "chunk_cuts", lambda content: list(range(len(content) + 1)))
    arrange = fill_in_middle.Arranger(fill_in_middle.MARKERS)
    assert arrange(b"ab<S>c", [1, 3, 0, 50], 0.9, 0.2)[1] == "plain"
    assert arrange(b"ab<Sc>", [1, 3, 0, 50], 0.9, 0.2)[0] == b"<P>a<S>Sc><M>b<"


def test_packing_keeps_every_token_once(docs):
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    pieces = packing.pack(docs).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["token_ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        documents[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    want = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    assert documents.keys() == want.keys()
    for doc_id, parts in documents.items():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *[len(p[1]) for p in parts]])[:-1].tolist()
        assert sum((p[1] for p in parts), []) == want[doc_id] and {p[2] for p in parts} == {len(want[doc_id])}
    for parts in sequences.values():
        parts.sort()
        lengths = [n for _, n in parts]
        assert [at for at, _ in parts] == np.cumsum([0, *lengths])[:-1].tolist()
        assert sum(lengths) <= 1024 and sum(lengths).bit_count() == 1


def test_very_long_white_space_is_encoded():
    text = " \n" * 300_000 + "end"
    content = packing.vocabulary_content(None)
    ids = packing.Tokenizer(content)(text)
    assert bpe.decode_ids([ids], bpe.Vocabulary(content)) == [text]


@pytest.mark.parametrize("n, parts", [(400, 60), (60, 7), (5, 8), (3, 1), (0, 4), (4, 0)])
def test_differencing_balances_parts(n, parts):
    rng = np.random.default_rng(n)
    sizes = rng.integers(1, 1024, n).tolist()
    found = packing.balanced(sizes, parts)
    assert len(found) == parts and sorted(i for part in found for i in part) == (list(range(n)) if parts else [])
    if n > 5 * parts > 0:
        sums = [sum(sizes[i] for i in part) for part in found]
        assert max(sums) - min(sums) < 0.1 * np.mean(sums)


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, for each leaf, the digests beside its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            beside[leaf] += nodes[i ^ 1 : (i ^ 1) + 1]
            at[leaf] = i // 2
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


@pytest.mark.parametrize("segment", [1, 2, 10])
def test_manifest_matches_plain_trees(docs, segment, monkeypatch):
    monkeypatch.setattr(manifest, "SEGMENT", segment)
    columns = ["doc_id", "lang", "n_chars", "text"]
    leaves = docs.select("doc_id", "lang", "proof", manifest.row_digest([F.col(c) for c in columns]).alias("leaf"))
    made = manifest.build(leaves, "lang", "doc_id")
    found = manifest.proofs(made)
    assert found.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    rows = {r["doc_id"]: r for r in found.withColumns({
        "own": manifest.root_from(F.col("leaf"), F.col("proof")),
        "other": manifest.root_from(F.sha2(F.lit("other"), 256), F.col("proof")),
        "digest": manifest.proof_digest(F.col("proof"))}).collect()}

    groups = defaultdict(list)
    for r in docs.collect():
        fields = ["-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in columns]
        groups[r["lang"]].append((r["doc_id"] is not None, r["doc_id"] or 0, r["doc_id"], sha(*fields)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    assert made.root == root and len(rows) == docs.count()
    for g, path in zip(names, above):
        for (_, _, doc_id, leaf), beside in zip(sorted(groups[g]), trees[g][1]):
            r = rows[doc_id]
            assert (r["leaf"], r["subroot"], r["root"], r["own"]) == (leaf, trees[g][0], root, root)
            assert r["digest"] == sha(*beside, *path) and r["other"] != root


def test_manifest_with_repeated_rows(spark):
    leaves = spark.createDataFrame([(1, "en", "aa")] * 5 + [(2, "de", "aa")] * 5, "doc_id long, lang string, leaf string")
    found = manifest.proofs(manifest.build(leaves, "lang", "doc_id"))
    assert found.count() == 10
    assert found.where(manifest.root_from(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert fill_in_middle.fill_in_middle(none).count() == packing.pack(none).count() == 0
    made = manifest.build(none.withColumn("leaf", F.lit("")), "lang", "doc_id")
    assert made.root is None and manifest.proofs(made).count() == 0
