"""Operators on texts, against brute force, other libraries or held-out labels. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyway.llm import bpe, language, line_chunks, mixing, quality, queries, repeats, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
ODD_TEXTS = [None, "", " ", "\n\n", "word", "Zeile eins\r\nzwei", "\0 a b  c", "é漢字 😀 ½", "<|endoftext|>x <|endoftext|>", "ab" * 30_000, "x " * 20_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, very long and repeated texts, with a column that shares no operator's meaning."""
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", "extra") for i, text in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_matches_tokenizers_library(spark, odd_docs, sf0001):
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    rng = random.Random(3)
    texts = ["".join(rng.choice("aab e'st\n 漢1!é") for _ in range(rng.randint(0, 200))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    docs = docs.union(odd_docs.select("doc_id", "text")).union(spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    want = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}
    rows = bpe.encode_and_decode(docs).collect()
    assert {r["doc_id"]: np.frombuffer(r["token_ids"], "<u4").tolist() for r in rows} == want
    assert all(r["decoded_text"] == (r["text"] or "") for r in rows)


def test_bpe_decodes_broken_characters(spark):
    vocabulary = bpe.Vocabulary(open(bpe.default_vocabulary(), encoding="utf-8").read())
    first_byte = np.array([vocabulary.byte_ids[0xE6], vocabulary.byte_ids[0x61]], "<u4").tobytes()
    assert bpe.decode_ids([first_byte, None], vocabulary) == ["�a", ""]


def brute_force_repeats(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    counts: dict[bytes, int] = {}
    for content in texts.values():
        for i in range(len(content) - length + 1):
            counts[content[i : i + length]] = counts.get(content[i : i + length], 0) + 1
    result = {}
    for doc_id, content in texts.items():
        gone = np.zeros(len(content), bool)
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        result[doc_id] = len(content), spans, bytes(np.frombuffer(content, np.uint8)[~gone])
    return result


@pytest.mark.parametrize("part_runs", [128, 2])
def test_repeats_match_brute_force(spark, monkeypatch, part_runs):
    """Small parts make windows meet over the parts of an anchor, too."""
    monkeypatch.setattr(repeats, "PART_RUNS", part_runs)
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdeé") for _ in range(n))  # noise between passages
    passages = [word(n) for n in (30, 45, 60, 90)]
    texts = [None, "", "a" * 200, "abc" * 70, passages[0] * 3]
    for _ in range(60):
        texts.append("".join(rng.choice(passages)[rng.randint(0, 9) :] + word(rng.randint(0, 30)) for _ in range(rng.randint(0, 6))))
    texts += texts[-4:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], len(r["spans"]), bytes(r["kept"])) for r in repeats.remove_repeats(docs, length=40).collect()}
    assert got == brute_force_repeats({i: (t or "").encode() for i, t in enumerate(texts)}, 40)


@pytest.mark.parametrize("length", [40, 41])
def test_repeats_at_the_width_of_an_anchor_window(spark, length):
    rng = random.Random(6)
    for period in range(length - length // 2 - 1, length - length // 2 + 4):
        line = "".join(rng.choices("abcdefgh", k=period - 1)) + "\n"
        got = repeats.remove_repeats(spark.createDataFrame([(1, line * 5)], "doc_id long, text string"), length=length).first()
        assert {1: (got["n_bytes"], len(got["spans"]), bytes(got["kept"]))} == brute_force_repeats({1: (line * 5).encode()}, length)


def test_line_chunks_keep_one_copy_of_a_shared_passage(spark):
    rng = random.Random(1)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(6))  # invented prose
    passage = [line() for _ in range(30)]
    alone = [[line() for _ in range(4)] for _ in range(40)]
    rows = [(i, "\n".join(own[:2] + (passage if i % 2 else []) + own[2:])) for i, own in enumerate(alone)]
    got = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i]["text"] == text and not got[i]["n_removed"] for i, text in rows if i % 2 == 0 or i == 1)
    for i, own in enumerate(alone):
        lines = got[i]["text"].split("\n")
        assert set(own) <= set(lines)
        if i % 2 and i > 1:
            assert got[i]["n_removed"] == 30 and lines == own


def test_short_passages_between_unlike_lines_go(spark):
    rng = random.Random(4)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(6))  # invented prose
    rows, want = [], {}
    for n in (2, 3, 4, 6) * 10:
        passage = [line() for _ in range(n)]
        passage[1:1] = ["", "", ""] if n == 6 else []
        for copy in range(2):
            own = [line() for _ in range(6)]
            want[len(rows)] = "\n".join(own if copy else own[:3] + passage + own[3:])
            rows.append((len(rows), "\n".join(own[:3] + passage + own[3:])))
    single = line()  # one line alone is no passage
    for text in (f"{line()}\n{single}\n{line()}", f"{line()}\n{single}\n{line()}", "a\na\na"):
        want[len(rows)] = text
        rows.append((len(rows), text))
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want


def lines_left(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"].split("\n") for r in line_chunks.remove_repeated_chunks(docs).orderBy("doc_id").collect()]


def test_common_short_lines_and_single_headings_stay(spark):
    texts = ["first of all\n  }\n}", "something else\n  }\n}", "one text\n\nA heading of ten words that stands in two texts alone\nx",
             "other text\n\nA heading of ten words that stands in two texts alone\ny"]
    assert lines_left(spark, texts) == [t.split("\n") for t in texts]


def test_a_passage_stays_whole_where_parts_of_it_stand_elsewhere(spark):
    a, b, c, d = (f"{x} is a line of quite a few words" for x in "abcd")
    assert lines_left(spark, [f"{b}\n{c}", f"{a}\n{b}\n{c}\n{d}", f"x\n{a}\n{b}\n{c}\n{d}\ny"]) == [[""], [a, b, c, d], ["x", "y"]]


def test_removed_passages_still_stand_somewhere(spark):
    """Over random mixes of few passages, every run of lines that goes from a text is whole in another place."""
    rng = random.Random(8)
    lines = [f"line {i} has some words of its own" for i in range(12)]  # made up for the test
    texts = []
    for n in range(60):
        starts = [rng.randrange(10) for _ in range(3)]
        texts.append("\n".join(x for i, at in enumerate(starts) for x in [f"only here {n} {i}", *lines[at : at + rng.randint(1, 5)]]))
    left = lines_left(spark, texts)
    joined = ["\n" + "\n".join(t) + "\n" for t in left]
    removed = 0
    for text, kept in zip(texts, left):
        rest, run = iter(kept + [None]), []
        expected = next(rest)
        for line in text.split("\n") + [None]:
            if line == expected:
                if run:
                    removed += 1
                    assert any("\n" + "\n".join(run) + "\n" in t for t in joined)
                run, expected = [], next(rest, None)
            else:
                run.append(line)
    assert removed > 60


def test_simhash_matches_brute_force(spark, odd_docs):
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdef", k=4)) for _ in range(400)]
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 9)]
    texts += [" ".join(rng.sample(base, 30)) for _ in range(100)] + texts[:5]
    docs = spark.createDataFrame(list(enumerate(texts, 50)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    rows = simhash.near_duplicate_groups(docs).collect()
    marks = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert marks[0] == 0 and len(marks) == docs.count()
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in sorted(marks):
            least = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 4)
            if least < group[a]:
                group[a], changed = least, True
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert sorted(r["doc_id"] for r in simhash.keep_one_of_each_group(docs).collect()) == sorted(set(group.values()))


def test_close_fingerprints_bit_by_bit():
    rng = np.random.default_rng(0)
    values = np.bitwise_and(rng.integers(0, 1 << 62, 300), rng.integers(0, 1 << 62, 300)) & 0xFFF
    planes = np.unpackbits(values.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).T
    left, right = np.triu_indices(300, 1)
    for distance in (0, 1, 3, 4, 7):
        assert (simhash._close(planes, left, right, distance) == (np.bitwise_count(values[left] ^ values[right]) <= distance)).all()


def test_mix_reaches_its_targets(spark, odd_docs, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "source")
    rows = mixing.source_mix(docs).collect()
    assert rows and sorted(rows) == sorted(mixing.source_mix(docs.repartition(3)).collect())
    by_source = {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        taken = by_source.setdefault((r["target"], r["source_size"]), [0, 0])
        taken[0] += r["taken"]
        taken[1] += r["size"]
    assert sum(t for (t, _) in by_source) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken - target) <= 0.02 * target + 60 and size == own for (target, own), (taken, size) in by_source.items())
    odd = mixing.source_mix(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r["taken"] == 0 for r in odd if not r["size"])


def test_targets_share_what_others_cannot_take():
    assert mixing.targets({"a": 10, "b": 100, "c": 90}, {"a": 3, "b": 1, "c": 2}, 1.5, 2.0) == pytest.approx({"a": 20, "b": 280 / 3, "c": 560 / 3 if 560 / 3 <= 180 else 180} | ({} if 560 / 3 <= 180 else {"b": 100}))


def test_budget_is_fitted_exactly_where_lengths_allow():
    lengths, counts = np.array([7, 11, 300]), np.array([20, 20, 5])
    take = mixing.fit_budget(lengths, counts, 401, seed=0)
    assert (take <= counts).all() and int((take * lengths).sum()) == 401
    assert not mixing.fit_budget(np.array([0]), np.array([4]), 0, seed=0).any()


@pytest.mark.parametrize("lengths, counts, budget, want", [
    ([40_000, 70_000, 80_000, 110_000], [1, 1, 1, 1], 150_000, 150_000),
    ([50_000, 70_000], [2, 1], 90_000, 70_000),  # an equal share would take one of the first
    ([0, 30_000, 45_001], [3, 4, 2], 150_002, 150_002),
])
def test_budget_is_fitted_with_long_documents(lengths, counts, budget, want):
    for seed in range(8):
        take = mixing.fit_budget(np.array(lengths), np.array(counts), budget, seed)
        assert (take <= counts).all() and int((take * lengths).sum()) == want


def test_language_of_held_out_documents(spark, odd_docs, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    truth = dict(docs.select("doc_id", "lang").collect())
    rows = [r for r in language.predict_held_out(docs).collect() if r["held_out"]]
    assert np.mean([truth[r["doc_id"]] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)
    judged = {r["text"]: r["lang_pred"] for r in language.predict(odd_docs, language.train(docs)).collect()}
    assert judged[None] == judged[""] == judged["\n\n"] == "und" and judged["word"] != "und"
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() > 0.98 * docs.count()


def test_labelled_garbage_is_rejected_and_clean_documents_stay(spark, sf001):
    """One document in a hundred is replaced by random letters, made up for the test, and keeps its label."""
    rng = random.Random(9)
    noise = lambda: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(60))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").where("lang IS NOT NULL").collect()
    garbage = {r["doc_id"] for i, r in enumerate(docs) if i % 100 == 0}
    mixed = spark.createDataFrame([(r["doc_id"], noise() if r["doc_id"] in garbage else r["text"], r["lang"]) for r in docs], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in language.keep_identified(mixed).select("doc_id").collect()}
    assert len(garbage & kept) <= 0.1 * len(garbage)
    assert len(kept - garbage) >= 0.998 * (len(docs) - len(garbage))


def test_letters_of_all_planes_and_rare_languages(spark):
    """A language with few documents is known; Adlam letters lie above U+FFFF."""
    adlam = "".join(map(chr, range(0x1E922, 0x1E944)))
    words = "the long road over the hill leads to a quiet town by the sea"
    rows = [(i, f"{words} {i}", "en") for i in range(40)] + [(100, f"{adlam[:9]} {adlam[9:]}", "ff"), (101, "😀 12", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, language.train(docs)).collect()}
    assert judged == {r[0]: r[2] for r in rows[:-1]} | {101: "und"}
    assert {r["doc_id"] for r in language.keep_identified(docs).collect()} == {r[0] for r in rows[:-1]}


def test_language_without_labels_or_rows(spark, odd_docs, empty_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert {(r["lang_pred"], r["score"]) for r in language.predict_held_out(unlabelled).collect()} == {("und", 0.0)}
    assert language.keep_identified(unlabelled).count() == unlabelled.count()
    assert language.predict_held_out(empty_docs).count() == language.keep_identified(empty_docs).count() == 0


def test_character_model_probabilities_sum_to_one():
    import pandas as pd

    grams, counts = language._grams(["the cat sat on the mat", "the hat"])
    found, n = np.unique(grams, return_counts=True)
    models = language.LanguageModels(pd.DataFrame({"lang": "en", "gram": found, "n": n}))
    context = int(found[5]) >> language.SYMBOL_BITS << language.SYMBOL_BITS
    for start in (context, 0x123400 & ~63):
        assert np.exp(models.score(np.arange(start, start + 64))).sum() == pytest.approx(1)


def accuracy(rows, truth) -> tuple[float, float]:
    """The share of right predictions for held-out documents of label 1 and of label 0."""
    held = [(truth[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and truth.get(r["doc_id"]) is not None]
    return tuple(float(np.mean([p == label for t, p in held if t == label])) for label in (1, 0))


def test_quality_and_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    good, bad = accuracy(queries.document_quality(spark, folder).collect(), {r["doc_id"]: r["quality"] for r in labels})
    assert good > 0.97 and bad > 0.9
    toxic, clean = accuracy(queries.toxic_documents(spark, folder).collect(), {r["doc_id"]: r["toxic"] for r in labels})
    assert toxic > 0.88 and clean > 0.99


def test_toxic_spans_are_places_in_the_text(spark):
    rows = [(i, f"İİ the road number {i} is long and {'vileword ' if i % 3 == 0 else ''}winding", int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.score(docs, toxicity.train(docs.drop("label"), docs.select("doc_id", "label"))).collect()
    for r in scored:
        assert (r["score"] >= 0.5) == bool(r["label"])
        assert [r["text"][s["start"] : s["end"]] for s in r["spans"]] == ["vileword"] * r["label"]


@pytest.mark.parametrize("toxic, clean, wrong", [(600, 600, 0.02), (60, 100, 0)])
def test_toxic_words_are_learned_from_wrong_or_few_labels(spark, toxic, clean, wrong):
    """Words, texts and wrong labels are made up for the test."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    common, insults = [word() for _ in range(200)], ["vile" + word() for _ in range(8)]
    insults = [i[::-1] for i in insults]  # no common beginning
    rows = []
    for i in range(toxic + clean):
        words = rng.choices(common, k=30)
        for insult in rng.sample(insults, 3) if i < toxic else ():
            words.insert(rng.randrange(30), insult)
        rows.append((i, " ".join(words), int((i < toxic) != (rng.random() < wrong))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.score(docs.drop("label"), toxicity.train(docs.drop("label"), docs.select("doc_id", "label"))).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] < toxic) for r in scored]) > 0.98


def test_insults_of_a_rare_language_are_learned(spark):
    """Words and texts of both languages are made up for the test; common words of the rare one must not count as toxic."""
    rng = random.Random(11)
    word = lambda letters: "".join(rng.choices(letters, k=6))
    languages = [("abcdefghij", 400, 800), ("klmnopqrst", 60, 120)]
    rows = []
    for letters, toxic, clean in languages:
        common, insults = [word(letters) for _ in range(150)], [word(letters) for _ in range(3)]
        for i in range(toxic + clean):
            words = rng.choices(common, k=30) + [insults[i % 3]] * (i < toxic)
            rows.append((len(rows), " ".join(rng.sample(words, len(words))), int(i < toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.score(docs, toxicity.train(docs.drop("label"), docs.select("doc_id", "label"))).where("doc_id >= 1200").collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["label"]) for r in scored]) > 0.98


def test_field_marginals_match_enumeration():
    from itertools import product

    toxic, moves = np.array([0.3, 2.0, 1.5, 0.7]), np.array([[1.2, 0.5], [0.8, 2.0]])
    weight = np.zeros((4, 2))
    for states in product((0, 1), repeat=4):
        w = np.prod([toxic[i] ** s for i, s in enumerate(states)]) * np.prod([moves[a, b] for a, b in zip(states, states[1:])])
        for i, s in enumerate(states):
            weight[i, s] += w
    before, after = toxicity.marginals(np.tile(toxic, 2), np.array([4, 4]), moves)
    assert before * after == pytest.approx(np.tile(weight[:, 1] / weight[:, 0], 2))


def test_isotonic_blocks():
    values, spans = quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1, 1, 1, 2]))
    assert values.tolist() == pytest.approx([0.1, 0.4, 0.9]) and spans.tolist() == [1, 2, 1]


def test_odd_and_empty_tables_have_defined_results(spark, odd_docs, empty_docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (3, 0, 1)], "doc_id long, quality int, toxic int")
    operators = [
        bpe.token_digests, line_chunks.remove_repeated_chunks, repeats.repeat_digests, simhash.near_duplicate_groups, mixing.source_mix,
        lambda docs: toxicity.score_held_out(docs, labels), lambda docs: quality.score_held_out(docs, labels),
    ]
    for operator in operators:
        assert operator(odd_docs).count() == odd_docs.count()
        assert operator(empty_docs).count() == 0
    null = {r["doc_id"]: r for r in repeats.repeat_digests(odd_docs).collect()}[0]
    assert (null["n_bytes"], null["kept_sha256"]) == (0, hashlib.sha256(b"").hexdigest())
