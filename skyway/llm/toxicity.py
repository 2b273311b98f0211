"""Toxic documents and the spans that make them so, by a linear-chain conditional random field.

Labels exist for documents only, so tokens are labelled first: a token of a
toxic document counts as toxic if its word, or the beginning of it, occurs in
many toxic documents and surely far less often in others. Toxic documents without such a word
are then looked at by themselves, so insults of rare languages are found, too. A two-state field learns from these
tokens. Its forward-backward marginals say how likely each word of a text is
toxic; they mark the offending spans and add up to the score of the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.batches import slices, with_results
from skyway.session import shared_dir

WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that are features beside the whole word, so that inflected forms count.
PREFIXES = (4, 5, 6)
#: Labelled documents that the field learns from, at most, of each label, and windows of tokens with and without toxic ones.
SAMPLE_DOCS = {1: 2_000, 0: 6_000}
MAX_WINDOWS, WINDOW_TOKENS = 8_000, 24
#: A feature marks toxic tokens if it is in so many toxic documents and its log-odds of being there rather than elsewhere
#: are surely this high, or this share of the highest where few labels can't show as much, but never below the least.
MARK_DOCS, MARK_SHARE = 5, 0.01
MARK_ODDS, MARK_ODDS_SHARE, LEAST_ODDS = 3.0, 0.6, 1.0
#: Standard errors by which log-odds are lowered to be sure.
MARK_ERRORS = 2.0
NO_FEATURE = -1


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case."""
    return WORDS.findall(lower(text))


def lower(text: str | None) -> str:
    """The text in lower case, each character in its place: of all letters only İ would become two."""
    return (text or "").replace("İ", "i").lower()


def features(word: str) -> list[str]:
    """The word and its beginnings, which end in a hyphen."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each step through texts that stand one after the other, the places of the texts' words at that step."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], -lengths[order]
    for step in range(int(lengths.max(initial=0))):
        yield starts[: np.searchsorted(sizes, -step)] + step


def marginals(toxic: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of state 1 given the words up to each word, and given those after it; their product is the marginal odds.

    `toxic` holds each word's potential of state 1 over that of state 0, and
    `moves` the potentials of moving from one state to another.
    """
    before, after = np.empty(len(toxic)), np.ones(len(toxic))
    steps = list(_steps(lengths))
    for i, at in enumerate(steps):
        if i:
            last = before[at - 1]
            before[at] = toxic[at] * (moves[0, 1] + last * moves[1, 1]) / (moves[0, 0] + last * moves[1, 0])
        else:
            before[at] = toxic[at]
    for at in reversed(steps[1:]):
        ahead = toxic[at] * after[at]
        after[at - 1] = (moves[1, 0] + moves[1, 1] * ahead) / (moves[0, 0] + moves[0, 1] * ahead)
    return before, after


def fit_field(tokens: np.ndarray, labels: np.ndarray, lengths: np.ndarray, size: int, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights, the last one a bias, and log move potentials that make the token labels likely.

    `tokens` holds the feature numbers of each token, `NO_FEATURE` where it has
    fewer. Steps are scaled by past gradients, and weights are kept small.
    """
    weights, moves = np.zeros(size + 1), np.zeros((2, 2))
    past_w, past_m = np.full(size + 1, 1e-8), np.full((2, 2), 1e-8)
    present = tokens >= 0
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(lengths) - lengths] = False
    inner = np.flatnonzero(inner)  # tokens with one before them
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    for _ in range(steps):
        toxic = np.exp(np.clip(np.where(present, weights[tokens], 0).sum(axis=1) + weights[-1], -30, 30))
        before, after = marginals(toxic, lengths, np.exp(moves))
        p = before * after / (1 + before * after)
        gradient = np.zeros(size + 1)
        np.add.at(gradient, tokens[present], np.repeat(labels - p, present.sum(axis=1)))
        gradient[-1] = (labels - p).sum()
        gradient -= 0.05 * weights
        last, ahead = before[inner - 1], toxic[inner] * after[inner]
        joint = np.stack([np.ones(len(inner)), ahead, last, last * ahead]) * np.exp(moves).reshape(4, 1)
        expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        past_w += gradient**2
        past_m += (seen - expected) ** 2
        weights += 0.5 * gradient / np.sqrt(past_w)
        moves += 0.1 * (seen - expected) / np.sqrt(past_m)
    return weights, moves


@dataclass
class ToxicityModel:
    """Weights of the field and of the document score."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    document: np.ndarray

    def word_marginals(self, texts: list[str | None], known: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
        """How likely each word of the texts is toxic, one text after the other, and how many words each has.

        `known` keeps the potentials of words between calls.
        """
        words = [words_of(text) for text in texts]
        if len(known) > 500_000:
            known.clear()
        for word in set().union(*words).difference(known):
            known[word] = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
        potential = np.array([known[w] for own in words for w in own])
        lengths = np.array([len(own) for own in words], np.int64)
        before, after = marginals(np.exp(np.clip(potential, -30, 30)), lengths, np.exp(self.moves))
        return before * after / (1 + before * after), lengths

    def evidence(self, p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a document's score is made of: a constant, its expected toxic words and its most toxic word."""
        result = np.zeros((len(lengths), 3))
        result[:, 0] = 1
        filled = np.flatnonzero(lengths)
        if len(filled):
            starts = (np.cumsum(lengths) - lengths)[filled]
            result[filled, 1] = np.log1p(np.add.reduceat(np.where(p > 0.05, p, 0), starts))
            result[filled, 2] = np.maximum.reduceat(p, starts)
        return result


def _sample(labels: DataFrame) -> DataFrame:
    """`doc_id` and `label` of a repeatable sample of bounded size, and `weight`, how many labelled documents each stands for."""
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    parts = [
        labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        .withColumn("weight", F.lit(max(1.0, counts.get(label, 0) / most)))
        for label, most in SAMPLE_DOCS.items()
    ]
    return parts[0].union(parts[1])


def _without_repeated_lines(docs: DataFrame) -> DataFrame:
    """`label` and `text` of the documents, each line only in the first document that has it.

    Copies of one toxic document would else make all its words look toxic.
    """
    lines = docs.select("doc_id", "label", F.explode(F.split("text", "\n")).alias("line"))
    first = lines.groupBy("line").agg(F.min(F.struct("doc_id", "label")).alias("first"))
    return first.groupBy("first").agg(F.concat_ws("\n", F.collect_list("line")).alias("text")).select("first.label", "text")


def _feature_counts(docs: DataFrame, marks: set[str] = frozenset()) -> dict[str, tuple[int, int]]:
    """In how many toxic and other documents without one of `marks` each feature is; the empty feature is in all of them.

    Features of fewer than `MARK_DOCS` documents are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for part in slices(batch, "text"):
                for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    own = {f for w in set(words_of(text)) for f in features(w)}
                    if marks.isdisjoint(own):
                        counts[label].update(own | {""})
        for label, n in counts.items():
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(list(n), pa.string()), "toxic": pa.array([c * label for c in n.values()], pa.int64()),
                "other": pa.array([c * (1 - label) for c in n.values()], pa.int64())})

    counted = docs.select("text", "label").mapInArrow(run, "feature string, toxic long, other long")
    total = counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # The sample's size is bounded, and so are the features that several of its documents share.
    return {r["feature"]: (r["toxic"], r["other"]) for r in total.where(f"toxic + other >= {MARK_DOCS}").collect()}


def _sure_odds(counts: dict[str, tuple[int, int]], toxic: int, other: int) -> dict[str, float]:
    """The log-odds that each feature surely has of being in one of the `toxic` rather than of the `other` documents.

    Some documents may be labelled wrongly or quote an insult, so a feature may be in others, too.
    """
    t, o = np.array(list(counts.values()), np.int64).reshape(-1, 2).T
    cells = np.maximum([t, other - o, toxic - t, o], 0) + 0.5
    sure = np.array([1, 1, -1, -1]) @ np.log(cells) - MARK_ERRORS * np.sqrt((1 / cells).sum(axis=0))
    return dict(zip(counts, sure.tolist()))


def _frequent(counts: dict[str, tuple[int, int]], toxic: int) -> dict[str, tuple[int, int]]:
    """The `counts` of features in enough of the `toxic` documents to mark their tokens."""
    return {f: (t, o) for f, (t, o) in counts.items() if t >= max(MARK_DOCS, MARK_SHARE * toxic)}


def _marks(docs: DataFrame, counts: dict[str, tuple[int, int]], toxic: int, other: int) -> set[str]:
    """The features that tell toxic tokens, from their `counts` in the `toxic` and `other` documents of `docs`.

    Insults of a rare language are in few of all toxic documents, so those
    without a mark are counted again by themselves until no new mark is found.
    What they share must be surely more frequent in all toxic documents, too: if
    only one language is left, that rules out its common words.
    """
    sure = _sure_odds(_frequent(counts, toxic), toxic, other)
    needed = max(LEAST_ODDS, min(MARK_ODDS, MARK_ODDS_SHARE * max(sure.values(), default=0.0)))
    found = {feature for feature, odds in sure.items() if odds >= needed}
    marks = set(found)
    while found:
        rest = _feature_counts(docs.where("label = 1"), marks)
        left, _ = rest.pop("", (0, 0))
        among_rest = _sure_odds({f: (t, counts[f][1]) for f, (t, _) in _frequent(rest, left).items()}, left, other)
        candidates = {f: counts[f] for f, odds in among_rest.items() if odds >= MARK_ODDS}
        found = {f for f, odds in _sure_odds(candidates, toxic, other).items() if odds >= LEAST_ODDS}
        marks |= found
    return marks


def _windows(docs: DataFrame, numbers: dict[str, int], marks: set[str]) -> DataFrame:
    """Windows of labelled tokens: those with toxic tokens first, the others in a random but repeatable order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, labels = [], []
                for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    found = [features(w) for w in words_of(text)]
                    for start in range(0, len(found), WINDOW_TOKENS):
                        window = found[start : start + WINDOW_TOKENS]
                        tokens.append([numbers.get(f, NO_FEATURE) for own in window for f in (own + [""] * len(PREFIXES))[: len(PREFIXES) + 1]])
                        labels.append([int(label and not marks.isdisjoint(own)) for own in window])
                yield pa.RecordBatch.from_pydict({
                    "tokens": pa.array(tokens, pa.list_(pa.int32())), "labels": pa.array(labels, pa.list_(pa.int32()))})

    return docs.select("text", "label").mapInArrow(run, "tokens array<int>, labels array<int>")


def _fit_document_score(evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a small penalty."""
    solution = np.zeros(evidence.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(evidence @ solution, -30, 30)))
        slope = evidence.T @ (weights * (labels - p)) - 0.1 * solution
        curve = (evidence * (weights * p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(len(solution))
        step = np.linalg.solve(curve, slope)
        solution += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return solution


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of `labels` (doc_id and label, 1 for toxic), learned from a sample of bounded size of their documents.

    Null labels are left out. Without a toxic and another document every score is their share.
    """
    sample = _sample(labels.where("label IN (0, 1)").select("doc_id", "label"))
    # The sample's size is bounded, so its ids can go to every task and documents stay where they are.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").repartition("doc_id").checkpoint()
    totals = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    distinct = _without_repeated_lines(chosen).checkpoint()
    counts = _feature_counts(distinct)
    counts.pop("", None)
    marks = _marks(distinct, counts, toxic, other)
    numbers = {f: i for i, f in enumerate(sorted(counts))}
    windows = _windows(chosen, numbers, marks).withColumn("marked", F.array_max("labels") == 1)
    order = (F.xxhash64("tokens"), "tokens")
    rows = [r for wanted in (True, False) for r in windows.where(F.col("marked") == wanted).orderBy(*order).limit(MAX_WINDOWS).collect()]
    weights, moves = np.zeros(len(numbers) + 1), np.zeros((2, 2))
    if rows:
        tokens = np.concatenate([r["tokens"] for r in rows]).reshape(-1, len(PREFIXES) + 1)
        weights, moves = fit_field(tokens, np.concatenate([r["labels"] for r in rows]), np.array([len(r["labels"]) for r in rows]), len(numbers))
    named = {f: float(weights[i]) for f, i in numbers.items() if abs(weights[i]) > 1e-3}
    model = ToxicityModel(named, float(weights[-1]), moves, np.zeros(3))
    judged = _with_evidence(chosen, model).select("evidence", "label", "weight").toPandas()  # three numbers for each sampled document
    if len(judged):
        model.document = _fit_document_score(np.stack(judged["evidence"]), judged["label"].to_numpy(), judged["weight"].to_numpy())
    return model


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    def start():
        known: dict[str, float] = {}
        return lambda texts: [list(model.evidence(*model.word_marginals(texts, known)))]

    return with_results(docs, "evidence array<double>", start)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `score`, from 0 to 1, and `spans`, the places of toxic words in each whole text.

    A span holds the first character's place, from 0, and the place after the
    last. A text without words has the score of one without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model, known = shared.value, {}

        def judge(texts):
            p, lengths = model.word_marginals(texts, known)
            spans, end = [], 0
            for text, length in zip(texts, lengths.tolist()):
                toxic = np.flatnonzero(p[end : end + length] > 0.5).tolist()
                end += length
                places = [m.span() for m in WORDS.finditer(lower(text))] if toxic else []
                spans.append([{"start": places[i][0], "end": places[i][1]} for i in toxic])
            odds = np.clip(model.evidence(p, lengths) @ model.document, -30, 30)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return [1 / (1 + np.exp(-odds)), pa.array(spans, kind)]

        return judge

    return with_results(docs, "score double, spans array<struct<start:int,end:int>>", start)


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned only from the four fifths of the labels that are not held out.

    A document is held out if the CRC-32 of its id as text is divisible by 5.
    """
    shared_dir(docs.sparkSession)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
