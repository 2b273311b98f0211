"""Document quality by kernel ridge regression on document statistics.

Random Fourier features turn a Gaussian kernel into an inner product, so the
regression needs only sums over the labelled documents: every partition adds up
its part of the normal equations and the parts are added in a tree. Isotonic
regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.batches import with_results
from skyway.session import shared_dir

#: Random features, width of the kernel in standard deviations, and ridge penalty for each document.
FEATURES, WIDTH, PENALTY = 256, 4.0, 1e-4
#: Raw scores are calibrated in steps of this size.
STEP = 0.001
#: Bytes that are counted together.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:?'\"-()",
    b"!", b"#$%&*+=@^~", b"<>[]{}/\\|_`", bytes(range(128, 256)),
]
CLASS_TABLE = np.array([[byte in group for group in BYTE_CLASSES] for byte in range(256)], float)


def statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text; all are 0 for a null or empty one."""
    content = (text or "").encode("utf-8", "surrogatepass")
    if not content:
        return np.zeros(len(BYTE_CLASSES) + 8)
    shares = np.bincount(np.frombuffer(content, np.uint8), minlength=256) @ CLASS_TABLE / len(content)
    words, lines = content.split(), content.split(b"\n")
    counts = Counter(words)
    n = max(len(words), 1)
    distinct = len(counts) / n
    return np.array([
        *np.sqrt(shares), np.log1p(len(content)), np.log1p(len(words)), np.log1p(len(content) / n), distinct,
        distinct * np.log1p(len(words)), max(counts.values(), default=0) / n, np.log1p(len(lines)), len(set(lines)) / len(lines),
    ])


def with_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with `statistics` of each whole text."""
    return with_results(docs, "statistics array<double>", lambda: lambda texts: [[statistics(t) for t in texts]])


@dataclass
class QualityModel:
    """Scaling, random directions, ridge weights and the calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of documents' statistics, and a constant."""
        scaled = np.clip((rows - self.mean) / self.deviation, -10, 10)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.concatenate([waves, np.ones((len(rows), 1))], axis=1)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(rows), *self.curve), 0, 1)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest non-decreasing sequence to `values`, as blocks: the value of each and how many items it spans."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.array([b[0] for b in blocks]), np.array([b[2] for b in blocks])


def train(labelled: DataFrame, seed: int = 0) -> QualityModel:
    """The model of all rows of `labelled`, which holds `statistics` and `label` (1 for good quality).

    Null labels are left out; without any, every score is 0.5.
    """
    labelled = labelled.where("label IN (0, 1)").select("statistics", F.col("label").cast("double").alias("label"))
    size = len(BYTE_CLASSES) + 8
    moments = labelled.agg(
        F.count("*"), *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(size))
    ).first()
    rng = np.random.default_rng(seed)
    directions, phases = rng.normal(size=(size, FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES)
    if not moments[0]:
        flat = QualityModel(np.zeros(size), np.ones(size), directions, phases, np.zeros(FEATURES + 1))
        flat.curve = (np.array([0.0, 1.0]), np.array([0.5, 0.5]))
        return flat
    mean, deviation = np.array(moments[1 : size + 1], float), np.array(moments[size + 1 :], float)
    model = QualityModel(mean, np.where(deviation > 1e-9, deviation, 1.0), directions, phases, np.zeros(FEATURES + 1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(_rows(batch.column("statistics")))
                total += z.T @ np.concatenate([z, batch.column("label").to_numpy()[:, None]], axis=1)
        yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    parts = labelled.mapInArrow(equations, "part binary").rdd.map(lambda row: np.frombuffer(row["part"]))
    total = parts.treeReduce(np.add).reshape(FEATURES + 1, FEATURES + 2)
    penalty = PENALTY * moments[0] * np.eye(FEATURES + 1)
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    def raw(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            if batch.num_rows:
                steps = np.clip(np.round(model.raw(_rows(batch.column("statistics"))) / STEP), -1 / STEP, 2 / STEP)
                yield pa.RecordBatch.from_pydict({"step": steps.astype(np.int64), "label": batch.column("label")})

    # at most 3 / STEP rows
    steps = labelled.mapInArrow(raw, "step long, label double").groupBy("step").agg(F.avg("label").alias("label"), F.count("*").alias("n")).toPandas().sort_values("step")
    values, spans = isotonic(steps["label"].to_numpy(), steps["n"].to_numpy())
    # Each block's value stands at the middle of its steps, so that scores between blocks keep their order.
    ends = np.cumsum(spans)
    at = steps["step"].to_numpy() * STEP
    model.curve = ((at[ends - spans] + at[ends - 1]) / 2, values)
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`docs`, which hold `statistics`, with `score` from 0 to 1, higher for better quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda rows: [shared.value.score(np.array(rows, float))]

    return with_results(docs, "score double", start, "statistics")


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learned only from the four fifths of the labels that are not held out.

    A document is held out if the CRC-32 of its id as text is divisible by 5.
    """
    shared_dir(docs.sparkSession)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measured = with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics").checkpoint()
    known = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = train(measured.join(known, "doc_id"))
    return score(measured.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
