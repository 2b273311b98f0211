"""Near-duplicate documents by SimHash.

A document's fingerprint is the bitwise majority of its word shingles' hashes.
Two documents are linked if their fingerprints differ in few bits, and linked
documents form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.batches import whole_groups, with_results
from skyway.operators.graph import undirected_components
from skyway.session import shared_dir

SEED = 42
AGREEING_BLOCKS = 3
#: Fingerprints that meet under one mask value before they are cut into parts.
PART_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    Words are separated by ASCII white space and A-Z count as a-z. A text with
    fewer words than a shingle has one shingle of them all; one without words
    has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """`docs` with `fingerprint`, the SimHash of each whole text as a signed long."""

    def start():
        return lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return with_results(docs, "fingerprint long", start)


def _masks(max_distance: int) -> list[int]:
    """Bit masks such that fingerprints within the distance agree under one of them at least.

    The 64 bits are cut into three blocks more than there can be differing
    bits, so three blocks always agree.
    """
    cuts = np.linspace(0, 64, max_distance + AGREEING_BLOCKS + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, AGREEING_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _close(planes: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of the pairs (left[i], right[i]) differ in at most `max_distance` bits.

    `planes` holds one row of bits per bit position. The differing bits of all
    pairs are added plane by plane into carry-save counters, eight pairs to a
    byte; a pair that overflows the radius stays out, and the scan ends once all
    have.
    """
    width = (max_distance + 1).bit_length()
    counters = np.zeros((width, (len(left) + 7) // 8), np.uint8)
    # Counting starts so high that the (max_distance + 1)-th difference overflows.
    for i in range(width):
        if (1 << width) - max_distance - 1 >> i & 1:
            counters[i] = 0xFF
    over = np.zeros(counters.shape[1], np.uint8)
    if len(left) % 8:
        over[-1] = 0xFF >> len(left) % 8
    for plane in planes:
        carry = np.packbits(plane[left] ^ plane[right])
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        over |= carry
        if (over == 0xFF).all():
            break
    return np.unpackbits(~over, count=len(left)).astype(bool)


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each item's group, for items 0 to size - 1 linked in pairs."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        lower = label.copy()
        np.minimum.at(lower, left, least)
        np.minimum.at(lower, right, least)
        np.minimum.at(lower, label[left], least)
        np.minimum.at(lower, label[right], least)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def link_groups(group: np.ndarray, fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints of the same group, at most one for each row.

    Rows of a group stand together, in order: a link then leads to the smallest
    fingerprint it can, so that groups that share members give the same links.
    """
    planes = np.ascontiguousarray(np.unpackbits(fingerprints.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).T)
    left, right = np.array([], np.int64), np.array([], np.int64)
    rows = np.arange(len(group))
    for lag in range(1, len(group)):
        rows = rows[rows < len(group) - lag]
        rows = rows[group[rows] == group[rows + lag]]
        if not len(rows):
            break
        near = rows[_close(planes, rows, rows + lag, max_distance)]
        left, right = np.concatenate([left, near]), np.concatenate([right, near + lag])
        if len(left) > 4 * len(group):
            right = _roots(len(group), left, right)
            left = np.arange(len(group))
    roots = _roots(len(group), left, right)
    linked = np.flatnonzero(roots != np.arange(len(group)))
    return fingerprints[roots[linked]], fingerprints[linked]


def links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links `src`, `dst` that connect all fingerprints within `max_distance` bits, directly or through others.

    `fingerprints` holds distinct values. Only fingerprints that agree under a
    mask meet. A mask value that very many share is cut into parts, and every
    two parts meet in a task of their own.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_masks(max_distance))])
    keyed = fingerprints.select("fingerprint", F.explode(masks).alias("key")).select("fingerprint", F.xxhash64("key").alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = (
        keyed.join(shared.select("key", parts.alias("parts")), "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, "meeting", PART_ROWS):
            src, dst = link_groups(part.column("meeting").to_numpy(), part.column("fingerprint").to_numpy(), max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

    return met.repartition("meeting").sortWithinPartitions("meeting", "fingerprint").mapInArrow(run, "src long, dst long").distinct()


def with_components(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Per document its `fingerprint` and `component_id`, the smallest doc_id of its group.

    A group holds all documents that links of at most `max_distance` differing
    bits connect. Documents without words share the fingerprint 0 and are linked
    like any other. Rows with the same doc_id are judged one by one.
    """
    shared_dir(docs.sparkSession)
    marked = with_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    edges = links(first.select("fingerprint"), max_distance).checkpoint()
    linked = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    labels = undirected_components(linked, edges).withColumnRenamed("id", "fingerprint")
    grouped = first.join(labels, "fingerprint")
    smallest = grouped.groupBy("label").agg(F.min("first").alias("smallest"))
    joined = labels.join(smallest, "label").select("fingerprint", "smallest")
    components = first.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """`docs` without near-duplicates: of each group the document with the smallest doc_id stays."""
    grouped = with_components(docs, shingle_words, max_distance)
    return docs.join(grouped.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and group of every document: 4-word shingles, 4 differing bits."""
    return with_components(docs, shingle_words=4, max_distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
