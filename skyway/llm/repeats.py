"""Remove long byte strings that occur more than once in a corpus.

A byte goes if a string of `length` bytes that covers it also starts anywhere
else. Comparing every such string would move the corpus many times over, so the
work narrows down in steps:

1. The smallest hash among the shorter strings inside a window of `length` bytes
   is the window's anchor. Equal windows have equal anchors, and neighbouring
   windows mostly share theirs, so a text falls into a few runs of windows. A run
   whose anchor occurs nowhere else holds no repeat.
2. Runs that occur whole somewhere else are repeats throughout.
3. The other runs with the same anchor meet in one task. Their common-prefix
   interval tree, read off an enhanced suffix array with a stack, gives all
   maximal repeats with all their occurrences.
4. An anchor that very many different runs share is cut into parts. One window of
   each kind in a part is then matched by hash with those of the other parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.batches import slices, whole_groups, with_results
from skyway.session import shared_dir

LENGTH = 400
#: Different runs with one anchor that meet in one task, and the ranges of hashes that parts exchange.
PART_RUNS, HASH_RANGES = 128, 256
#: Runs that share a suffix array, about; groups stay whole.
ARRAY_RUNS = 256


class RollingHash:
    """Hashes of any substring of a text in constant time: a polynomial over random byte values, modulo 2**64."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(rng.integers(1 << 61, 1 << 62)) * 4 + 3
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 1 << 17)
            self.powers, self.inverses = np.full(size, self.base, np.uint64), np.full(size, pow(self.base, -1, 1 << 64), np.uint64)
            self.powers[0] = self.inverses[0] = 1
            self.powers, self.inverses = np.cumprod(self.powers), np.cumprod(self.inverses)

    def prefixes(self, content: np.ndarray) -> np.ndarray:
        self._grow(len(content) + 1)
        sums = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(self.values[content] * self.powers[: len(content)], out=sums[1:])
        return sums

    def between(self, prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mixed hashes of the bytes from each `start` up to `end`."""
        h = (prefixes[end] - prefixes[start]) * self.inverses[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    blocks = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def runs(content: bytes, length: int, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor.

    For each run: the anchor, a hash of all the run's bytes, its first window,
    the one after its last, and 2 if the anchor may stand twice in it, as in a
    text that repeats itself at short distance, else 1.
    """
    if len(content) < length:
        return (np.array([], np.int64),) * 5
    prefixes = rolling.prefixes(np.frombuffer(content, np.uint8))
    inner = length // 2
    at = np.arange(len(content) - inner + 1)
    shorter, width = rolling.between(prefixes, at, at + inner), length - inner + 1
    anchors = _sliding_minimum(shorter, width)
    # A shorter string is the anchor of a window if it equals the largest minimum of all windows that hold it.
    edge = np.zeros(width - 1, np.uint64)
    held = np.flatnonzero(~_sliding_minimum(~np.concatenate([edge, anchors, edge]), width) == shorter)
    near = (shorter[held[1:]] == shorter[held[:-1]]) & (np.diff(held) <= width)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    last = np.append(first[1:], len(anchors))
    whole = rolling.between(prefixes, first, last - 1 + length) ^ (last - first).astype(np.uint64)
    places = 1 + np.isin(anchors[first], shorter[held[1:][near]])
    return anchors[first].view(np.int64), whole.view(np.int64), first, last, places


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _all_runs(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(0)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [runs(_bytes(text), length, rolling) for text in part.column("text").to_pylist()]
                ids = np.repeat(part.column("doc_id").to_numpy(), [len(own[0]) for own in found])
                anchor, whole, _, _, places = (np.concatenate(column) for column in zip(*found))
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "anchor": anchor, "whole": whole, "places": places})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, anchor long, whole long, places long")


class SuffixArray:
    """The suffixes that start at chosen places of some bytes, in order, with their common prefixes."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, room: np.ndarray, length: int):
        """`symbols` are 16-bit values in which every text ends with one of its own, so that no prefix reaches over an end.

        `room` holds how many symbols each start has before that end, `length` at least.

        Prefixes are compared up to twice `length`, so texts that repeat
        themselves all along don't cost more than others.
        """
        self.longest = 2 * length
        room = np.minimum(room, self.longest)
        padded = np.append(symbols, np.zeros(2 * int(room.max()) + 4, np.uint16))
        # Ranks of the strings of 4 symbols at every place, then of twice as many, and so on.
        words = np.zeros(len(padded) - 3, np.uint64)
        for i in range(4):
            words = words << np.uint64(16) | padded[i : i + len(words)]
        rank, size = np.unique(words, return_inverse=True)[1], 4
        alike, alike_size = rank, size
        while size < room.max():
            rank = np.unique(rank[:-size] * np.int64(len(words)) + rank[size:], return_inverse=True)[1]
            size *= 2
            if size <= length:
                alike, alike_size = rank, size
        self.order = np.argsort(rank[starts], kind="stable")
        self.starts = starts[self.order]
        before, after = self.starts[:-1], self.starts[1:]
        step = length - alike_size
        same = (alike[before] == alike[after]) & (alike[before + step] == alike[after + step])
        #: Bytes that each suffix shares with the one before it, 0 if fewer than `length`.
        self.common = np.zeros(len(starts), np.int64)
        pair = np.flatnonzero(same)
        limit = np.minimum(room[self.order][pair], room[self.order][pair + 1])
        shared = np.full(len(pair), length)
        growing = np.flatnonzero(shared < limit)
        while len(growing):
            at = pair[growing]
            equal = padded[before[at] + shared[growing]] == padded[after[at] + shared[growing]]
            growing = growing[equal]
            shared[growing] += 1
            growing = growing[shared[growing] < limit[growing]]
        self.common[pair + 1] = shared

    def maximal_repeats(self, left: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Length and range in the array of each repeat that can't be extended at either end.

        `left` holds the byte before each suffix in the array's order, or a value
        below 0 where there is none. Repeats of more than twice the least length
        come as all their parts of that length. Intervals of the common-prefix tree close as
        the scan leaves them; one whose suffixes all follow the same byte is part
        of a longer repeat and is skipped.
        """
        changes = np.concatenate([[0], np.cumsum((left[1:] != left[:-1]) | (left[1:] < 0))]).tolist()
        common = self.common.tolist()
        places = np.flatnonzero(self.common)
        ends = set((places + 1).tolist()) - set(places.tolist())
        stack: list[tuple[int, int]] = []
        for i in sorted([*places.tolist(), *ends]):
            shared = common[i] if i < len(common) else 0
            begin = i - 1
            while stack and stack[-1][0] > shared:
                length, begin = stack.pop()
                if changes[i - 1] > changes[begin] or length == self.longest:
                    yield length, begin, i
            if shared and (not stack or stack[-1][0] < shared):
                stack.append((shared, begin))


def _ranges(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where `covered` is true."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _meet(runs_: pa.RecordBatch, length: int, rolling: RollingHash) -> Iterator[dict]:
    """Repeats among runs that meet: ranges of their documents, and windows that other parts of an anchor need."""
    contents = runs_.column("content").to_pylist()
    sizes = np.array([len(c) for c in contents])
    ends = np.cumsum(sizes + 1) - 1
    offsets = ends - sizes
    content = np.frombuffer(b"\0".join([*contents, b""]), np.uint8)
    symbols = content.astype(np.uint16) + np.uint16(1 << 15)
    symbols[ends] = np.arange(len(contents))
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(contents)), windows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = offsets[owner] + within
    array = SuffixArray(symbols, starts, sizes[owner] - within, length)
    left = np.where(within[array.order] > 0, content[array.starts - 1].astype(np.int64), -1)
    change = np.zeros(len(content) + 1, np.int64)
    for shared, begin, end in array.maximal_repeats(left):
        np.add.at(change, array.starts[begin:end], 1)
        np.add.at(change, array.starts[begin:end] + shared, -1)
    begins, stops = _ranges(np.cumsum(change[:-1]) > 0)
    run = np.searchsorted(offsets, begins, "right") - 1
    doc_ids, first = runs_.column("doc_id").to_numpy(), runs_.column("start").to_numpy()
    yield {"doc_id": doc_ids[run], "start": first[run] + begins - offsets[run], "end": first[run] + stops - offsets[run]}

    open_ = np.flatnonzero((array.common == 0) & (runs_.column("parts").to_numpy()[owner[array.order]] > 1))
    if len(open_):
        at = array.starts[open_]
        prefixes = rolling.prefixes(content)
        hashes, run = rolling.between(prefixes, at, at + length), owner[array.order][open_]
        ranges = (hashes % np.uint64(HASH_RANGES)).astype(np.int64)
        table = np.stack([hashes.view(np.int64), runs_.column("anchor").to_numpy()[run], doc_ids[run], first[run] + at - offsets[run]], axis=1)
        order = np.argsort(ranges, kind="stable")
        cuts = np.flatnonzero(np.diff(ranges[order], prepend=-1))
        yield {"range": ranges[order][cuts], "windows": [t.tobytes() for t in np.split(table[order], cuts[1:])]}


def _match_parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of the windows that several parts of an anchor have."""
    for part in whole_groups(batches, "range", 1):
        rows = np.frombuffer(b"".join(part.column("windows").to_pylist()), np.int64).reshape(-1, 4)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        same = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
        rows = rows[np.append(same, False) | np.append(False, same)]
        rows = rows[np.lexsort((rows[:, 3], rows[:, 2]))]
        # Neighbouring windows of a document make one range.
        new = np.append(True, (rows[1:, 2] != rows[:-1, 2]) | (rows[1:, 3] > rows[:-1, 3] + length))[: len(rows)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(rows))[: len(first)] - 1
        yield pa.RecordBatch.from_pydict({"doc_id": rows[first, 2], "start": rows[first, 3], "end": rows[last, 3] + length})


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`doc_id`, `start` and `end` of byte ranges that together cover all repeats of `length` bytes; ranges may overlap."""
    shared_dir(docs.sparkSession)
    # Runs are worked out twice, which is cheaper than keeping the many whose anchor stands alone.
    every = _all_runs(docs, length)
    twice = every.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor").checkpoint()
    found = every.join(twice, "anchor").select("doc_id", "anchor", "whole").checkpoint()
    kinds = found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc")).checkpoint()
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).checkpoint()
    parts = F.ceil(F.col("kinds") / PART_RUNS).cast("long")
    shared = kinds.join(anchors, "anchor").select("anchor", "whole", "n", "first_doc", "kinds", parts.alias("parts")).checkpoint()
    # A run to compare is told by its part, one that is a repeat throughout by part -1, and one that is both by -2 less its part.
    part = F.pmod(F.xxhash64("whole"), F.col("parts"))
    compared = (F.col("kinds") > 1) & ((F.col("n") == 1) | (F.col("first_doc") == F.col("doc_id")))
    role = F.when(F.col("n") == 1, part).when(compared, -2 - part).otherwise(F.lit(-1)).alias("role")
    marked = found.distinct().join(shared, ["anchor", "whole"]).select("doc_id", F.struct("whole", "anchor", role, "parts").alias("run"))
    by_doc = marked.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    columns = "doc_id long, start long, end long, anchor long, part long, parts long, content binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(0)
        schema = pa.schema([(n.split()[0], pa.binary() if "binary" in n else pa.int64()) for n in columns.split(", ")])
        for batch in batches:
            for piece in slices(batch, "text"):
                rows = []
                listed = piece.column("runs")
                for i, (doc_id, text) in enumerate(zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist())):
                    content, marks = _bytes(text), listed[i].values
                    roles = dict(zip(
                        zip(marks.field("anchor").to_pylist(), marks.field("whole").to_pylist()),
                        zip(marks.field("role").to_pylist(), marks.field("parts").to_pylist())))
                    covered = 0
                    for anchor, whole, first, last, _ in zip(*(x.tolist() for x in runs(content, length, rolling))):
                        role, parts = roles.get((anchor, whole), (None, 0))
                        if role is None:
                            continue
                        end = last - 1 + length
                        if role < 0:
                            if covered and rows[covered - 1][2] >= first:  # goes on from the range before
                                rows[covered - 1][2] = end
                            else:
                                rows.append([doc_id, first, end, None, None, None, None])
                                covered = len(rows)
                        if role != -1:
                            rows.append([doc_id, first, end, anchor, role if role >= 0 else -2 - role, parts, content[first:end]])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, schema)], schema=schema)

    pieces = docs.select("doc_id", "text").join(by_doc, "doc_id").mapInArrow(cut, columns).checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(1)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("range", pa.int64()), ("windows", pa.binary())])
        for meeting in whole_groups(batches, "meeting", ARRAY_RUNS):
            for result in _meet(meeting, length, rolling):
                n = len(next(iter(result.values())))
                yield pa.RecordBatch.from_arrays([pa.array(result[f.name], f.type) if f.name in result else pa.nulls(n, f.type) for f in schema], schema=schema)

    meetings = pieces.where("content IS NOT NULL").withColumn("meeting", F.xxhash64("anchor", "part"))
    compared_runs = meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        compare, "doc_id long, start long, end long, range long, windows binary").checkpoint()
    windows = compared_runs.where("range IS NOT NULL").select("range", "windows")
    matched = windows.repartition("range").sortWithinPartitions("range").mapInArrow(
        lambda batches: _match_parts(batches, length), "doc_id long, start long, end long")
    ranges = ("doc_id", "start", "end")
    return pieces.where("content IS NULL").select(*ranges).union(compared_runs.where("range IS NULL").select(*ranges)).union(matched)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`doc_id` (unique), `n_bytes`, `kept`, the bytes that stay, and `spans`, the maximal ranges of bytes that go.

    Texts are UTF-8 bytes, so what is kept may hold parts of characters. A null text is empty.
    """
    by_doc = repeated_ranges(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def start():
        def cut(texts, ranges):
            contents, spans = [_bytes(t) for t in texts], []
            kept = []
            for content, own in zip(contents, ranges):
                merged: list[list[int]] = []
                for first, last in sorted((r["start"], r["end"]) for r in own or ()):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], last)
                    else:
                        merged.append([first, last])
                ends = [0, *(end for _, end in merged)]
                begins = [*(begin for begin, _ in merged), len(content)]
                kept.append(b"".join(content[a:b] for a, b in zip(ends, begins)))
                spans.append([{"start": a, "end": b} for a, b in merged])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [pa.array([len(c) for c in contents], pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)]

        return cut

    joined = docs.select("doc_id", "text").join(by_doc, "doc_id", "left")
    results = "n_bytes long, kept binary, spans array<struct<start:long,end:long>>"
    return with_results(joined, results, start, "text", "ranges").select("doc_id", "n_bytes", "kept", "spans")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document its size in bytes, how many bytes and spans repeats of 400 bytes take from it, and the SHA-256 of the rest."""
    cut = remove_repeats(docs)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
