"""Remove passages of several lines that repeat anywhere in a corpus.

A window of two lines rolls over every document, blank lines left out, and its
hash is counted over the whole corpus. Where the hash occurs nowhere else, a chunk
ends: the corpus itself chooses the boundaries, so a repeated passage is a chunk
of its own whatever stands around it, and text that is put in before it doesn't
shift them.

A chunk goes if an equal one stands in another place, or if it lies whole inside
a longer one. One chunk of each such group stays, and it is never one that lies in
a longer chunk that stays. So every chunk that goes still stands somewhere whole.
Lines count as equal only if their bytes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyway.llm.batches import slices, with_results
from skyway.session import shared_dir

#: The fewest words in a passage that is removed; common pairs of short lines, such as closing brackets, stay.
MIN_WORDS = 10
#: A document is known by its id and its text's hash, a chunk by its document and the first of its filled lines.
DOCUMENT = ["doc_id", "_version"]
CHUNK = [*DOCUMENT, "start"]


def _bytes(line: str) -> bytes:
    return line.encode("utf-8", "surrogatepass")


def filled_lines(text: str | None) -> list[str]:
    """The lines of a text that are not blank."""
    return [line for line in (text or "").split("\n") if line.strip()]


def windows(docs: DataFrame) -> DataFrame:
    """Every two filled lines in a row: where they are, the hashes of both as `pair`, and the `words` of each."""
    lean = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("_version"), "text")
    result = StructType([*lean.drop("text").schema.fields, *StructType.fromDDL("at int, pair binary, words int, next_words int").fields])
    arrow_result = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, version, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "_version", "text"))):
                    lines = filled_lines(text)
                    hashes = [xxhash.xxh3_64_digest(_bytes(line)) for line in lines]
                    words = [len(line.split()) for line in lines]
                    rows += [(doc_id, version, i, hashes[i] + hashes[i + 1], words[i], words[i + 1]) for i in range(len(lines) - 1)]
                if rows:
                    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow_result)]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow_result)

    return lean.mapInArrow(run, result)


def ambiguous_hashes(docs: DataFrame) -> DataFrame:
    """Each `hash` that lines with different bytes share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = list({_bytes(line) for text in part.column("text").to_pylist() for line in filled_lines(text)})
                hashes = [xxhash.xxh3_64_digest(line) for line in lines]
                yield pa.RecordBatch.from_pydict({"hash": pa.array(hashes, pa.binary()), "line": pa.array(lines, pa.binary())})

    lines = docs.select("text").mapInArrow(run, "hash binary, line binary").distinct()
    return lines.groupBy("hash").agg(F.count("*").alias("kinds")).where("kinds > 1").select("hash")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """The windows that occur more than once.

    Should different lines share a hash, windows with them count as unique, so no
    text goes that stands nowhere else.
    """
    found = windows(docs).checkpoint()
    repeated = found.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1").select("pair")
    ambiguous = ambiguous_hashes(docs).checkpoint()
    for first in (1, 9):  # the hash of either line
        repeated = repeated.join(ambiguous, F.substring("pair", first, 8) == F.col("hash"), "left_anti")
    return found.join(repeated, "pair")


def chunks(docs: DataFrame, min_words: int) -> DataFrame:
    """Every repeated run of lines with enough words: its place, its `pairs` of lines in order and their `digest`."""
    in_document = Window.partitionBy(*DOCUMENT).orderBy("at")
    run = repeated_windows(docs).withColumn("_run", F.col("at") - F.dense_rank().over(in_document))
    held = F.array_sort(F.collect_set(F.struct("at", "pair", "words", "next_words")))
    found = run.groupBy(*DOCUMENT, "_run").agg(held.alias("_held"))
    words = F.reduce("_held", F.element_at("_held", -1)["next_words"], lambda n, window: n + window["words"])
    pairs = F.transform("_held", lambda window: window["pair"])
    return found.where(words >= min_words).select(
        *DOCUMENT, F.col("_held")[0]["at"].alias("start"), pairs.alias("pairs"),
        F.sha2(F.array_join(F.transform(pairs, F.hex), ""), 256).alias("digest"))


def contained(distinct: DataFrame) -> DataFrame:
    """The `digest` of each chunk that lies whole inside a longer one.

    Every pair of lines points to the longest chunk that has it. A chunk lies inside
    another if all its pairs point there, to places in a row.
    """
    members = distinct.select("digest", F.size("pairs").alias("n"), F.posexplode("pairs").alias("i", "pair"))
    longest = members.groupBy("pair").agg(F.min(F.struct((-F.col("n")).alias("n"), "digest", "i")).alias("_longest"))
    there = F.struct(F.col("_longest.digest").alias("digest"), (F.col("_longest.i") - F.col("i")).alias("shift"))
    found = members.join(longest, "pair").groupBy("digest").agg(F.min(there).alias("_a"), F.max(there).alias("_b"))
    return found.where("_a = _b AND _a.digest <> digest").select("digest")


def repeated_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Where the chunks are that go: `start` and `end`, counted in filled lines."""
    shared_dir(docs.sparkSession)
    found = chunks(docs, min_words).checkpoint()
    distinct = found.groupBy("digest").agg(F.min(F.struct(*CHUNK)).alias("_first"), F.first("pairs").alias("pairs")).checkpoint()
    fate = distinct.select("digest", "_first").join(contained(distinct).withColumn("_inside", F.lit(True)), "digest", "left")
    gone = found.select("digest", *CHUNK, (F.col("start") + F.size("pairs") + 1).alias("end")).join(fate, "digest")
    return gone.where(F.col("_inside") | (F.struct(*CHUNK) != F.col("_first"))).select(*CHUNK, "end")


def _kept_lines(text: str, gone: list[dict]) -> list[str]:
    """The lines of a text without the given runs of filled lines and the blank lines inside them."""
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line.strip()]
    for chunk in sorted(gone, key=lambda c: -c["start"]):
        del lines[filled[chunk["start"]] : filled[chunk["end"] - 1] + 1]
    return lines


def _without_chunks(docs: DataFrame, min_words: int) -> DataFrame:
    by_document = repeated_chunks(docs, min_words).groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "end")).alias("_gone"))
    joined = docs.withColumn("_version", F.xxhash64("text")).join(by_document, DOCUMENT, "left")

    def start():
        def remove(texts, gone):
            kept, n_lines, removed = [], [], []
            for text, chunks in zip(texts, gone):
                before = text.count("\n") + 1 if text is not None else 0
                lines = _kept_lines(text, chunks) if chunks else None
                kept.append("\n".join(lines) if chunks else text)
                n_lines.append(before)
                removed.append(before - len(lines) if chunks else 0)
            return [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(removed, pa.int64())]

        return remove

    return with_results(joined, "text string, _n_lines long, _n_removed long", start, "text", "_gone")


def remove_repeated_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` without the repeated passages in `text`, and with `n_lines` and `n_removed`, its lines before and those removed.

    A passage has two filled lines or more and at least `min_words` words. Of equal
    ones, that in the document with the smallest id stays. A null text stays null and
    has no lines; an empty one has one empty line. A document that repeats others
    throughout keeps an empty text. Rows equal in doc_id and text count as one
    document; one without a doc_id stays as it is. Columns of `docs` named like the
    two results are replaced.
    """
    columns = [f.name for f in docs.schema.fields if f.name.lower() not in ("n_lines", "n_removed")]
    found = _without_chunks(docs.select(columns), min_words)
    return found.select(*columns, F.col("_n_lines").alias("n_lines"), F.col("_n_removed").alias("n_removed"))


def distinct_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs`, all columns kept, without the repeated passages in `text` (see `remove_repeated_chunks`)."""
    return _without_chunks(docs, min_words).select(docs.columns)
