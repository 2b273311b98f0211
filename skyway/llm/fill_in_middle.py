"""Rearrange documents for fill-in-the-middle training.

Two cuts divide a text into prefix, middle and suffix, and the middle goes last,
so that a model learns to fill a gap from both sides. Cuts are drawn in
characters, but texts are stored as UTF-8 bytes. A rolling hash over the bytes
cuts each text into chunks that depend on their content alone, so passages that
many texts share give the same chunks. Each distinct chunk is read once: its
number of characters, whether it holds a marker, and its first and last bytes,
which show a marker that lies across two chunks. Adding up the chunks' counts
tells which one a cut falls into, and only that one is read again.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyway.llm.batches import with_results

#: Marks the start of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Share of texts that are rearranged, and of these the share that begins with the suffix.
RATE, SUFFIX_FIRST = 0.9, 0.2
#: The rolling hash covers so many bytes, and one place in so many is a cut between chunks.
WINDOW, MEAN_CHUNK = 16, 512
#: Distinct chunks that a task remembers, and the longest such chunk in bytes.
REMEMBERED_CHUNKS, REMEMBERED_LENGTH = 50_000, 4096

_BYTE_HASHES = np.random.default_rng(0).integers(0, 1 << 32, 256, np.uint32)
_FACTOR = 0x9E3779B1


def chunk_cuts(content: bytes) -> list[int]:
    """Where the chunks of a text start and where the last one ends; no character is cut apart."""
    data = np.frombuffer(content, np.uint8)
    rolling = _BYTE_HASHES[data]
    span, factor = 1, _FACTOR
    while span < WINDOW:  # the hash of 2n bytes comes from two hashes of n bytes
        longer = rolling.copy()
        longer[span:] += rolling[:-span] * np.uint32(factor)
        rolling, span, factor = longer, 2 * span, factor * factor % (1 << 32)
    ends = np.flatnonzero(rolling < (1 << 32) // MEAN_CHUNK) + 1
    ends = ends[(ends >= WINDOW) & (ends < len(data))]
    ends = ends[data[ends] & 0xC0 != 0x80]
    return [0, *ends.tolist(), len(data)]


@dataclass(frozen=True)
class ChunkSummary:
    """What a cut or a marker search needs to know of a chunk."""

    characters: int
    marked: bool
    first: bytes
    last: bytes


class Arranger:
    """Arranges texts and remembers the summaries of their chunks."""

    def __init__(self, markers: tuple[str, str, str]):
        self.markers = [m.encode() for m in markers]
        self.edge = max(1, *(len(m) - 1 for m in self.markers))
        self.known: dict[bytes, ChunkSummary] = {}

    def _marked(self, content: bytes) -> bool:
        return any(m in content for m in self.markers)

    def _summary(self, chunk: bytes) -> ChunkSummary:
        found = self.known.get(chunk)  # equal bytes, not just an equal hash
        if found is None:
            characters = len(chunk.decode("utf-8", "surrogateescape"))
            found = ChunkSummary(characters, self._marked(chunk), chunk[: self.edge], chunk[-self.edge :])
            if len(chunk) <= REMEMBERED_LENGTH:
                if len(self.known) >= REMEMBERED_CHUNKS:
                    self.known.clear()
                self.known[chunk] = found
        return found

    def __call__(self, content: bytes, draws: list[int], rate: float, suffix_first: float) -> tuple:
        """The arranged text, its form, its characters and those of prefix and middle, which are None for a plain text."""
        cuts = chunk_cuts(content)
        chunks = [self._summary(content[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        ends = [0, *accumulate(c.characters for c in chunks)]
        n, marked, tail = ends[-1], False, b""
        for chunk in chunks:
            marked = marked or chunk.marked or self._marked(tail + chunk.first)
            tail = (tail + chunk.last)[-self.edge :]
        if not n or marked or draws[2] % 100 >= round(100 * rate):
            return content, "plain", n, None, None

        def place(characters: int) -> int:
            """The byte at which the text has so many characters before it."""
            i = min(bisect_right(ends, characters), len(chunks)) - 1
            within = content[cuts[i] : cuts[i + 1]].decode("utf-8", "surrogateescape")[: characters - ends[i]]
            return cuts[i] + len(within.encode("utf-8", "surrogateescape"))

        first, second = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
        a, b = place(first), place(second)
        p, s, m = self.markers
        if draws[3] % 100 < round(100 * suffix_first):
            return b"".join((s, content[b:], p, content[:a], m, content[a:b])), "spm", n, first, second - first
        return b"".join((p, content[:a], s, content[b:], m, content[a:b])), "psm", n, first, second - first


def _draws(doc_id: Column, seed: int) -> Column:
    """Four numbers that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: float = RATE, suffix_first: float = SUFFIX_FIRST,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """`docs` with each text arranged in `fim_text`, in one pass and without a shuffle.

    `fim_form` is `psm` (prefix, suffix, middle), `spm` (suffix first) or `plain`
    (as it was). `fim_length` is the text's number of characters, `fim_prefix` and
    `fim_middle` those of prefix and middle, null for a plain text. A text without
    characters or with a marker in it stays plain, so `restored_text` always gives
    the text back. A null text counts as empty. Rows with the same doc_id are cut at
    the same draws; a null doc_id has draws of its own. Columns of `docs` that have
    one of the result's names are replaced.
    """

    def start():
        arrange = Arranger(markers)

        def run(texts, draws):
            rows = [arrange(text or b"", drawn, rate, suffix_first) for text, drawn in zip(texts, draws)]
            texts, forms, *counts = zip(*rows)
            return [pa.array(texts, pa.string()), pa.array(forms), *[pa.array(c, pa.int64()) for c in counts]]

        return run

    names = ("fim_text", "fim_form", "fim_length", "fim_prefix", "fim_middle")
    kept = [f.name for f in docs.schema.fields if f.name.lower() not in names]
    drawn = docs.select(*kept, F.col("text").cast("binary").alias("_fim_bytes"), _draws(F.col("doc_id"), seed).alias("_fim_draws"))
    results = "fim_text string, fim_form string, fim_length long, fim_prefix long, fim_middle long"
    return with_results(drawn, results, start, "_fim_bytes", "_fim_draws").select(*kept, *names)


def restored_text(markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text as it was, from `fim_text` and `fim_form`."""
    text = F.col("fim_text")

    def part(marker: str) -> Column:
        found = F.split_part(text, F.lit(marker), F.lit(2))
        for other in markers:
            if other != marker:
                found = F.split_part(found, F.lit(other), F.lit(1))
        return found

    prefix, suffix, middle = map(part, markers)
    return F.when(F.col("fim_form") == "plain", text).otherwise(F.concat(prefix, middle, suffix))


def arrangement_digests(docs: DataFrame) -> DataFrame:
    """Per document how its text is arranged, with the SHA-256 of the arranged and of the restored text."""
    arranged = fill_in_middle(docs.select("doc_id", "text"))
    return arranged.select(
        "doc_id",
        F.col("fim_length").alias("n"),
        F.col("fim_form").alias("form"),
        F.col("fim_prefix").alias("prefix_chars"),
        F.col("fim_middle").alias("middle_chars"),
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
