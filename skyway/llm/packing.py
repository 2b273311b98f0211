"""Pack the tokens of documents into training sequences of equal length.

Each task packs the documents that it reads, some hundred sequences at a time.
What a document has beyond whole sequences is dealt to the sequences by
Karmarkar-Karp differencing: of all partial partitions, the two with the largest
differences are merged, the fullest sequence of one with the emptiest of the
other, until one partition is left whose sequences are nearly equal. Few tokens
then stand beyond a sequence's capacity. They are cut off and fill the sequences
with room; what exceeds all of them together raises the number of sequences, or
goes to the next group while documents follow.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from skyway.llm import bpe
from skyway.llm.batches import slices

#: Tokens in a sequence, and the id that ends each document.
CAPACITY, END_ID = 1024, 0
#: Sequences that are balanced together.
GROUP = 256


@dataclass(frozen=True)
class Piece:
    """Consecutive tokens of one document, as packed ids."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first `length` tokens and the rest."""
        head, tail = self.ids[: 4 * length], self.ids[4 * length :]
        return Piece(self.doc_id, self.doc_tokens, self.start, head), Piece(self.doc_id, self.doc_tokens, self.start + length, tail)


def balanced(sizes: list[int], parts: int) -> list[list[int]]:
    """Which of the `sizes` go into each of so many parts, so that the parts' sums are nearly equal.

    A partial partition has the sums of its filled parts in descending order, less
    what all parts have in common, and the sizes in each. Its other parts are empty.
    """
    if parts < 2:
        return [list(range(len(sizes)))] if parts else []
    # `following` chains the sizes that share a part; a part is known by the first and the last of its chain.
    following = np.full(len(sizes), -1)
    partial = {i: (np.array([size]), np.array([i]), np.array([i])) for i, size in enumerate(sizes)}
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        (_, x), (_, y) = heapq.heappop(heap), heapq.heappop(heap)
        (a, a_first, a_last), (b, b_first, b_last) = partial.pop(x), partial.pop(y)
        shared = max(len(a) + len(b) - parts, 0)  # so many parts are filled on both sides: the emptiest of one with the fullest of the other
        if shared:
            # Parts k.. of `a` meet the last parts of `b`, in opposite order.
            k = len(a) - shared
            opposite = slice(len(b) - 1, len(b) - 1 - shared if len(b) > shared else None, -1)
            following[a_last[k:]] = b_first[opposite]
            a, a_last = np.concatenate([a[:k], a[k:] + b[opposite]]), np.concatenate([a_last[:k], b_last[opposite]])
            b, b_first, b_last = b[: len(b) - shared], b_first[: len(b) - shared], b_last[: len(b) - shared]
        sums, first, last = np.concatenate([a, b]), np.concatenate([a_first, b_first]), np.concatenate([a_last, b_last])
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        if len(sums) == parts:
            sums = sums - sums[-1]
        partial[made] = sums, first[order], last[order]
        heapq.heappush(heap, (-int(sums[0]), made))
        made += 1
    found: list[list[int]] = []
    for _, first, _ in partial.values():
        for at in first.tolist():
            chain = []
            while at >= 0:
                chain.append(at)
                at = int(following[at])
            found.append(chain)
    return found + [[] for _ in range(parts - len(found))]


def _fill(sequence: list[Piece], pieces: list[Piece], room: int) -> int:
    """Move pieces from the end of `pieces` into `sequence` while there is room, cutting the last; returns the room left."""
    while pieces and room:
        piece = pieces.pop()
        if len(piece) > room:
            piece, rest = piece.cut(room)
            pieces.append(rest)
        sequence.append(piece)
        room -= len(piece)
    return room


def full_sequences(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """As many full sequences as the pieces give, and what is left, which is less than one sequence."""
    parts = balanced([len(p) for p in pieces], sum(map(len, pieces)) // capacity)
    sequences, room, beyond = [], [], []
    for part in parts:
        held = [pieces[i] for i in part]
        sequences.append([])
        room.append(_fill(sequences[-1], held, capacity))
        beyond += held
    if not parts:
        return [], pieces
    for sequence, left in zip(sequences, room):
        _fill(sequence, beyond, left)
    return sequences, beyond


def last_sequences(pieces: list[Piece]) -> list[list[Piece]]:
    """Sequences whose lengths are different powers of two, so that none needs padding."""
    left, sequences = list(pieces), []
    total = sum(map(len, pieces))
    while total:
        length = 1 << total.bit_length() - 1
        sequences.append([])
        _fill(sequences[-1], left, length)
        total -= length
    return sequences


def packed_sequences(documents: Iterator[tuple[object, bytes]], capacity: int) -> Iterator[list[Piece]]:
    """The sequences that hold all tokens of the documents, given as id and packed token ids."""
    waiting: list[Piece] = []
    total = 0
    for doc_id, ids in documents:
        piece = Piece(doc_id, len(ids) // 4, 0, ids)
        while len(piece) >= capacity:
            whole, piece = piece.cut(capacity)
            yield [whole]
        if len(piece):
            waiting.append(piece)
            total += len(piece)
        if total >= GROUP * capacity:
            sequences, waiting = full_sequences(waiting, capacity)
            total = sum(map(len, waiting))
            yield from sequences
    sequences, waiting = full_sequences(waiting, capacity)
    yield from sequences
    yield from last_sequences(waiting)


def vocabulary_content(path: str | None) -> str:
    with open(path or bpe.default_vocabulary(), encoding="utf-8") as file:
        return file.read()


class Tokenizer:
    """Gives the packed token ids of a text."""

    def __init__(self, content: str):
        vocabulary = bpe.Vocabulary(content)
        flat, starts, lengths = vocabulary.pieces.flat, vocabulary.pieces.starts, vocabulary.pieces.lengths
        special = set(vocabulary.special.values())
        ranks = {flat[a : a + n].tobytes(): i for i, (a, n) in enumerate(zip(starts.tolist(), lengths.tolist())) if n and i not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=bpe.WORDS.pattern, mergeable_ranks=ranks, special_tokens=vocabulary.special)
        self.thorough = bpe.Encoder(vocabulary)

    def __call__(self, text: str) -> bytes:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # its pattern matcher gives up on very long runs of white space
            return self.thorough([text])[0]


@lru_cache(maxsize=1)
def shared_tokenizer(content: str) -> Tokenizer:
    """The tokenizer of a vocabulary, kept between the tasks of a worker."""
    return Tokenizer(content)


def pack(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of documents that make up training sequences, in one pass and without a shuffle.

    A document is the token ids of its whole text and then `end_id`, so a null or
    empty text has one token. Every token lies in exactly one piece. A row has the
    `doc_id`, the piece's `start` in the document and its `length`, the packed
    `token_ids`, the document's number of tokens `doc_tokens`, and the
    `sequence_id` and the piece's `offset` there. Sequences have `capacity` tokens,
    but for the last few of each task, whose lengths are powers of two. Rows with
    the same doc_id are documents of their own; other columns are left out.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_content(vocabulary_path))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids = shared_tokenizer(vocabulary.value)

        def documents() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                for part in slices(batch, "text"):
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                        yield doc_id, token_ids(text or "") + end

        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for sequence_id, sequence in enumerate(packed_sequences(documents(), capacity), sequence_id):
            offset = 0
            for piece in sequence:
                rows.append((piece.doc_id, piece.start, len(piece), piece.ids, piece.doc_tokens, sequence_id, offset))
                offset += len(piece)
            if len(rows) >= GROUP:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow_result)]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_result)

    pieces = StructType.fromDDL("start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")
    result = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *pieces.fields])
    arrow_result = to_arrow_schema(result)
    return docs.select("doc_id", "text").mapInArrow(run, result)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Every piece of the packed documents and where it lies, with the CRC-32 of its ids."""
    return pack(docs).select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                             "doc_tokens", "sequence_id", "offset")
