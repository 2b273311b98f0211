"""Byte-level BPE: texts to token ids and back.

Texts are split into words by the tokenizer's pattern. The words that a slice
of documents brings in are encoded together through a pair occurrence index:
every adjacent token pair maps to all its positions in the slice, the pairs are
merged in ascending rank, and each merge updates only the position lists of the
pairs it touches. Merging by rank over many words at once gives each word the
same tokens as merging it alone, since words never share a pair.

Token ids are kept as little-endian unsigned 32-bit integers in one binary
value, the layout that training loaders map into memory.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.batches import with_results

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that the pattern does not attach to a word after it.
LOOSE_SPACE = re.compile(r" (?:\s|$)")
#: Chunks of text that a task remembers with their tokens, and the longest such chunk.
REMEMBERED_CHUNKS, REMEMBERED_LENGTH = 250_000, 40


def default_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks and token bytes of a byte-level BPE tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        to_byte = _byte_characters()
        ids = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        token_bytes = [b""] * self.size
        for token, i in ids.items():
            token_bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            token_bytes[i] = token.encode()
        self.pieces = Pieces(token_bytes, "u1")
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in to_byte.items():
            self.byte_ids[byte] = ids[character]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        codes = self.left * self.size + self.right
        self.rank_order = np.argsort(codes, kind="stable")
        self.pair_codes = codes[self.rank_order]
        self.special_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each token pair, -1 where the pair never merges. Negative tokens stand for no token."""
        codes = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_codes, codes), len(self.pair_codes) - 1)
        known = (self.pair_codes[at] == codes) & (left >= 0) & (right >= 0)
        return np.where(known, self.rank_order[at], -1)


def _alternate(positions: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of overlapping pairs of one repeated token, every other one from the left: `aaaa` merges at its 1st and 3rd."""
    chained = np.concatenate([[False], following[:-1] == positions[1:]])
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(chained, 0, index))
    return positions[(index - run_start) % 2 == 0]


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each non-empty word, merged through one pair occurrence index over all of them."""
    if not words:
        return []
    token = np.append(vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)], -1)
    end = len(token) - 1  # a position with no token, before the first and after the last of every word
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    stops = np.cumsum(lengths)
    starts = stops - lengths
    after, before = np.arange(1, end + 2), np.arange(-1, end)
    after[stops - 1], before[starts], after[end], before[end] = end, end, end, end

    occurrences: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def index(positions: np.ndarray) -> None:
        ranks = vocabulary.ranks(token[positions], token[after[positions]])
        known = ranks >= 0
        ranks, positions = ranks[known], positions[known]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts[:-1], cuts[1:]):
            if rank not in occurrences:
                occurrences[rank] = []
                heapq.heappush(active, rank)
            occurrences[rank].append(positions[a:b])

    index(np.arange(end))
    while active:
        rank = heapq.heappop(active)
        found = occurrences.pop(rank)
        at = found[0] if len(found) == 1 else np.concatenate(found)
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = at[(token[at] == left) & (token[after[at]] == right)]
        if left == right:
            at = np.unique(at)
            at = _alternate(at, after[at])
        if not len(at):
            continue
        gone = after[at]
        token[at], token[gone] = vocabulary.merged[rank], -1
        after[at] = after[gone]
        before[after[at]] = at
        index(np.concatenate([before[at], at]))

    alive = token[:end] >= 0
    packed = token[:end][alive].astype("<u4").tobytes()
    cuts = np.concatenate([[0], np.cumsum(alive)[stops - 1]]) * 4
    return [packed[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


class Pieces:
    """Pieces of one flat array, from which runs of pieces are put together without a loop."""

    def __init__(self, pieces: list[bytes], kind: str):
        self.flat = np.frombuffer(b"".join(pieces), kind)
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.flat.itemsize
        self.starts = np.cumsum(self.lengths) - self.lengths

    def joined(self, choice: np.ndarray, runs: np.ndarray) -> list[bytes]:
        """The chosen pieces joined, as one value for each run; `runs` holds how many pieces each run takes."""
        lengths = self.lengths[choice]
        ends = np.cumsum(lengths)
        source = np.repeat(self.starts[choice] - ends + lengths, lengths)
        source += np.arange(len(source))
        content = self.flat[source].tobytes()
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(runs)])] * self.flat.itemsize
        return [content[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


class Encoder:
    """Encodes lists of texts and remembers the tokens of short chunks between calls.

    A space before a visible character always starts a word, so most texts are
    cut at their spaces and the word pattern runs over distinct chunks only.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[str]:
        """Chunks of a text that can't be cut at every space; special tokens are chunks of their own."""
        special = self.vocabulary.special_pattern
        parts = special.split(text) if special else [text]
        return list(chain.from_iterable([p] if i % 2 else WORDS.findall(p) for i, p in enumerate(parts)))

    def _odd(self, text: str) -> bool:
        return bool(
            "\0" in text or LOOSE_SPACE.search(text) or any(token in text for token in self.vocabulary.special)
        )

    def _tokens(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of distinct chunks."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {}
        if not self.known:
            self.known.update({t: np.array([i], "<u4").tobytes() for t, i in self.vocabulary.special.items()})
        known = self.known
        new = [chunk for chunk in chunks if chunk not in known]
        words = [WORDS.findall(chunk) for chunk in new]
        distinct = list(set(chain.from_iterable(words)))
        ids = dict(zip(distinct, encode_words([w.encode() for w in distinct], self.vocabulary)))
        known.update(zip(new, (b"".join(map(ids.__getitem__, w)) for w in words)))
        tokens = [known[chunk] for chunk in chunks]
        for chunk in new:
            if len(chunk) > REMEMBERED_LENGTH:
                del known[chunk]
        return tokens

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        texts = [text or "" for text in texts]
        odd = {i: self._chunks(text) for i, text in enumerate(texts) if self._odd(text)}
        plain = pa.array(["" if i in odd else text for i, text in enumerate(texts)], pa.large_string())
        split = pc.split_pattern(pc.replace_substring(plain, " ", "\0 "), "\0")
        runs = pc.list_value_length(split).to_numpy().astype(np.int64)
        chunks = pa.concat_arrays([split.flatten(), pa.array(list(chain.from_iterable(odd.values())), pa.large_string())])
        coded = chunks.dictionary_encode()
        tokens = Pieces(self._tokens(coded.dictionary.to_pylist()), "<u4")
        choice = coded.indices.to_numpy()
        encoded = tokens.joined(choice, np.concatenate([runs, [len(c) for c in odd.values()]]).astype(np.int64))
        for i, ids in zip(odd, encoded[len(texts) :]):
            encoded[i] = ids
        return encoded[: len(texts)]


def decode_ids(packed: list[bytes | None], vocabulary: Vocabulary) -> list[str]:
    """Texts of packed token ids; bytes that are not UTF-8 become U+FFFD."""
    ids = [np.frombuffer(value or b"", "<u4") for value in packed]
    contents = vocabulary.pieces.joined(np.concatenate([*ids, np.array([], "<u4")]), np.array([len(i) for i in ids], np.int64))
    return [content.decode("utf-8", "replace") for content in contents]


def _shared_vocabulary(docs: DataFrame, path: str | None):
    """The vocabulary file's content for all tasks; its size does not depend on the data."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """`docs` with `token_ids`, the packed ids of each whole text. A null or empty text has no ids."""
    content = _shared_vocabulary(docs, vocabulary_path)

    def start():
        encoder = Encoder(Vocabulary(content.value))
        return lambda texts: [encoder(texts)]

    return with_results(docs, "token_ids binary", start)


def decode(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """`encoded` with `decoded_text`, the text of its `token_ids`; null ids give an empty text."""
    content = _shared_vocabulary(encoded, vocabulary_path)

    def start():
        vocabulary = Vocabulary(content.value)
        return lambda packed: [decode_ids(packed, vocabulary)]

    return with_results(encoded, "decoded_text string", start, "token_ids")


def encode_and_decode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """`docs` with both `token_ids` and the `decoded_text` read back from them, in one pass."""
    content = _shared_vocabulary(docs, vocabulary_path)

    def start():
        vocabulary = Vocabulary(content.value)
        encoder = Encoder(vocabulary)

        def both(texts):
            ids = encoder(texts)
            return [ids, decode_ids(ids, vocabulary)]

        return both

    return with_results(docs, "token_ids binary, decoded_text string", start)


def token_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Per document its token count and the SHA-256 of its ids and of its decoded text."""
    tokens = encode_and_decode(docs.select("doc_id", "text"), vocabulary_path)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )
