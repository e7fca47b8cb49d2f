"""Byte-level byte-pair encoding and decoding of whole texts.

The vocabulary comes from a rank file; nothing is trained. Bytes are mapped to the characters
of Latin-1, so that an Aho-Corasick automaton holds the vocabulary and gives the longest token
at a place of a piece. The encoder takes the longest one that may follow the token before it,
and steps back where none does. Two tokens may be neighbours if merging their
joint bytes gives just these two again; a sequence whose neighbours all pass is the one that
the merges give. Each place is given up at most once, so the time is linear in the length,
also for pieces of a million bytes.

Texts are encoded in the tasks that read them. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaflow.plans.tables import table

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space before a space: only then is the cut before that space not a cut of the pattern.
WIDE_SPACE = re.compile(r"\s ")

#: The rank file used when none is named, below the folder in TOKENIZER_DIR.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Encoded strings, and checked pairs of tokens, that a worker remembers; then it starts afresh.
REMEMBERED = 250_000

#: Strings of more characters are encoded anew each time.
REMEMBERED_LENGTH = 64


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The vocabulary in a rank file: on each line a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Remembered(dict):
    """The ids of strings that were met before; encodes one that is missing."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, part: str) -> tuple[int, ...]:
        ids = self.encode(part)
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids


class BytePairs:
    """Encodes by the ranks of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._after_space = Remembered(lambda part: self._encode_part(f" {part}"))
        # The two parts that merge last in each token. Tokens that merging can't produce have
        # none, and appear only as whole pieces.
        self._parts = {token: self._last_parts(token) for token in ranks}
        merged = [token for token, parts in self._parts.items() if parts]
        self._longest_token = max(map(len, merged))
        self._tokens = ahocorasick.Automaton()
        for token in merged:
            self._tokens.add_word(token.decode("latin-1"), token)
        self._tokens.make_automaton()
        self._shorter = {token: self._longest(token.decode("latin-1")[:-1]) for token in merged}

    def _last_parts(self, token: bytes) -> tuple[bytes, ...] | None:
        """Merge a token's bytes, lowest rank first, leftmost first, until two parts are left."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def _neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens.

        It does unless, at some time on the way, the parts next to the border would merge
        with each other before the merge that took them away from it. Of two merges of one
        rank the left one comes first.
        """
        pair = left, right
        known = self._pairs.get(pair)
        if known is None:
            ranks, parts, before, known = self.ranks, self._parts, len(self.ranks), True
            while True:
                if ranks.get(left + right, before) < before:
                    known = False
                    break
                if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
                    before, left = ranks[left], parts[left][1]
                elif len(right) > 1:
                    before, right = ranks[right] + 1, parts[right][0]
                else:
                    break
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            self._pairs[pair] = known
        return known

    def _longest(self, text: str) -> bytes | None:
        """The longest token that ``text`` starts with, which is at most a token long."""
        end = self._tokens.longest_prefix(text)
        while end:
            if token := self._tokens.get(text[:end], None):
                return token
            end -= 1
        return None

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        text, reach, end = piece.decode("latin-1"), self._longest_token, len(piece)
        given_up = bytearray(end + 1)  # places from which the rest can't be encoded
        tokens: list[bytes] = []
        at, token = 0, self._longest(text[:reach])
        while at < end:
            while token and (given_up[at + len(token)] or tokens and not self._neighbours(tokens[-1], token)):
                token = self._shorter[token]
            if token:
                tokens.append(token)
                at += len(token)
                token = self._longest(text[at : at + reach])
            else:
                given_up[at] = 1
                token = tokens.pop()
                at -= len(token)
        return tuple([self.ranks[t] for t in tokens])

    def _encode_part(self, text: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable([self.encode_piece(piece.encode()) for piece in self._split(text)]))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text.

        The pattern never matches a space behind other characters, so that the text may be cut
        before its spaces, and the parts be looked up, unless white space precedes a space.
        """
        if WIDE_SPACE.search(text):
            return list(self._encode_part(text))
        first, *others = text.split(" ")
        return [*self._encode_part(first), *chain.from_iterable(map(self._after_space.__getitem__, others))]


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> BytePairs:
    return BytePairs(read_ranks(content))


@lru_cache(maxsize=2)
def _bytes_by_id(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(content).items()}


def _shared(spark: SparkSession, rank_file: str | None):
    """The rank file's content for all workers; a vocabulary is a few hundred kilobytes."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", rank_file: str | None = None) -> DataFrame:
    """Add the column ``ids``, an array of the token ids of ``text``, without special tokens.

    Null and empty texts have no ids. A column that is already called ``ids`` is replaced.
    Every other column and every row stays as it is. ``rank_file`` is read once, on the
    driver; by default it is the multilingual vocabulary in the folder TOKENIZER_DIR.
    """
    shared = _shared(docs.sparkSession, rank_file)

    def encoded(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared.value)
        found = [np.array(vocabulary.encode(t.as_py() or ""), np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    # Marked as non-deterministic, so that the planner never encodes twice to save a column.
    return docs.withColumn(ids, F.arrow_udf(encoded, "array<int>").asNondeterministic()(F.col(f"`{text}`")))


def decode(encoded: DataFrame, ids: str = "ids", content: str = "decoded", rank_file: str | None = None) -> DataFrame:
    """Add the column ``content``, the bytes that the array ``ids`` stands for; null for null.

    An id outside the vocabulary is an error.
    """
    shared = _shared(encoded.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        token = _bytes_by_id(shared.value).__getitem__
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()]).tolist()
        numbers = rows.flatten().to_numpy(zero_copy_only=False)
        texts = [b"".join(map(token, numbers[start:end].tolist())) for start, end in zip(ends, ends[1:])]
        return pa.array(texts, pa.binary(), mask=pc.is_null(rows).to_numpy(zero_copy_only=False))

    return encoded.withColumn(content, decoded(F.col(f"`{ids}`")))


def digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode and decode each text: ``doc_id``, the number of ids, and digests of both results."""
    both = decode(encode(docs.select("doc_id", "text"), rank_file=rank_file), rank_file=rank_file)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded bytes of every stored document."""
    return digests(table(spark, tables_dir, "documents"))
