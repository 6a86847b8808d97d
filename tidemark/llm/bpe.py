"""Byte-level BPE encoding and decoding in linear time.

The bytes of a piece are read as Latin-1 characters, so an Aho-Corasick
automaton over the vocabulary finds the longest token at every position. The
encoder walks from longest match to longest match, keeps a token only if BPE
would leave it and its left neighbour apart, and steps back to the next
shorter token otherwise. Whether two adjacent tokens are compatible is decided
once and remembered. The ids equal those of merging pairs by rank.

A text is first cut by the split pattern and every piece is encoded alone;
ids of pieces and decisions over token pairs are remembered up to a fixed
number per worker.

Defined results for odd input: a null text counts as empty and has no ids;
lone surrogates are replaced as in UTF-8 encoding with ``replace``; repeated
rows are encoded alike; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.store import table

#: How the texts of the published rank files are cut into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces and pairs of adjacent tokens that a worker remembers; it starts anew when they are full.
REMEMBERED = 200_000
REMEMBERED_PAIRS = 500_000
LONGEST_REMEMBERED = 64
#: Texts that a worker holds as Python objects at a time.
SLICE = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairEncoder:
    """Encodes pieces and texts by a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[int, int | None] = {}
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """BPE by its definition, for strings of about the length of a token or two."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 60))
            if parts[best] + parts[best + 1] not in self.ranks:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return [self.ranks[p] for p in parts]

    def _fits(self, left: int, right: int) -> bool:
        """Whether BPE makes ``right`` at all and leaves it apart from ``left`` (-1: nothing)."""
        if left < 0:
            return self.merge(self.tokens[right]) == [right]
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def _next_shorter(self, rank: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if rank not in self.shorter:
            token = self.tokens[rank]
            self.shorter[rank] = next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)
        return self.shorter[rank]

    def encode_bytes(self, data: bytes) -> list[int]:
        """Ids of one piece."""
        if data in self.ranks:
            return [self.ranks[data]]
        longest: list[int | None] = [None] * (len(data) + 1)
        for end, (rank, length) in self.automaton.iter(data.decode("latin-1")):
            longest[end - length + 1] = rank
        tokens, compatible = self.tokens, self.compatible
        dead: set[int] = set()
        ids: list[int] = []
        at, last, token = 0, -1, longest[0]
        while token is not None:
            end = at + len(tokens[token])
            if end not in dead:
                pair = last << 32 | token
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) >= REMEMBERED_PAIRS:
                        compatible.clear()
                    fits = compatible[pair] = self._fits(last, token)
                if fits:
                    ids.append(token)
                    at, last, token = end, token, longest[end]
                    continue
            token = self._next_shorter(token)
            while token is None and ids:  # no token leads on from here: shorten the one before
                dead.add(at)
                dropped = ids.pop()
                at -= len(tokens[dropped])
                last, token = ids[-1] if ids else -1, self._next_shorter(dropped)
        if at != len(data):
            raise ValueError(f"the vocabulary cannot express byte {data[at]} at {at}")
        return ids

    def _remember(self, piece: str) -> bytes:
        ids = np.array(self.encode_bytes(piece.encode("utf-8", "replace")), dtype="<u4").tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        known = self.pieces.get
        return b"".join([known(piece) or self._remember(piece) for piece in self.split(text or "")])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_ENCODERS: dict[tuple[int, str], BytePairEncoder] = {}


def worker_encoder(ranks_path: str) -> BytePairEncoder:
    """The encoder of this Python worker, built once from the rank file."""
    key = (os.getpid(), ranks_path)
    if key not in _ENCODERS:
        _ENCODERS[key] = BytePairEncoder(read_ranks(ranks_path))
    return _ENCODERS[key]


def _sliced(docs: DataFrame, ranks_path: str, schema: str, columns: dict[str, pa.DataType], row: Callable[[BytePairEncoder, str | None], tuple]) -> DataFrame:
    """doc_id and what ``row`` makes of each text, a few texts at a time."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                found = zip(*(row(encoder, text) for text in part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(f, t) for f, t in zip(found, columns.values()))], ["doc_id", *columns])

    return docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "cast(text AS string) AS text").mapInArrow(encode, f"doc_id long, {schema}")


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: doc_id and ``ids``, its token ids as little-endian unsigned 32-bit integers."""
    return _sliced(docs, ranks_path, "ids binary", {"ids": pa.binary()}, lambda encoder, text: (encoder.encode(text),))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256 and decoded_sha256."""

    def digest(encoder: BytePairEncoder, text: str | None) -> tuple[int, str, str]:
        ids = encoder.encode(text)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    columns = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return _sliced(docs, ranks_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", columns, digest)


def byte_pair_encoding_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table with the 50k-token vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(table(spark, data_dir, "documents"), os.path.join(folder, RANKS_FILE))
