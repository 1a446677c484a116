"""Byte-level BPE encoding and decoding.

Encoding follows the published rank files: the text is cut by a split pattern,
and each piece is merged pair by pair, lowest rank first.  Instead of merging,
this module reads each piece once, byte by byte, through a finite-state
transducer compiled from the ranks.

A state holds every way the bytes read so far may still continue: a position
in the trie of tokens, the token before it, and the tokens not yet written
out.  Two adjacent tokens can stand side by side only if merging their bytes
gives back exactly those two, and a sequence is the encoding of its bytes
exactly if that holds for all its neighbours.  So after each byte one complete
reading exists.  Tokens that all readings share are written out at once; that
happens after a lookahead no longer than the longest token allows.  States are
built when text first reaches them, and dropped when there are too many.

Token ids are stored as little-endian unsigned 32-bit integers in one binary
value, the form in which training jobs read them.

Defined cases: a null or empty text has no tokens and decodes to an empty
text; null ids decode to an empty text; ids that do not form UTF-8 decode with
replacement characters.  Documents of any length are read in one pass.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")

ROOT = 0


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines ``<base64> <rank>`` of a rank file."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


def merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The defining procedure: join the adjacent pair of lowest rank until no
    pair is a token.  Only used on single tokens and pairs of tokens."""
    parts = [data[i:i + 1] for i in range(len(data))]
    none = len(ranks)
    while len(parts) > 1:
        found = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        lowest = min(found)
        if lowest == none:
            break
        at = found.index(lowest)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class Transducer:
    """Maps the bytes of one piece of text to token ids."""

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 400_000, max_pieces: int = 250_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.max_arcs, self.max_pieces = max_arcs, max_pieces
        self.children: dict[int, int] = {}
        self.token_at = [-1]
        self.inner = {ROOT}  # nodes that a longer token passes through
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                key = node << 8 | byte
                self.inner.add(node)
                node = self.children.get(key, 0)
                if not node:
                    node = self.children[key] = len(self.token_at)
                    self.token_at.append(-1)
            self.token_at[node] = rank
        self.fits: dict[tuple[int, int], bool] = {}
        self.packed: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self.arcs: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.start = self._number(((ROOT, -1, ()),))

    def _number(self, readings: tuple) -> int:
        number = self.numbers.get(readings)
        if number is None:
            number = self.numbers[readings] = len(self.states)
            self.states.append(readings)
        return number

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether ``token`` after ``last`` survives merging (-1: at the start)."""
        known = self.fits.get((last, token))
        if known is None:
            before = self.tokens[last] if last >= 0 else b""
            expected = [last, token] if last >= 0 else [token]
            if len(self.fits) > 4 * self.max_arcs:
                self.fits.clear()
            known = self.fits[last, token] = merge(before + self.tokens[token], self.ranks) == expected
        return known

    def _arc(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens written on the way to it."""
        readings, complete = [], []
        for node, last, waiting in self.states[state]:
            child = self.children.get(node << 8 | byte)
            if child is None:
                continue
            if child in self.inner:
                readings.append((child, last, waiting))
            token = self.token_at[child]
            if token >= 0:
                complete.append((len(self.tokens[token]), last, token, waiting))
        # One of the complete readings is right; mostly that with the longest token.
        for _, last, token, waiting in sorted(complete, reverse=True):
            if self._may_follow(last, token):
                readings.append((ROOT, token, (*waiting, token)))
                break
        shared = 0
        shortest = min(len(r[2]) for r in readings)
        first = readings[0][2]
        while shared < shortest and all(r[2][shared] == first[shared] for r in readings):
            shared += 1
        after = self._number(tuple(sorted((n, last, w[shared:]) for n, last, w in readings)))
        arc = self.arcs[state << 8 | byte] = (after, first[:shared])
        return arc

    def encode_piece(self, piece: bytes) -> list[int]:
        if len(self.arcs) > self.max_arcs:
            self._forget()
        out: list[int] = []
        state, arcs = self.start, self.arcs
        for byte in piece:
            state, written = arcs.get(state << 8 | byte) or self._arc(state, byte)
            if written:
                out += written
        for node, _, waiting in self.states[state]:
            if node == ROOT:
                return [*out, *waiting]
        raise ValueError("the rank file does not hold all single bytes")

    def encode(self, text: str, pieces: regex.Pattern) -> bytes:
        """Packed ids of a whole text."""
        packed = self.packed
        if len(packed) > self.max_pieces:
            packed.clear()
        out = []
        for piece in pieces.findall(text):
            ids = packed.get(piece)
            if ids is None:
                ids = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
                if len(piece) < 64:
                    packed[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes, step: int = 65_536) -> str:
        """The text of packed ids.  Bytes go through an incremental UTF-8
        decoder, since a character may be spread over tokens."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids, "<u4")
        out = [decoder.decode(b"".join(map(self.tokens.__getitem__, numbers[i:i + step].tolist())))
               for i in range(0, len(numbers), step)]
        return "".join(out) + decoder.decode(b"", True)


@lru_cache(maxsize=2)
def _transducer(file_name: str) -> Transducer:
    with open(SparkFiles.get(file_name), "rb") as f:
        return Transducer(read_ranks(f.read()))


class ByteBpe:
    """A tokenizer for DataFrames, from a rank file on the machine that starts
    the job.  Spark ships the file to every executor once."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = PATTERN):
        spark.sparkContext.addFile(rank_file)
        self.name, self.pattern = rank_file.rstrip("/").rpartition("/")[2], pattern

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text column."""
        name, pattern = self.name, self.pattern

        def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            transducer, pieces = _transducer(name), regex.compile(pattern)
            for texts in batches:
                yield pd.Series([transducer.encode(t, pieces) if t else b"" for t in texts], dtype=object)

        ids.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(ids, "binary")(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed token ids."""
        name = self.name

        def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            transducer = _transducer(name)
            for packed in batches:
                yield pd.Series([transducer.decode(p) if p else "" for p in packed], dtype=object)

        texts.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(texts, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct ``ids``, ``decoded``: the packed ids and the text they
        decode to.  Both come from one process, which holds the states once."""
        name, pattern = self.name, self.pattern

        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            transducer, pieces = _transducer(name), regex.compile(pattern)
            for texts in batches:
                ids = [transducer.encode(t, pieces) if t else b"" for t in texts]
                yield pd.DataFrame({"ids": ids, "decoded": [transducer.decode(i) for i in ids]}, dtype=object)

        both.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
        return F.pandas_udf(both, "ids binary, decoded string")(text)


def count_ids(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
