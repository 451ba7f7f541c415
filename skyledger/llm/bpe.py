"""Byte-level BPE encoding and decoding.

The merge table is compiled into a finite-state transducer that reads one
byte at a time. Only states that some text reaches are built. A token is
emitted as soon as no continuation of the piece can change it, so the
transducer looks ahead by less than the longest token. Decoding streams the
bytes of the tokens through a small UTF-8 state machine, which holds back a
character until its last byte has come.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.texts import slices

# The split pattern published with the rank file; each match is encoded alone.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Bounds on what one worker keeps: transducer states, and pieces already encoded.
MAX_STATES = 300_000
MAX_PIECES = 800_000

_NEVER = float("inf")


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line.strip())}


class BpeTransducer:
    """Encodes pieces of text to token ids, packed as little-endian uint32.

    A state is what must be remembered between two bytes of a piece: the last
    emitted token, the pending bytes after it, and for each of these the token
    that ends the encoding there. States and moves are plain numbers in flat
    tables, which Python's garbage collector need not walk.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._packed = struct.Struct("<I").pack
        self._openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self._longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, float, float]]] = {}
        self._adjacent: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[tuple[int | None, bytes], int] = {}
        self._states: list[tuple[int | None, bytes, tuple[int, ...]]] = []
        self._moves: dict[int, tuple[int, bytes]] = {}
        self._state(None, b"", ())

    def encode(self, piece: bytes) -> bytes:
        if len(self._states) > MAX_STATES:
            self._forget()
        state, out, moves = 0, b"", self._moves
        for byte in piece:
            move = moves.get(state << 8 | byte)
            if move is None:
                move = moves[state << 8 | byte] = self._move(state, byte)
            state, emitted = move
            if emitted:
                out += emitted
        return out + b"".join(map(self._packed, self._chain(self._states[state][2])))

    def _state(self, last: int | None, pending: bytes, ends: tuple[int, ...]) -> int:
        number = self._numbers.get((last, pending))
        if number is None:
            number = self._numbers[last, pending] = len(self._states)
            self._states.append((last, pending, ends))
        return number

    def _chain(self, ends: tuple[int, ...]) -> list[int]:
        """The tokens that encode the pending bytes."""
        chain, stop = [], len(ends)
        while stop:
            chain.append(ends[stop - 1])
            stop -= self._sizes[ends[stop - 1]]
        return chain[::-1]

    def _move(self, state: int, byte: int) -> tuple[int, bytes]:
        last, pending, ends = self._states[state]
        pending += bytes([byte])
        size = len(pending)
        for start in range(max(0, size - self._longest), size):
            token = self.ranks.get(pending[start:])
            if token is not None and self._stay_apart(
                    ends[start - 1] if start else last, token):
                break
        else:
            raise ValueError("the rank file lacks single bytes")
        ends, emitted = (*ends, token), b""
        # A later token can only begin where the bytes so far open a token.
        # What the encodings up to all those places share is settled.
        while pending and pending not in self._openings:
            first = self._first(ends, len(pending))
            for stop in range(1, len(pending)):
                if pending[stop:] in self._openings and self._first(ends, stop) != first:
                    return self._state(last, pending, ends), emitted
            last = first
            pending, ends = pending[self._sizes[first]:], ends[self._sizes[first]:]
            emitted += self._packed(first)
        return self._state(last, pending, ends), emitted

    def _first(self, ends: tuple[int, ...], stop: int) -> int:
        """The first token of the encoding of the first ``stop`` pending bytes."""
        while True:
            token = ends[stop - 1]
            stop -= self._sizes[token]
            if not stop:
                return token

    def _split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self._halves:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, _NEVER), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (None if len(parts) != 2 else
                                   (self.ranks[parts[0]], self.ranks[parts[1]]))
        return self._halves[token]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float, float]]:
        """Tokens that stand at one end of ``token`` while it is merged, each
        with the merge that makes it and the merge that ends it."""
        edge = self._edges.get((token, side))
        if edge is None:
            edge = self._edges[token, side] = []
            part, ended = token, _NEVER
            while halves := self._split(part):
                edge.append((self.tokens[part], part, ended))
                part, ended = halves[side], part
            edge.append((self.tokens[part], -1, ended))
        return edge

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Whether merging the bytes of two neighbouring tokens gives them back."""
        if left is None:
            return True
        known = self._adjacent.get(left << 32 | right)
        if known is None:
            if len(self._adjacent) > 4 * MAX_STATES:
                self._adjacent.clear()
            known = self._adjacent[left << 32 | right] = self._no_merge_across(left, right)
        return known

    def _no_merge_across(self, left: int, right: int) -> bool:
        for a, made_a, ended_a in self._edge(left, 1):
            for b, made_b, ended_b in self._edge(right, 0):
                if made_a < ended_b and made_b < ended_a:
                    rank = self.ranks.get(a + b)
                    # Merges of equal rank go from left to right.
                    if rank is not None and rank < ended_a and rank <= ended_b:
                        return False
        return True


class _Pieces(dict):
    """Pieces already encoded; a missing one goes through the transducer.

    When half of the allowed number is held, these pieces grow old, and the
    ones that were old before are dropped. A piece still in use becomes young
    again, so frequent pieces stay.
    """

    def __init__(self, transducer: BpeTransducer):
        super().__init__()
        self._encode = transducer.encode
        self._old: dict[str, bytes] = {}

    def age(self) -> None:
        if len(self) > MAX_PIECES // 2:
            self._old = dict(self)
            self.clear()

    def __missing__(self, piece: str) -> bytes:
        ids = self._old.get(piece)
        if ids is None:
            ids = self._encode(piece.encode())
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class Utf8Stream:
    """Turns chunks of bytes into text, whatever characters the chunks cut."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        data = self._held + chunk
        cut = len(data) - self._open_bytes(data[-3:])
        self._held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        held, self._held = self._held, b""
        return held.decode("utf-8", "replace")

    @staticmethod
    def _open_bytes(tail: bytes) -> int:
        """How many of the last bytes belong to a character that isn't complete."""
        missing = since = 0
        for at, byte in enumerate(tail):
            if missing and 0x80 <= byte < 0xC0:
                missing -= 1
            else:
                since = at
                missing = (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0) if byte < 0xF5 else 0
        return len(tail) - since if missing else 0


class BpeCodec:
    """Encodes whole texts to packed ids and decodes packed ids to texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._find = regex.compile(pattern).findall
        self._transducer = BpeTransducer(ranks)
        self._pieces = _Pieces(self._transducer)

    def encode(self, text: str) -> bytes:
        self._pieces.age()
        return b"".join(map(self._pieces.__getitem__, self._find(text)))

    def decode(self, ids: bytes, tokens_per_chunk: int = 1 << 16) -> str:
        stream, token = Utf8Stream(), self._transducer.tokens.__getitem__
        numbers = array("I", ids)
        chunks = [stream.feed(b"".join(map(token, numbers[at:at + tokens_per_chunk])))
                  for at in range(0, len(numbers), tokens_per_chunk)]
        return "".join([*chunks, stream.close()])


_codecs: dict[int, BpeCodec] = {}


def codec_for(rank_file: bytes) -> BpeCodec:
    """One codec per worker process and rank file; tasks share what it has built."""
    key = hash(rank_file)
    if key not in _codecs:
        _codecs[key] = BpeCodec(parse_ranks(rank_file))
    return _codecs[key]


def rank_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The contents of a rank file; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id",
                 text_col: str = "text", decode: bool = True) -> DataFrame:
    """Encode every whole text and, if asked, decode the ids again.

    Returns one row per input row: the id, ``token_ids`` (binary, little-endian
    uint32) and ``decoded`` (string). A null or empty text has no tokens and
    decodes to the empty text. Repeated rows stay repeated. ``ranks`` is the
    contents of the rank file, which all tasks share as one broadcast of a few
    megabytes. No row moves between tasks.
    """
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for part in slices(batches):
            ids = [codec.encode(text or "") for text in part.column(1).to_pylist()]
            columns = [part.column(0), pa.array(ids, pa.binary())]
            names = [id_col, "token_ids"]
            if decode:
                columns.append(pa.array(map(codec.decode, ids), pa.string()))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{id_col}` {id_type}, token_ids binary" + (", decoded string" if decode else "")
    return docs.select(id_col, text_col).mapInArrow(run, schema)
