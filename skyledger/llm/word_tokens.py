"""Token ids from a word-level tokenizer file, encoded once per distinct word."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from skyledger.llm.texts import slices

# Distinct words whose ids one worker keeps.
MAX_WORDS = 400_000
_ENCODED_WORDS = 5_000
# Text that is split into words at a time; a word takes ten times its letters.
_SLICE_BYTES = 1 << 20

# Letters up to U+00FF, then ASCII punctuation without an apostrophe. Tokenizers
# with the steps below only lower such a word and cut it between the two parts.
_plain_parts = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
_PLAIN_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                      {"type": "Lowercase"}]
_PLAIN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _piece_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray] | None:
    """A tokenizer of finished pieces between spaces, and which ids end a piece.

    It skips the normalizing and cutting that take most of an encoding's time.
    None when the definition has other steps than those known here.
    """
    steps = json.loads(definition)
    cuts = (steps["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    suffix = steps["model"].get("end_of_word_suffix")
    if ((steps["normalizer"] or {}).get("normalizers") != _PLAIN_NORMALIZERS or not suffix
            or cuts[0].get("pattern") != {"Regex": _PLAIN_PATTERN}
            or [cut["type"] for cut in cuts] != ["Split", "ByteLevel"]):
        return None
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.normalizer = normalizers.Sequence([])
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(" ", "removed"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return tokenizer, ends


class WordTokenizer:
    """Encodes texts with a tokenizer that treats white space as a border only.

    No token of such a tokenizer reaches over a space or a line feed, so each
    word between them has the same ids in every text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        # Special tokens written out in a text are ordinary text.
        self._tokenizer.encode_special_tokens = True
        self._pieces = _piece_tokenizer(definition)
        self._ids: dict[str, bytes] = {"": b""}
        self._old: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids (little-endian uint32) of each text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._ids) > MAX_WORDS // 2:
            # Words that are still in use come back from the old ones.
            self._old, self._ids = self._ids, {"": b""}
        unknown = set().union(*split).difference(self._ids)
        for word in unknown & self._old.keys():
            self._ids[word] = self._old[word]
        unknown.difference_update(self._ids)
        if self._pieces:
            self._encode_plain(unknown)
        # An encoding holds much more than the ids, so few exist at a time.
        for new in batched(unknown.difference(self._ids), _ENCODED_WORDS):
            for word, encoding in zip(new, self._tokenizer.encode_batch_fast(
                    list(new), add_special_tokens=False)):
                self._ids[word] = array("I", encoding.ids).tobytes()
        return [b"".join(map(self._ids.__getitem__, words)) for words in split]

    def _encode_plain(self, words: set[str]) -> None:
        """Add the ids of those words that are letters and punctuation after them."""
        tokenizer, ends = self._pieces
        pieces, composed = set(), []
        for parts in filter(None, map(_plain_parts, words)):
            word, letters, marks = parts.group(0, 1, 2)
            letters = letters.lower()
            pieces.add(letters)
            if word != letters:
                pieces.add(marks)
                composed.append((word, letters, marks))
        pieces.difference_update(self._ids)
        for new in batched(pieces, _ENCODED_WORDS):
            ids = np.array(tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            stops = (4 * np.flatnonzero(ends[ids]) + 4).tolist()
            self._ids.update(zip(new, map(ids.tobytes().__getitem__, map(slice, [0, *stops[:-1]], stops)),
                                 strict=True))
        for word, letters, marks in composed:
            self._ids[word] = self._ids[letters] + self._ids[marks]


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer_for(definition: str) -> WordTokenizer:
    """One tokenizer per worker process and definition."""
    key = hash(definition)
    if key not in _tokenizers:
        # Spark runs one task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def definition(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The contents of a tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name),
              encoding="utf-8") as file:
        return file.read()


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Ids of every whole text with ``end_id`` after them.

    Returns the id and ``token_ids`` (binary, little-endian uint32), one row
    per input row, in the same order. Null and empty texts have the end id
    alone. ``tokenizer`` is the contents of the tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer_for(shared.value).encode
        for part in slices(batches, max_bytes=_SLICE_BYTES):
            ids = encode([text or "" for text in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([packed + end for packed in ids], pa.binary())],
                [id_col, "token_ids"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, token_ids binary")
