"""Remove long passages that stand more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else. Strings are compared by polynomial hashes, which prefix sums
give for any substring. Each string is filed under its least ``gram``-byte
substring, so neighbouring strings that share this substring travel as one
run:

* Runs that are equal as a whole are repeats from end to end.
* A run whose least substring stands nowhere else has no repeats.
* What is left are runs at the border of a repeat. They are cut into shorter
  runs by a longer substring and compared again, at last string by string.

So the search for where a repeat ends narrows down step by step, and only
hashes and counts move between tasks, never the passages themselves.

Strings can also be made of words instead of bytes. Everything above then holds
with a word's hash in the place of a byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.steps import StoredSteps
from skyledger.llm.texts import PrefixHashes, slices, utf8_texts, word_hashes

LENGTH = 400
# Shares of the length that the filing substrings have, step by step.
GRAM_SHARES = (0.2, 0.9, 1.0)
# Texts are hashed in chunks that overlap by one string.
_CHUNK = 1 << 22
_PLACE_BITS = np.uint64(23)
# The other ASCII white-space characters turned into spaces.
_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1:width - 1 + count])


def runs(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same least substring.

    Returns first and last start, the substring's hash, and a hash of all the
    bytes that the run's strings cover.
    """
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    hashes = PrefixHashes(data)
    places = np.arange(len(data) - gram + 1)
    grams = hashes.spans(places, places + gram)
    # Of equal substrings the leftmost counts, so the place follows the hash.
    keys = (grams >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    least = _least(keys, length - gram + 1) & np.uint64((1 << int(_PLACE_BITS)) - 1)
    first = np.flatnonzero(np.diff(least, prepend=np.uint64(1 << 40)))
    last = np.append(first[1:], len(least)) - 1
    at = least[first].astype(np.int64)
    # Equal runs must also have the substring in the same place.
    covered = hashes.spans(first, last + length) + (at - first).astype(np.uint64)
    return first, last, grams[at], covered


def _run_rows(texts: DataFrame, length: int, gram: int, words: bool) -> DataFrame:
    """Runs of all texts, or of the ranges of starts in ``ranges`` if there is such a column."""
    ranged = "ranges" in texts.columns
    id_type = texts.schema["id"].dataType.simpleString()

    def parts(size: int, ranges: list | None) -> Iterator[tuple[int, int]]:
        for low, high in [(0, size - length)] if ranges is None else \
                [(r["low"], r["high"]) for r in ranges]:
            for start in range(low, high + 1, _CHUNK):
                yield start, min(high, start + _CHUNK - 1) + length

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, found = [], []
            ranges = part.column(2).to_pylist() if ranged else [None] * part.num_rows
            for row, text in enumerate(utf8_texts(part.column(1))):
                data = word_hashes(text.translate(_SPACES))[0] if words else np.frombuffer(text, np.uint8)
                for start, stop in parts(len(data), ranges[row]):
                    low, high, key, covered = runs(data[start:stop], length, gram)
                    rows.append(np.full(len(low), row))
                    found.append((low + start, high + start, key.view(np.int64),
                                  covered.view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(rows))),
                     *(pa.array(np.concatenate(column)) for column in zip(*found))],
                    ["id", "low", "high", "gram", "covered"])

    return texts.mapInArrow(run, f"id {id_type}, low long, high long, gram long, covered long")


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 length: int = LENGTH, words: bool = False) -> DataFrame:
    """Starts of the strings of ``length`` bytes, or ``words``, that also start elsewhere.

    Returns the id with ``low`` and ``high``, the first and last start of a
    run of such strings. Runs may touch. Ids must be unique.
    """
    steps = StoredSteps(docs.sparkSession, "repeats")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts, repeats = docs, []
    for step, share in enumerate(GRAM_SHARES):
        found = steps.write(_run_rows(texts, length, max(1, round(share * length)), words), f"runs-{step}")
        steps.drop(f"distinct-{step - 1}")
        # Most runs have a substring of their own and are done.
        grams = found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
        found = steps.write(found.join(grams, "gram", "left_semi"), f"shared-{step}")
        steps.drop(f"runs-{step}")
        distinct = steps.write(found.groupBy("gram", "covered").agg(
            F.count("*").alias("n"), F.min(F.struct("id", "low", "high")).alias("one")), f"distinct-{step}")
        repeats.append(steps.write(found.join(
            distinct.where("n > 1").select("gram", "covered"), ["gram", "covered"], "left_semi")
            .select("id", "low", "high"), f"repeats-{step}"))
        steps.drop(f"shared-{step}")
        if share < 1:
            # Different runs with the same substring may share some strings. One
            # of several equal runs stands for them.
            several = distinct.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
            ranges = (distinct.join(several, "gram", "left_semi").select("one.*").groupBy("id")
                      .agg(F.collect_list(F.struct("low", "high")).alias("ranges")))
            texts = docs.join(ranges, "id").select("id", "text", "ranges")
    steps.drop(f"distinct-{len(GRAM_SHARES) - 1}")
    return reduce(DataFrame.unionByName, repeats).withColumnRenamed("id", id_col)


def _word_bytes(text: bytes, spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Spans of words as spans of bytes, with the white space after each word."""
    starts = [*word_hashes(text.translate(_SPACES))[1].tolist(), len(text)] if spans else []
    return [{edge: starts[word] for edge, word in span.items()} for span in spans]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, words: bool = False) -> DataFrame:
    """Each document without the bytes that repeated strings of ``length`` cover.

    All copies lose the passage, the first one too; strings are judged on the
    texts as they came. Returns one row per input row: the id, ``kept``
    (binary, since a cut may fall inside a character), ``n_bytes`` of the
    input, and ``removed`` (byte ranges, end excluded, that neither overlap nor
    touch). Null counts as empty; texts shorter than ``length`` stay whole.

    With ``words``, ``length`` counts words between ASCII white space, whose
    kind and amount do not matter, and only whole words go.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    ranges = find_repeats(docs, id_col, text_col, length, words).groupBy(F.col(id_col).alias("id")).agg(
        F.collect_list(F.struct("low", "high")).alias("ranges"))
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            kept, sizes, removed = [], [], []
            for text, found in zip(utf8_texts(part.column(1)), part.column(2).to_pylist()):
                spans: list[dict[str, int]] = []
                for low, high in sorted((r["low"], r["high"]) for r in found or ()):
                    if spans and low <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(spans[-1]["stop"], high + length)
                    else:
                        spans.append({"start": low, "stop": high + length})
                if words:
                    spans = _word_bytes(text, spans)
                edges = [0, *(e for s in spans for e in (s["start"], s["stop"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(text))
                removed.append(spans)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(span))], [id_col, "kept", "n_bytes", "removed"])

    return (docs.select(id_col, text_col).join(ranges, F.col(id_col) == F.col("id"), "left")
            .select(id_col, text_col, "ranges").mapInArrow(
                run, f"`{id_col}` {id_type}, kept binary, n_bytes long, "
                     "removed array<struct<start: long, stop: long>>"))
