"""Find benchmark items inside documents.

A window is a run of consecutive item words, and an occurrence of it in a
document is an exact match of all its words. Each window is cut into short
shingles. All of them must stand in a document that holds the window, so it
is enough to look for one: the shingle that the documents hold least often.
Its offset in the window says where the window would begin and end, and only
windows that fit there are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import LOWER_ASCII, mix, slices, utf8_texts

# Words are runs of digits, ASCII letters and all bytes beyond ASCII.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Item text held by a task at a time. A larger benchmark is searched in blocks.
BLOCK_BYTES = 16 << 20

_STEPS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WindowIndex:
    """The distinct windows of a block of items, each filed under one of its shingles.

    ``words`` holds the words of all items by number. A window is a stretch of it.
    """

    def __init__(self, items: list[tuple[str, bytes]], window_words: int):
        self.items = [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        numbers = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)],
                            np.uint32) for _, text in items]
        self.words = np.concatenate([np.zeros(0, np.uint32), *numbers])
        lengths = np.array([*map(len, numbers)], np.int64)
        sizes = np.minimum(lengths, window_words)
        counts = np.where(lengths > 0, lengths - sizes + 1, 0)
        owners = np.repeat(np.arange(len(items)), counts)
        starts = np.arange(len(owners)) + np.repeat(
            np.cumsum(lengths) - lengths - (np.cumsum(counts) - counts), counts)

        # Equal windows of several items are one, with all these items.
        self.starts, self.lengths, self.owners = [np.zeros(0, np.int64)] * 3
        ends = np.zeros(0, np.int64)
        for size in np.unique(sizes[owners]).tolist():
            same = np.flatnonzero(sizes[owners] == size)
            rows = np.ascontiguousarray(sliding_window_view(self.words, size)[starts[same]])
            _, first, which = np.unique(rows.view(f"V{rows.itemsize * size}").ravel(),
                                        return_index=True, return_inverse=True)
            ends = np.append(ends, len(self.owners) + np.cumsum(np.bincount(which)))
            self.owners = np.append(self.owners, owners[same][np.argsort(which, kind="stable")])
            self.starts = np.append(self.starts, starts[same][first])
            self.lengths = np.append(self.lengths, np.full(len(first), size))
        self.owned = np.append(0, ends)
        self.shingle_sizes = np.unique(np.minimum(self.lengths, SHINGLE_WORDS)).tolist()
        self.keys = np.unique(np.concatenate(
            [np.zeros(0, np.uint64), *(keys.ravel() for _, keys in self._shingles())]))

    def _shingles(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows of each length, and a row with the shingles of each window."""
        for length in np.unique(self.lengths).tolist():
            windows = np.flatnonzero(self.lengths == length)
            size = min(length, SHINGLE_WORDS)
            yield windows, sliding_window_view(shingle_hashes(self.words, size),
                                               length - size + 1)[self.starts[windows]]

    def file_by_rarity(self, counts: np.ndarray) -> None:
        """Choose each window's shingle: the rarest, and the first of equal ones.

        ``counts`` says how often the documents hold each of ``keys``.
        """
        chosen = np.zeros(len(self.starts), np.uint64)
        offsets = np.zeros(len(self.starts), np.int64)
        for windows, keys in self._shingles():
            offsets[windows] = counts[np.searchsorted(self.keys, keys)].argmin(axis=1)
            chosen[windows] = keys[np.arange(len(keys)), offsets[windows]]
        self.filed = np.argsort(chosen, kind="stable")
        self.offsets = offsets
        self.keys, firsts = np.unique(chosen[self.filed], return_index=True)
        self.bounds = np.append(firsts, len(chosen))

    def word_ids(self, text: bytes) -> np.ndarray:
        """Numbers of the document's words; 0 for words that no item has."""
        found = words(text)
        return np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.uint32, len(found))

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the document has shingles that are in ``keys``, and their places there."""
        places, slots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        known = ids != 0
        for size in self.shingle_sizes:
            count = max(0, len(ids) - size + 1)
            whole = known[:count].copy()
            for i in range(1, size):
                whole &= known[i:i + count]
            at = np.flatnonzero(whole)
            keys = shingle_hashes(ids, size, at)
            slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[slot] == keys
            places.append(at[found])
            slots.append(slot[found])
        return np.concatenate(places), np.concatenate(slots)

    def search(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[int]]:
        """Word count, word spans of the occurring windows, and their items."""
        ids = self.word_ids(text)
        spans, items = set(), set()
        if ids.any():
            for at, slot in zip(*(found.tolist() for found in self.hits(ids))):
                for window in self.filed[self.bounds[slot]:self.bounds[slot + 1]].tolist():
                    length, first = int(self.lengths[window]), int(self.starts[window])
                    start = at - int(self.offsets[window])
                    stop = start + length
                    if start >= 0 and stop <= len(ids) and (start, stop) not in spans \
                            and np.array_equal(ids[start:stop], self.words[first:first + length]):
                        spans.add((start, stop))
                        items.update(self.owners[self.owned[window]:self.owned[window + 1]].tolist())
        return len(ids), _merged(sorted(spans)), items


def shingle_hashes(ids: np.ndarray, size: int, places: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the runs of ``size`` words that begin at ``places``, or everywhere."""
    if places is None:
        places = np.arange(max(0, len(ids) - size + 1))
    total = np.full(len(places), size, np.uint64)
    for i in range(size):
        total += mix(ids[places + i].astype(np.uint64)) * _STEPS[i]
    return mix(total)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, stop in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _blocks(benchmark: DataFrame, item_col: str, text_col: str,
            block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """Item names and texts, streamed to the driver a partition at a time."""
    block, held = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary"))
    for name, text in rows.where(F.col(text_col).isNotNull()).toLocalIterator():
        block.append((name or "", bytes(text)))
        held += len(text)
        if held >= block_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def _shingle_counts(docs: DataFrame, index: WindowIndex, text_col: str) -> np.ndarray:
    """How often the documents hold each shingle of the block's windows."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: WindowIndex = shared.value
        counts = np.zeros(len(index.keys), np.int64)
        for part in slices(batches, 0):
            for text in utf8_texts(part.column(0)):
                ids = index.word_ids(text)
                if ids.any():
                    np.add.at(counts, index.hits(ids)[1], 1)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["shingle", "n"])

    found = (docs.select(text_col).mapInArrow(run, "shingle long, n long")
             .groupBy("shingle").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(index.keys), np.int64)
    counts[found["shingle"].to_numpy()] = found["n"].to_numpy()
    return counts


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window_words: int = WINDOW_WORDS,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark items that occur in each document, and where.

    A window is ``window_words`` consecutive words of an item; an item with
    fewer words, but not none, is one window. Letters A-Z match in either case.

    Returns one row per document row: the id, ``n_words``, ``spans`` (merged
    word ranges, end excluded, that windows cover) and ``items`` (ids as
    strings, sorted). Null, empty or word-free texts have no words and match
    nothing; so do items without words. Repeated documents stay repeated.

    The items are the stated query set: they go to the tasks in blocks of
    ``block_bytes``, and each block passes over all documents, which don't
    move. The findings of several blocks are joined by id and text, so rows
    may share an id or have none.
    """
    id_name, id_col = id_col, "_key"
    docs = docs.select(F.struct(F.col(id_name).alias("id"), F.xxhash64(text_col).alias("text")).alias(id_col),
                       text_col)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, n_words long, "
              "spans array<struct<start: long, stop: long>>, items array<string>")
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    context = docs.sparkSession.sparkContext

    def search(shared) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index: WindowIndex = shared.value
            for part in slices(batches):
                found = [index.search(text) for text in utf8_texts(part.column(1))]
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[{"start": a, "stop": b} for a, b in spans]
                              for _, spans, _ in found], spans_type),
                    pa.array([sorted({index.items[i] for i in items})
                              for _, _, items in found], pa.list_(pa.string()))],
                    [id_col, "n_words", "spans", "items"])

        return docs.select(id_col, text_col).mapInArrow(run, schema)

    found = None
    for block in _blocks(benchmark, item_col, item_text_col, block_bytes):
        index = WindowIndex(block, window_words)
        index.file_by_rarity(_shingle_counts(docs, index, text_col))
        part = search(context.broadcast(index))
        found = part if found is None else _joined(found, part, id_col)
    if found is None:
        found = search(context.broadcast(WindowIndex([], window_words)))
    return found.select(F.col(f"{id_col}.id").alias(id_name), "n_words", "spans", "items")


def _joined(left: DataFrame, right: DataFrame, id_col: str) -> DataFrame:
    """The findings of two blocks of items for the same documents."""
    spans = F.array_sort(F.concat("spans", "other_spans"))
    merged = F.aggregate(
        spans, F.array().cast("array<struct<start: long, stop: long>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (span["start"] <= F.element_at(done, -1)["stop"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["stop"], span["stop"]).alias("stop")))))
        .otherwise(F.concat(done, F.array(span))))
    # Rows with the same key have the same findings.
    other = right.dropDuplicates([id_col]).select(F.col(id_col).alias("other_id"), F.col("spans").alias("other_spans"),
                         F.col("items").alias("other_items"))
    return left.join(other, F.col(id_col).eqNullSafe(F.col("other_id"))).select(
        id_col, "n_words", merged.alias("spans"),
        F.array_sort(F.array_union("items", "other_items")).alias("items"))
