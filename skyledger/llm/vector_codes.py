"""Short codes for vectors: each part of a vector becomes the number of its
nearest entry in that part's codebook.

Components are scaled to integers, so distances, sums and means are exact and
no order of addition changes a result. Codebooks are refined by k-means, where
most of the work is to find the nearest entry of every part. Vectors don't move
for it: each task sorts the parts of its vectors along a Hilbert curve, which
keeps near ones together, and cuts them into blocks. A block keeps its smallest
and largest components and its sum. The distances of an entry to the nearest
and the farthest corner of that box tell whether it can be nearest to anything
inside, so only a few entries per block are compared with its members. If one
is left, the block's sum is all that a round needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import new_work_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
BLOCK_ROWS = 128
# Vectors that a task sorts together.
CHUNK_ROWS = 20_000
# Scaled components stay below this, so that squared distances fit 64 bits.
MAX_COMPONENT = 1 << 26


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of integer points (one per row) along a Hilbert curve through their box.

    Points are placed on a grid that 62 bits can number, so some may share a
    place. With over 62 components, the first 62 count.
    """
    points = points[:, :62]
    dims = points.shape[1]
    bits = min(62 // dims, 16)
    low = points.min(axis=0)
    width = int((points - low).max()) + 1
    axes = ((points - low) * (1 << bits) // width).T.copy()
    # Undo the turns and mirrorings of the curve's cells, from the largest on.
    for bit in range(bits - 1, 0, -1):
        cell, below = 1 << bit, (1 << bit) - 1
        for i in range(dims):
            high = (axes[i] & cell) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & below)
            axes[0] ^= np.where(high, below, swap)
            axes[i] ^= swap
    for i in range(1, dims):
        axes[i] ^= axes[i - 1]
    turn = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1, (1 << bit) - 1, 0)
    axes ^= turn
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = keys << 1 | (axes[i] >> bit) & 1
    return keys


class Blocks:
    """One part of many vectors, in blocks along a Hilbert curve."""

    def __init__(self, points: np.ndarray, block_rows: int = BLOCK_ROWS):
        self.order = np.argsort(hilbert_keys(points), kind="stable")
        self.points = points[self.order]
        self.edges = np.append(np.arange(0, len(points), block_rows), len(points))
        starts = self.edges[:-1]
        self.low = np.minimum.reduceat(self.points, starts)
        self.high = np.maximum.reduceat(self.points, starts)
        self.sums = np.add.reduceat(self.points, starts)

    def shortlists(self, codebook: np.ndarray) -> np.ndarray:
        """Per block, which entries can be nearest to a point in its box."""
        low, high = self.low[:, None], self.high[:, None]
        nearest = np.maximum(np.maximum(low - codebook, codebook - high), 0)
        farthest = np.maximum(np.abs(codebook - low), np.abs(codebook - high))
        reach = (farthest ** 2).sum(axis=2).min(axis=1)
        return (nearest ** 2).sum(axis=2) <= reach[:, None]

    def _compared(self, codebook: np.ndarray, all_blocks: bool) -> Iterator[tuple]:
        """(block, entries, their number per member, squared distance per member)."""
        for block, possible in enumerate(self.shortlists(codebook)):
            entries = np.flatnonzero(possible)
            if len(entries) == 1 and not all_blocks:
                yield block, entries, None, None
                continue
            members = self.points[self.edges[block]:self.edges[block + 1]]
            distances = ((members[:, None] - codebook[entries]) ** 2).sum(axis=2)
            # Entries are in order, and the first of equal distances wins.
            best = distances.argmin(axis=1)
            yield block, entries, best, distances[np.arange(len(best)), best]

    def totals(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry."""
        counts = np.zeros(len(codebook), np.int64)
        sums = np.zeros_like(codebook)
        for block, entries, best, _ in self._compared(codebook, all_blocks=False):
            if best is None:
                counts[entries[0]] += self.edges[block + 1] - self.edges[block]
                sums[entries[0]] += self.sums[block]
            else:
                counts[entries] += np.bincount(best, minlength=len(entries))
                np.add.at(sums, entries[best], self.points[self.edges[block]:self.edges[block + 1]])
        return counts, sums

    def assign(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point and its squared distance, in the points' first order."""
        numbers = np.empty(len(self.points), np.int64)
        errors = np.empty(len(self.points), np.int64)
        for block, entries, best, distances in self._compared(codebook, all_blocks=True):
            places = self.order[self.edges[block]:self.edges[block + 1]]
            numbers[places], errors[places] = entries[best], distances
        return numbers, errors


def scaled(vectors: np.ndarray) -> np.ndarray:
    values = np.floor(SCALE * vectors.astype(np.float64))
    if values.size and np.abs(values).max() >= MAX_COMPONENT:
        raise ArithmeticError(f"a component is {MAX_COMPONENT // SCALE} or more, "
                              "so exact distances would not fit 64 bits")
    return values.astype(np.int64)


def _chunks(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows with their scaled vectors, ``CHUNK_ROWS`` or a little more at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK_ROWS:
            yield _joined(held, column)
            held = []
    if any(b.num_rows for b in held):
        yield _joined(held, column)


def _joined(held: list[pa.RecordBatch], column: int) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    vectors = table.column(column).combine_chunks()
    return table, scaled(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """Rows whose vector is whole and finite, and the vectors' length."""
    infinite = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~infinite)
    first = whole.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(F.size(vector_col)).head()
    size = first[0] if first else 0
    return whole.where(F.size(vector_col) == size), size


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as integers: part, entry, component.

    They start as the parts of the ``entries`` rows with the smallest ids (all,
    if there are fewer; equal ids by vector) and change in ``rounds`` rounds of
    k-means over all rows. An entry that no part is nearest to stays. Rows that
    :func:`encode_vectors` leaves out take no part.
    """
    whole, size = _usable(vectors, id_col, vector_col)
    if not size:
        return np.zeros((parts, 0, 0), np.int64)
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    chosen = whole.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries)
    start = scaled(np.array([row[0] for row in chosen.select(vector_col).collect()]))
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        shared = whole.sparkSession.sparkContext.broadcast(codebooks)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = shared.value
            counts = np.zeros(books.shape[:2], np.int64)
            sums = np.zeros_like(books)
            for _, points in _chunks(batches, 0):
                for part, own in enumerate(np.split(points, parts, axis=1)):
                    more = Blocks(own).totals(books[part])
                    counts[part] += more[0]
                    sums[part] += more[1]
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array(counts.ravel()[slots]),
                 pa.array(sums.reshape(-1, sums.shape[2])[slots].tolist(), pa.list_(pa.int64()))],
                ["slot", "n", "sums"])

        totals = (whole.select(vector_col).mapInArrow(run, "slot long, n long, sums array<long>")
                  .groupBy("slot").agg(F.sum("n").alias("n"), *[
                      F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(size // parts)]))
        # At most one row per entry of a codebook.
        for row in totals.collect():
            codebooks[divmod(row.slot, codebooks.shape[1])] = [s // row.n for s in row[2:]]
    return codebooks


def codebooks_text(codebooks: np.ndarray) -> str:
    """All components in order of part, entry and place, as decimal numbers."""
    return ",".join(map(str, codebooks.ravel().tolist()))


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id",
                   vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """Code and squared error of every whole and finite vector.

    Returns the id, the ``keep`` columns, ``code`` (entry numbers in order of
    the parts, two hex digits each) and ``error``. Rows whose vector is null or
    empty, holds a null or non-finite component, or is not as long as that of
    the smallest id are left out. Repeated rows and null ids stay. A component
    that would make exact distances overflow raises ``ArithmeticError``.
    """
    whole, _ = _usable(vectors, id_col, vector_col)
    columns = [id_col, *keep]
    shared = whole.sparkSession.sparkContext.broadcast(codebooks)
    types = ", ".join(f"`{c}` {whole.schema[c].dataType.simpleString()}" for c in columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for table, points in _chunks(batches, 0):
            codes = np.empty((len(points), len(books)), np.uint8)
            errors = np.zeros(len(points), np.int64)
            for part, own in enumerate(np.split(points, len(books), axis=1)):
                codes[:, part], more = Blocks(own).assign(books[part])
                errors += more
            out = table.select(columns).append_column(
                "code", pa.array([code.tobytes().hex() for code in codes])).append_column(
                "error", pa.array(errors))
            yield from out.to_batches()

    return whole.select(vector_col, *columns).mapInArrow(run, f"{types}, code string, error long")


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors with ``label_error``, the error of all rows with the same
    label (nulls are one label), and the codebooks."""
    codebooks = learn_codebooks(vectors, id_col, vector_col)
    folder = new_work_dir(vectors.sparkSession, "vector-codes")
    coded = encode_vectors(vectors, codebooks, id_col, vector_col, keep=(label_col,))
    coded.write.parquet(folder)
    coded = vectors.sparkSession.read.schema(coded.schema).parquet(folder)
    totals = coded.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col(label_col).eqNullSafe(F.col("_label"))).drop("_label"), codebooks
