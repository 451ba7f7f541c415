"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of their coordinates after a rotation
learned to lose little (principal axes, then iterative quantisation). A code is
cut into substrings of 16 bits. If two codes differ in at most r bits, some
substring differs in at most r / substrings of them, so looking up all values
that near in each substring's index finds every code within r. The vectors
behind them are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import new_work_dir

BITS, SUBSTRING_BITS = 64, 16
# Vectors that the rotation and the search radius are learned from.
SAMPLE = 4000
# Share of true neighbours in the sample that the radius must reach.
REACHED = 0.98
INDEXED_VECTORS = 100_000
QUERY_BLOCK = 20_000


@dataclass
class BinaryCodes:
    mean: np.ndarray
    rotation: np.ndarray  # dimension x bits
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        bits = (vectors - self.mean) @ self.rotation > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS)))
        return np.packbits(bits, axis=1).view(np.uint16)


def _distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def learn_codes(sample: np.ndarray, k: int, bits: int = BITS, seed: int = 5) -> BinaryCodes:
    """Fit the rotation, then the radius, on a sample of the vectors."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    bits = min(bits, sample.shape[1])
    axes = np.linalg.svd(centred.T @ centred)[0][:, :bits]
    projected = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(30):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    codes = BinaryCodes(mean, axes @ turn, bits)
    # Neighbours within the sample are farther apart than in the whole table,
    # so a radius that reaches them is wide enough there.
    encoded = codes.encode(sample)
    reach = []
    for i in range(0, len(sample), max(1, len(sample) // 200)):
        near = np.argsort(((sample - sample[i]) ** 2).sum(axis=1), kind="stable")[:k + 1]
        reach += _distances(encoded[near[near != i]], encoded[i]).tolist()
    codes.radius = int(np.quantile(reach, REACHED, method="higher")) if reach else bits
    return codes


class MultiIndex:
    """For each substring, the vectors sorted by its value."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._order = [np.argsort(column, kind="stable") for column in codes.T]
        self._starts = [np.searchsorted(column[order], np.arange((1 << SUBSTRING_BITS) + 1))
                        for column, order in zip(codes.T, self._order)]

    def within(self, code: np.ndarray, radius: int, flips: np.ndarray) -> np.ndarray:
        """Vectors whose codes differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self._codes), bool)
        for value, order, starts in zip(code, self._order, self._starts):
            values = flips ^ value
            first, last = starts[values], starts[values.astype(np.int64) + 1]
            sizes = last - first
            used = np.flatnonzero(sizes)
            sizes = sizes[used]
            places = np.repeat(first[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            found[order[places]] = True
        near = np.flatnonzero(found)
        return near[_distances(self._codes[near], code) <= radius]


def _flips(radius: int) -> np.ndarray:
    """All 16-bit masks with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(min(radius, SUBSTRING_BITS) + 1)
                     for bits in combinations(range(SUBSTRING_BITS), n)], np.uint16)


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _search(vectors: DataFrame, queries: tuple[np.ndarray, np.ndarray], codes: BinaryCodes,
            radius: int, k: int) -> DataFrame:
    """The ``k`` nearest of each partition's vectors to each query."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, codes))
    dimension = len(codes.mean)

    def nearest(ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        (query_ids, wanted), codes = shared.value
        encoded, index = codes.encode(wanted), MultiIndex(codes.encode(rows))
        flips = _flips(radius // encoded.shape[1])
        found = []
        for query, vector, code in zip(query_ids, wanted, encoded):
            near = index.within(code, radius, flips)
            near = near[ids[near] != query]
            scores = np.sqrt(((rows[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], scores))[:k]
            found.append((np.full(len(best), query), ids[near][best], scores[best]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(column)) for column in zip(*found)],
            ["query_id", "vec_id", "score"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append((batch.column(0).to_numpy(), _matrix(batch.column(1), dimension)))
                count += batch.num_rows
            if count >= INDEXED_VECTORS:
                yield nearest(*map(np.concatenate, zip(*held)))
                held, count = [], 0
        if held:
            yield nearest(*map(np.concatenate, zip(*held)))

    return vectors.mapInArrow(run, "query_id long, vec_id long, score double")


def nearest_neighbours(table: DataFrame, is_query, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` (a condition) picks.

    Nearness is Euclidean distance in double precision; ties go to the smaller
    id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. A query
    for which the learned radius finds fewer than ``k`` is searched again
    without one. Vectors that are null, zero, of another length than most, or
    that hold nulls, infinities or NaN take no part. Ids are integers.

    Queries go to the tasks in blocks, and each block is searched for in every
    partition's index; vectors don't move.
    """
    spark = table.sparkSession
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = table.where(F.col(id_col).isNotNull() & vector.isNotNull() & ~bad
                         & F.exists(vector, lambda x: x != 0))
    lengths = usable.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size(vector) == lengths.d)
    vectors = usable.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    sample = vectors.where(place < 1.2 * SAMPLE / lengths["count"]).orderBy(place, "id").limit(SAMPLE)
    codes = learn_codes(np.array([r.vector for r in sample.collect()], np.float64)
                        .reshape(-1, lengths.d) if lengths["count"] else None, k)

    folder = new_work_dir(spark, "neighbours")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    queries = usable.where(is_query).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))

    def search(wanted: DataFrame, radius: int, name: str) -> DataFrame | None:
        done, block = [], []

        def finish() -> None:
            ids = np.array([r.id for r in block], np.int64)
            rows = np.array([r.vector for r in block], np.float64)
            path = f"{folder}/{name}-{len(done)}"
            (_search(vectors, (ids, rows), codes, radius, k)
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
             .select("query_id", "rank", "vec_id", "score").write.parquet(path))
            done.append(path)
            block.clear()

        for row in wanted.toLocalIterator():
            block.append(row)
            if len(block) == QUERY_BLOCK:
                finish()
        if block:
            finish()
        return spark.read.parquet(*done) if done else None

    found = search(queries, codes.radius, "near")
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    full = found.where(F.col("rank") == min(k, lengths["count"] - 1)).select(F.col("query_id").alias("id"))
    rest = search(queries.join(full, "id", "left_anti"), BITS, "far")
    if rest is None:
        return found
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
