"""Draw documents that resemble a target set, by importance resampling.

Words, or runs of words, are hashed into buckets. A bucket that the target
texts fill more than the documents do gains weight, and a document's weight is
the sum over its features. Random noise on the weights (Gumbel's distribution)
turns "take the highest" into a draw without replacement in proportion to the
weights, and the noise comes from the id, so that a repeated draw is the same.

Features are made batch by batch with Arrow's own kernels: texts are split,
words become numbers in a dictionary, and shifted numbers form the longer runs.
Only distinct runs are hashed. Bucket counts are added up within each task, so
what leaves a task never exceeds the number of buckets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import slices
from skyledger.operators.sequence import positions
from skyledger.session import new_work_dir

# What parts words: every ASCII character but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
WORDS_PER_FEATURE = 1


def text_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each text: their text's row, their buckets, and words per text.

    A feature is a run of 1 to ``longest`` consecutive words of one text, joined
    by a space. Its bucket is the checksum of its UTF-8 bytes. Null has no words.
    """
    lists = pc.split_pattern_regex(pc.fill_null(pc.ascii_lower(texts), ""), SEPARATORS)
    # A text that begins or ends with separators has an empty word there.
    words = pc.list_flatten(lists)
    real = pc.greater(pc.binary_length(words), 0)
    rows = pc.list_parent_indices(lists).filter(real).to_numpy(zero_copy_only=False)
    encoded = words.filter(real).dictionary_encode()
    ids = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    vocabulary = [word.encode() for word in encoded.dictionary.to_pylist()]
    sums = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))

    runs, all_rows, all_buckets = ids, [rows], [sums[ids] % buckets]
    for more in range(1, longest):
        # A run of one word more: the shorter run, and the word after it.
        whole = rows[more:] == rows[:len(rows) - more]
        pairs = runs[:len(ids) - more] * len(vocabulary) + ids[more:]
        distinct, numbers = np.unique(pairs[whole], return_inverse=True)
        shorter, last = np.divmod(distinct, max(1, len(vocabulary)))
        sums = np.fromiter((zlib.crc32(b" " + vocabulary[w], int(sums[s]))
                            for s, w in zip(shorter, last)), np.int64, len(distinct))
        # Runs that would cross into the next text have no number.
        runs = np.zeros(len(whole), np.int64)
        runs[whole] = numbers
        all_rows.append(rows[:len(whole)][whole])
        all_buckets.append(sums[numbers] % buckets)
    return (np.concatenate(all_rows), np.concatenate(all_buckets),
            np.bincount(rows, minlength=len(texts)))


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = WORDS_PER_FEATURE,
                  buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for part in slices(batches, 0):
            _, found, _ = text_features(part.column(0), longest, buckets)
            counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = (docs.select(text_col).mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which the target fills each bucket more."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
          longest: int = WORDS_PER_FEATURE) -> DataFrame:
    """``n_words``, ``n_features`` and ``weight`` of every row, each 0 without words."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_bucket = shared.value
        for part in slices(batches):
            rows, found, n_words = text_features(part.column(1), longest, len(of_bucket))
            weights = np.zeros(part.num_rows, np.int64)
            np.add.at(weights, rows, of_bucket[found])
            n_features = np.bincount(rows, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(v, pa.int64()) for v in (n_words, n_features, weights))],
                [id_col, "n_words", "n_features", "weight"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, n_words long, n_features long, weight long")


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a digest of the id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0**32))).cast("long")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", percent: int = 10, min_words: int = 20, seed: int = 2024,
             longest: int = WORDS_PER_FEATURE, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents, in favour of those that resemble ``target``.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight and noise) and ``rank``. Documents with
    ``min_words`` words or more take part; the best of them, rounded down, are
    ranked from 1, and ``rank`` is null for all others. Equal scores are ranked
    by id, null first. Null and empty texts have no features and weigh 0. With
    an empty target the rarest features weigh most.

    Scores are written below the session's checkpoint folder, then ranked over
    ranges of scores, so no task holds all of them.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets),
                         bucket_counts(target, target_text_col, longest, buckets))
    scored = weigh(docs, gains, id_col, text_col, longest).withColumn(
        "score", F.col("weight") + _noise(id_col, seed))
    folder = new_work_dir(docs.sparkSession, "resampling")
    scored.write.parquet(folder)
    stored = docs.sparkSession.read.schema(scored.schema).parquet(folder)
    enough = F.col("n_words") >= min_words
    drawn = stored.where(enough).count() * percent // 100
    ordered = positions(
        stored.select("*", (~enough).alias("_short"), (-F.col("score")).alias("_fall")),
        [], ["_short", "_fall", id_col], "_place")
    # Those with too few words come last, so places below ``drawn`` are never theirs.
    rank = F.when(F.col("_place") < drawn, F.col("_place") + 1)
    return ordered.select(*stored.columns, rank.alias("rank"))
