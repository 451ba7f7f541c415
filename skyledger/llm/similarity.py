"""Groups of documents whose word shingles are nearly the same.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. A set that links with another shares all but a few shingles with
it, so two linked sets share a signature among their first shingles in one
order that all documents use:

* Rare shingles come first, and each is a signature by itself.
* Frequent shingles (those of passages that many documents hold) come last.
  One of them says little, so they sign in pairs, and the prefix reaches as
  much further as that needs. Pairs are formed within classes of frequent
  shingles whose number grows with the document, which keeps the number of
  pairs in proportion to its length.

Documents that share a signature are candidates. Each bucket of candidates is
compared with one of its documents at a time until all its members are
linked or compared, so a large group of copies costs one comparison per
member, not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.steps import StoredSteps
from skyledger.llm.texts import LOWER_WORDS, mix, slices, utf8_texts, word_hashes
from skyledger.operators.components import component_labels

# Number of shingles that count as frequent; their list goes to every task.
FREQUENT_SHINGLES = 1 << 17
# A shingle is noticed when this many documents among some thousands hold it.
NOTICED_DOCUMENTS = 3
_COUNT_BYTES = 8 << 20
# Text that is hashed as one; its words take some ten times as much meanwhile.
_HASHED_BYTES = 1 << 20
# Frequent shingles per class that the prefix needs, about.
_CLASS_SIZE = 8
# How many times more members of a bucket are compared in each turn.
LEADERS_GROW = 32


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each ``size`` neighbouring words."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return mix(total)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; on short arrays much faster than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles.

    A text with fewer words than ``size``, but not none, is one shingle.
    """
    ends = np.cumsum([len(text) for text in texts])
    sets: list[np.ndarray] = []
    while len(sets) < len(texts):
        start = len(sets)
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _HASHED_BYTES, "right")))
        sets += _sets_of_some(texts[start:stop], size)
    return sets


def _sets_of_some(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sets of a few texts, hashed as one because most are too short to be worth a call."""
    words, places = word_hashes(b" ".join(texts).translate(LOWER_WORDS))
    stops = np.searchsorted(places, np.cumsum([len(text) + 1 for text in texts])).tolist()
    everywhere = _shingles(words, size)
    return [_distinct(everywhere[start:stop - size + 1] if stop - start >= size
                      else _shingles(words[start:stop], stop - start)[:stop - start])
            for start, stop in zip([0, *stops], stops)]


def _digest(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    other = mix(shingles ^ np.uint64(0xA0761D6478BD642F))
    return np.array([shingles.sum(dtype=np.uint64), other.sum(dtype=np.uint64)]).tobytes()


# Bits of a set's parity sketch, as 64-bit columns.
_PARITY = ["parity_0", "parity_1", "parity_2", "parity_3"]


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each of 256 classes of shingles, whether the set has an odd number of them.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.uint8), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


class Signer:
    """Signatures of a shingle set, given the frequent shingles."""

    def __init__(self, frequent: np.ndarray, percent: int):
        """``frequent`` is in order of rising frequency."""
        self._percent = percent
        order = np.argsort(frequent)
        self._sorted, self._rank = frequent[order], order
        # Slightly wider than the largest ratio of linked sizes, so that linked
        # sets are in the same band or in neighbouring ones.
        self._band = math.log(100 / percent) * (1 + 1e-9)

    def sign(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of single rare shingles, and of pairs of frequent ones."""
        none = np.zeros(0, np.uint64)
        if not len(shingles):
            return none, none
        # Without any to spare, a set can still link with one that holds it whole.
        spare = len(shingles) * (100 - self._percent) // 100
        common = np.zeros(len(shingles), bool)
        if len(self._sorted):
            slots = np.minimum(np.searchsorted(self._sorted, shingles), len(self._sorted) - 1)
            common = self._sorted[slots] == shingles
        rare = shingles[~common]
        if len(rare) > spare:
            return rare[:spare + 1], none
        ranks = self._rank[slots[common]]
        order = np.argsort(ranks)
        frequent = shingles[common][order]
        band = int(math.log(len(shingles)) / self._band)
        # As the larger set of a link in its own band, as the smaller in the next.
        return rare, np.concatenate([self._pairs(frequent, spare + 1 - len(rare), b)
                                     for b in (band, band + 1)])

    def _pairs(self, frequent: np.ndarray, needed: int, band: int) -> np.ndarray:
        """Pairs within classes of the shortest prefix that ``needed`` missing
        shingles cannot rob of all its pairs."""
        size = math.exp(band * self._band) * (100 - self._percent) / 100
        classes = max(1, int(size / _CLASS_SIZE))
        kind = (frequent >> np.uint64(7)) % np.uint64(classes)
        # Each class can lose all shingles but one and then has no pair left.
        _, first = np.unique(kind, return_index=True)
        safe = np.ones(len(frequent), np.int64)
        safe[first] = 0
        stop = int(np.searchsorted(np.cumsum(safe), needed)) + 1
        order = np.lexsort((frequent[:stop], kind[:stop]))
        prefix, kind = frequent[order], kind[order]
        pairs = [np.zeros(0, np.uint64)]
        for apart in range(1, stop):
            same = np.flatnonzero(kind[apart:] == kind[:-apart])
            if not len(same):
                break
            pairs.append(mix(prefix[same] * np.uint64(3) + mix(prefix[same + apart] + np.uint64(band))))
        return np.concatenate(pairs)


def _sets(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Size and digest of each document's set, and counts of noticed shingles.

    Rows of both kinds come from one pass; ``shingle`` is null for documents.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=_COUNT_BYTES):
            sets = shingle_sets(utf8_texts(part.column(1)), size)
            # Copies within the slice would make their own shingles frequent.
            distinct = {_digest(s): s for s in sets}
            found, counts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
            found, counts = (x[counts >= NOTICED_DOCUMENTS] for x in (found, counts))
            n, m = len(sets), len(found)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([part.column(0), pa.nulls(m, part.column(0).type)]),
                pa.array([*map(len, sets), *counts.tolist()], pa.int64()),
                pa.array([*map(_digest, sets), *[None] * m], pa.binary()),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(found.view(np.int64))]),
                *(pa.concat_arrays([pa.array(column), pa.nulls(m, pa.int64())])
                  for column in np.array([*map(_parities, sets)]).T)],
                ["id", "n", "digest", "shingle", *_PARITY])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {id_type}, n long, digest binary, shingle long, "
             + ", ".join(f"{name} long" for name in _PARITY))


def _signatures(docs: DataFrame, id_col: str, text_col: str, size: int, signer: Signer) -> DataFrame:
    """Rows (signature, id, n, frequent) of all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(signer)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, signatures, sizes, frequent, seen = [], [], [], [], set()
            for row, shingles in enumerate(shingle_sets(utf8_texts(part.column(1)), size)):
                digest = _digest(shingles)
                if digest in seen:
                    continue  # the first copy signs for all with this digest
                seen.add(digest)
                for kind, found in enumerate(shared.value.sign(shingles)):
                    rows.append(np.full(len(found), row))
                    signatures.append(found)
                    sizes.append(np.full(len(found), len(shingles)))
                    frequent.append(np.full(len(found), bool(kind)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(signatures or [np.zeros(0, np.uint64)]).view(np.int64)),
                 part.column(0).take(pa.array(np.concatenate(rows or [np.zeros(0, np.int64)]))),
                 pa.array(np.concatenate(sizes or [np.zeros(0, np.int64)]), pa.int32()),
                 pa.array(np.concatenate(frequent or [np.zeros(0, bool)]), pa.bool_())],
                ["signature", "id", "n", "frequent"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"signature long, id {id_type}, n int, frequent boolean")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose shingle sets are similar enough."""
    id_type = pairs.schema["a"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2):
            # Pairs with the same first text mostly follow each other.
            ones, turn = [], []
            for one in utf8_texts(part.column(2)):
                if not ones or one != ones[-1]:
                    ones.append(one)
                turn.append(len(ones) - 1)
            known = shingle_sets(ones, size)
            keep = []
            for i, second in zip(turn, shingle_sets(utf8_texts(part.column(3)), size)):
                both = len(np.intersect1d(known[i], second, assume_unique=True))
                keep.append(100 * both >= percent * (len(known[i]) + len(second) - both))
            yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.select("a", "b").join(one, "a").join(other, "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {id_type}, b {id_type}"))


def _linked(buckets: DataFrame, docs: DataFrame, size: int, percent: int,
            steps: StoredSteps) -> DataFrame:
    """The smallest node (``component``) linked with each node that has links."""
    texts = steps.write(docs.join(buckets.select(F.col("node").alias("id")).distinct(), "id",
                              "left_semi"), "texts")
    waiting = buckets.withColumn("component", F.col("node"))
    links = tested = None
    for turn in count():
        # Buckets whose members are all linked already have nothing to compare.
        mixed = waiting.groupBy("signature").agg(
            F.count("*").alias("m"), F.min("node").alias("first"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        # One member of each bucket is compared with the others, then some, then
        # many; a bucket with fewer members than that is done.
        several = LEADERS_GROW ** turn
        chosen = F.pmod(F.xxhash64("node", "signature"), F.ceil(F.col("m") / several)) == 0
        waiting = steps.write(waiting.join(mixed.select("signature", "m", "first"), "signature").select(
            "signature", "node", "n", "component", *_PARITY,
            ((F.col("node") == F.col("first")) | ((F.lit(turn) > 0) & chosen)).alias("leads")),
            f"waiting-{turn}")
        steps.drop("buckets", f"waiting-{turn - 1}", f"labels-{turn - 2}")
        if waiting.isEmpty():
            break
        leaders = waiting.where("leads").select(
            "signature", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "component", *_PARITY)))
        # Shingles in which two sets differ at least; linked ones differ in few.
        differ = reduce(Column.__add__, (F.bit_count(F.col(p).bitwiseXOR(F.col(f"{p}_b")))
                                         for p in _PARITY))
        pairs = (waiting.join(leaders, "signature")
                 .where("component != component_b")
                 .where("not leads or node > node_b")
                 .where(100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
                 .where((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("n_b")))
                 .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
                 .distinct())
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = steps.write(pairs, f"pairs-{turn}")
        found = steps.write(_verified(pairs, texts, size, percent), f"links-{turn}")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        labels = steps.write(component_labels(
            links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), "b")), "a", "b")
            .select(F.col("a").alias("node"), F.col("label").alias("component")), f"labels-{turn}")
        waiting = (waiting.where("not leads").drop("component", "leads").join(labels, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
    steps.drop("texts")
    return buckets.select("node", F.col("node").alias("component")).limit(0) if links is None else labels


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 5, percent: int = 80,
                   frequent_shingles: int = FREQUENT_SHINGLES) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents link when 100 * |shared shingles| >= percent * |all their
    shingles|. Words are separated by ASCII white space and compared without
    the case of A-Z.

    Returns one row per input row: the id, ``n_shingles`` and
    ``component_id``, the smallest id in its group. A null, empty or blank
    text has no shingles and links with nothing. Ids should be unique; rows
    that share one count as one document, and a null id belongs to no group.
    """
    steps = StoredSteps(docs.sparkSession, "similarity")
    found = steps.write(_sets(docs, id_col, text_col, shingle_words), "sets")
    sets = found.where("shingle is null").select("id", "n", "digest", *_PARITY)
    frequent = (found.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "shingle").limit(frequent_shingles).collect())
    signer = Signer(np.array([r.shingle for r in reversed(frequent)], np.int64).view(np.uint64),
                    percent)

    # Equal sets are one node, named by its smallest id.
    firsts = sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("node"))
    nodes = steps.write(sets.join(firsts, "digest", "left").select(
        "id", "n", F.coalesce("node", "id").alias("node"), *_PARITY), "nodes")
    steps.drop("sets")

    signed = steps.write(_signatures(docs, id_col, text_col, shingle_words, signer), "signatures")
    # Most signatures stand once. They go before the others get more columns.
    several = signed.groupBy("signature").agg(F.count("*").alias("m")).where("m > 1").select("signature")
    candidates = steps.write(signed.join(several, "signature", "left_semi").select("signature", "id", "n"),
                             "candidates")
    steps.drop("signatures")
    buckets = steps.write(candidates.join(nodes.select("id", "node", *_PARITY).distinct(), "id")
                          .select("signature", "node", "n", *_PARITY).distinct(), "buckets")
    steps.drop("candidates")
    labels = _linked(buckets, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                     shingle_words, percent, steps)
    return (nodes.join(labels, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node").alias("component_id")))
