"""Text scores from a hidden Markov language model.

Each word belongs to a class. Frequent words are classes of their own, and
the open-ended rest shares a fixed number of classes by word ending. Latent
states emit classes and follow one another, learned by Baum-Welch; a class
emits its words in proportion to their corpus counts. The chance of a text is
thus exact for any word, known or not, while the model itself has a fixed size.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.steps import StoredSteps
from skyledger.llm.texts import LOWER_WORDS, slices, utf8_texts
from skyledger.session import shuffle_files_removed

STATES = 8
# Words that are classes of their own: at most so many, each counted so often.
FREQUENT_WORDS, FREQUENT_COUNT = 100_000, 5
ENDING_CLASSES = 64
# Smoothing count of every word.
ADDED = 0.1
GENERAL_SHARE = 0.05
# Rounds of training, each over all documents.
ROUNDS = 9
_COUNTED_WORDS = 300_000
_SLICE_BYTES = 8 << 20
# The same for classes. One takes four bytes, and a round of training holds some
# hundred times as much for it.
_CLASS_BYTES = 1 << 20
# Classes whose counts travel together.
_BLOCK_CLASSES = 4096


def _words(text: bytes) -> list[bytes]:
    return text.translate(LOWER_WORDS).split()


def _ending_class(word: Column) -> Column:
    return F.crc32(F.substring(word, -2, 2)) % ENDING_CLASSES


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """Rows (word, n) of all documents, summed in each task before they move."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                ["word", "n"])

        for part in slices(batches, 0):
            for text in utf8_texts(part.column(0)):
                counts.update(_words(text))
            if len(counts) > _COUNTED_WORDS:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select(text_col).mapInArrow(run, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


@dataclass
class HiddenMarkov:
    """State chances at the start, from state to state, and of each class."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # class x state

    @classmethod
    def guess(cls, class_counts: np.ndarray, states: int, seed: int = 11) -> HiddenMarkov:
        """Corpus frequencies, shaken so that the states can grow apart."""
        rng = np.random.default_rng(seed)
        emits = (class_counts + ADDED)[:, None] * rng.uniform(0.5, 1.5, (len(class_counts), states))
        moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))

    def forward(self, ids: np.ndarray, active: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled forward chances of texts read side by side.

        ``ids`` has the first classes of all texts, then the second ones, and
        so on; ``active`` tells how many texts are that long, longest first.
        Returns the chances per token, the scales, and the emissions.
        """
        emitted = self.emits.take(ids, axis=0)
        chances, scales = np.empty_like(emitted), np.empty((len(ids), 1))
        every_state = np.ones((len(self.start), 1))
        at, before = 0, None
        for n in active:
            now, scale = chances[at:at + n], scales[at:at + n]
            if before is None:
                now[:] = self.start
            else:
                np.dot(before[:n], self.moves, out=now)
            now *= emitted[at:at + n]
            np.dot(now, every_state, out=scale)  # faster than a sum over so few columns
            now /= scale
            at, before = at + n, now
        return chances, scales[:, 0], emitted

    def expected(self, ids: np.ndarray, active: list[int]) -> tuple[np.ndarray, ...]:
        """Expected starts, moves and emissions of the texts (one Baum-Welch step)."""
        chances, scales, ahead = self.forward(ids, active)
        ahead /= scales[:, None]
        later, back = np.ones_like(ahead), np.ascontiguousarray(self.moves.T)
        at = len(ids)
        for n, n_before in zip(active[:0:-1], active[-2::-1]):
            at -= n
            here, before = ahead[at:at + n], at - n_before
            here *= later[at:at + n]
            np.dot(here, back, out=later[before:before + n])
        first = active[0]
        counts = np.array(active)  # an empty list would turn into floats
        previous = np.arange(first, len(ids)) - np.repeat(counts[:-1], counts[1:])
        moves = self.moves * (chances.take(previous, axis=0).T @ ahead[first:])
        later *= chances
        emits = np.empty(self.emits.shape)
        for state in range(len(self.start)):
            emits[:, state] = np.bincount(ids, later[:, state], len(emits))
        return later[:first].sum(axis=0), moves, emits


def _side_by_side(texts: list[np.ndarray]) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Tokens of all texts by position, texts per position, and each token's text."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")
    starts = np.cumsum(active) - active
    ids, text_of = np.empty((2, int(sizes.sum())), np.int64)
    for place, (text, size) in enumerate(zip(order.tolist(), sizes.tolist())):
        at = starts[:size] + place
        ids[at], text_of[at] = texts[text], text
    return ids, active.tolist(), text_of


@dataclass
class MarkovScorer:
    """A trained model with the counts of the corpus it learned from."""

    frequent: dict[bytes, int]  # word to class
    frequent_counts: np.ndarray
    counts: DataFrame  # word, n of all words
    documents: int
    tokens: int
    distinct: int
    endings: pd.DataFrame  # words and distinct words per ending class
    model: HiddenMarkov | None = None

    def classes(self, words: list[bytes]) -> np.ndarray:
        """Each word's class, then that of the text's end."""
        known = len(self.frequent)
        ids = np.fromiter(map(self.frequent.get, words, repeat(-1)), np.int64, len(words))
        others = np.flatnonzero(ids < 0)
        ids[others] = [known + zlib.crc32(words[i][-2:]) % ENDING_CLASSES for i in others.tolist()]
        return np.append(ids, known + ENDING_CLASSES)


def _classes(docs: DataFrame, text_col: str, scorer: MarkovScorer) -> DataFrame:
    """The classes of each text as 32-bit numbers, so that rounds need no words.

    Short texts come first in each partition: texts read side by side take as
    many steps as the longest of them has words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            yield pa.RecordBatch.from_arrays([pa.array(
                [shared.value.classes(_words(text)).astype("<i4").tobytes()
                 for text in utf8_texts(part.column(0))], pa.binary())], ["classes"])

    return (docs.select(text_col).mapInArrow(run, "classes binary")
            .sortWithinPartitions(F.octet_length("classes")))


def _summed(blocks: DataFrame) -> DataFrame:
    """The sum of all packed arrays (float32) with the same ``block``, as float64."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.frombuffer(packed, "<f4")
                sums[block] = sums.get(block, 0) + counts.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            ["block", "counts"])

    return blocks.repartition("block").mapInArrow(run, "block int, counts binary")


def _baum_welch(texts: DataFrame, model: HiddenMarkov) -> HiddenMarkov:
    """One round: expected counts of all partitions, summed block by block.

    A task sends its counts packed, so their size depends on the number of
    classes and states alone.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    states = len(model.start)
    size = len(model.emits) + states + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        # The first rows hold starts and moves.
        total = np.zeros((size, states))
        for part in slices(batches, 0, _CLASS_BYTES):
            ids, active, _ = _side_by_side(
                [np.frombuffer(classes, "<i4") for classes in part.column(0).to_pylist()])
            start, moves, emits = model.expected(ids, active)
            total[0] += start
            total[1:states + 1] += moves
            total[states + 1:] += emits
        if total.any():
            blocks = [total[at:at + _BLOCK_CLASSES].astype("<f4").tobytes() for at in range(0, size, _BLOCK_CLASSES)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "counts"])

    total = np.zeros((size, states))
    with shuffle_files_removed(texts.sparkSession):
        summed = _summed(texts.mapInArrow(run, "block int, counts binary")).collect()
    for row in summed:
        at = row.block * _BLOCK_CLASSES
        total[at:at + _BLOCK_CLASSES] = np.frombuffer(row["counts"]).reshape(-1, states)
    shared.destroy()
    start, moves, emits = total[0] + ADDED, total[1:states + 1] + ADDED, total[states + 1:]
    # Each state keeps a share of the general frequencies, for what it never emitted.
    general = emits.sum(axis=1, keepdims=True) + ADDED
    emits = emits + ADDED / states
    emits = (1 - GENERAL_SHARE) * emits / emits.sum(axis=0) + GENERAL_SHARE * general / general.sum()
    return HiddenMarkov(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", states: int = STATES,
          frequent_words: int = FREQUENT_WORDS) -> MarkovScorer:
    """Learn word counts and the hidden Markov model from all of ``docs``.

    What the driver gets is bounded by the number of classes and states. A null
    text is an empty one: it has only its end.
    """
    steps = StoredSteps(docs.sparkSession, "markov")
    counts = steps.write(count_words(docs, text_col), "counts")
    top = counts.where(F.col("n") >= FREQUENT_COUNT).orderBy(F.desc("n"), "word").limit(frequent_words).collect()
    frequent = {bytes(row.word): i for i, row in enumerate(top)}
    documents = docs.count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = (top[-1].n, bytes(top[-1].word)) if top else (FREQUENT_COUNT, b"")
    rest = counts.where((F.col("n") < least[0]) | ((F.col("n") == least[0]) & (F.col("word") > F.lit(least[1]))))
    endings = pd.DataFrame({"n": np.zeros(ENDING_CLASSES), "words": np.zeros(ENDING_CLASSES)})
    for row in rest.groupBy(_ending_class(F.col("word")).alias("ending")).agg(
            F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        endings.loc[row.ending] = row.n, row.words
    scorer = MarkovScorer(frequent, np.array([row.n for row in top], np.float64), counts, documents,
                          totals[0] + documents, totals[1] + (documents > 0), endings)
    model = HiddenMarkov.guess(np.concatenate(
        [scorer.frequent_counts, endings["n"].to_numpy(), [documents]]), states)
    texts = steps.write(_classes(docs, text_col, _shipped(scorer)), "classes")
    for _ in range(ROUNDS):
        model = _baum_welch(texts, model)
    steps.drop("classes")
    scorer.model = model
    return scorer


def _shipped(scorer: MarkovScorer) -> MarkovScorer:
    """The scorer without its table, as tasks get it."""
    return MarkovScorer(scorer.frequent, scorer.frequent_counts, None, scorer.documents,
                        scorer.tokens, scorer.distinct, scorer.endings, scorer.model)


def score(docs: DataFrame, scorer: MarkovScorer, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Log10 chances of whole texts, their end included.

    Returns the id, ``n_tokens``, ``n_known`` (tokens that training had),
    ``base_score`` (by smoothed word counts alone) and ``score`` (by the
    hidden Markov model). Null and empty texts have one token, their end. Ids
    must be unique. Frequent words are looked up in the task; only the rare
    ones of each document are joined with the table of counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_shipped(scorer))
    id_type = docs.schema[id_col].dataType.simpleString()
    base = scorer.tokens + ADDED * (scorer.distinct + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: MarkovScorer = shared.value
        known = len(own.frequent)
        # Per class: the token's share of the base score, and whether it is final.
        counts = np.concatenate([own.frequent_counts, np.zeros(ENDING_CLASSES), [own.documents]])
        shares = np.log10((counts + ADDED) / base)
        shares[known:known + ENDING_CLASSES] = 0
        for part in slices(batches, max_bytes=_SLICE_BYTES):
            texts, rare_rows, rare = [], [], []
            for row, text in enumerate(utf8_texts(part.column(1))):
                words = _words(text)
                texts.append(own.classes(words))
                places = np.flatnonzero((texts[-1] >= known) & (texts[-1] < known + ENDING_CLASSES))
                rare += [words[i] for i in places.tolist()]
                rare_rows.append(np.full(len(places), row))
            ids, active, text_of = _side_by_side(texts)
            _, scales, _ = own.model.forward(ids, active)
            # Rows of documents, then one row per rare word.
            measures = [np.array([*map(len, texts)]),
                        np.bincount(text_of, counts[ids] > 0, part.num_rows).astype(np.int64),
                        np.bincount(text_of, shares[ids], part.num_rows),
                        np.bincount(text_of, np.log10(scales), part.num_rows)]
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([part.column(0),
                                  part.column(0).take(pa.array(np.concatenate(rare_rows)))]),
                *(pa.concat_arrays([column, pa.nulls(len(rare), column.type)])
                  for column in map(pa.array, measures)),
                pa.concat_arrays([pa.nulls(part.num_rows, pa.binary()), pa.array(rare, pa.binary())])],
                ["id", "n_tokens", "n_known", "base_score", "score", "word"])

    schema = (f"id {id_type}, n_tokens long, n_known long, base_score double, score double, "
              "word binary")
    parts = StoredSteps(docs.sparkSession, "markov-scores").write(
        docs.select(id_col, text_col).mapInArrow(run, schema), "parts")
    within = F.element_at(F.array(*(F.lit(float(n + ADDED * (words + 1)))
                                    for n, words in scorer.endings.to_numpy())),
                          (_ending_class(F.col("word")) + 1).cast("int"))
    count = F.coalesce("n", F.lit(0))
    rare = (parts.where("word is not null").groupBy("id", "word").agg(F.count("*").alias("times"))
            .join(scorer.counts, "word", "left")
            .groupBy("id").agg(
                F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("known"),
                F.sum(F.col("times") * F.log10((count + ADDED) / base)).alias("base"),
                F.sum(F.col("times") * F.log10((count + ADDED) / within)).alias("inside")))
    return parts.where("word is null").join(rare, "id", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("inside", F.lit(0.0))).alias("score"))
