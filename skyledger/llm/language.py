"""Language identification.

A text is the average of the embeddings of its hashed subwords (runs of two
to four bytes), followed by a linear softmax. Both layers are trained by
stochastic gradient descent. A temperature fitted on texts that training left
out turns scores into probabilities, and the same texts set the probability
under which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import LOWER_ASCII, slices

BUCKET_BITS = 14
DIMENSIONS = 16
SUBWORD_BYTES = (2, 3, 4)
# Labelled texts per language that training reads; the rest add little.
SAMPLES_PER_LANGUAGE = 800
EPOCHS = 6
LEARNING_RATE = 4.0
# Share of correct predictions that the rejection threshold may lose.
FALSE_REJECTIONS = 0.001
UNDETERMINED = "und"

_has_letter = regex.compile(r"\p{L}").search
# ASCII letters and bytes beyond ASCII tell languages apart; the rest is space.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in LOWER_ASCII)
_CHUNK = 1 << 18


def subword_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all subwords of a text, a bounded chunk at a time."""
    letters = text.translate(_LETTERS)
    for at in range(0, max(1, len(letters)), _CHUNK):
        # Chunks overlap so that no subword is lost between them.
        data = np.frombuffer(letters[at:at + _CHUNK + max(SUBWORD_BYTES) - 1], np.uint8)
        for size in SUBWORD_BYTES:
            count = min(len(data) - size + 1, _CHUNK)
            if count > 0:
                code = np.full(count, size, np.uint32)
                blank = np.ones(count, bool)
                for i in range(size):
                    code = code * np.uint32(0x01000193) ^ data[i:i + count]
                    blank &= data[i:i + count] == 32
                code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
                yield code[~blank]


@dataclass
class LanguageModel:
    """Per subword bucket, each language's share of the score."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, text: bytes) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for buckets in subword_buckets(text):
            total += self.weights.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return _softmax((total / max(count, 1) + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not _has_letter(text):
            return UNDETERMINED, 0.0
        chances = self.probabilities(text.encode())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _sample(labelled: DataFrame, id_col: str, text_col: str, label_col: str,
            per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Subword shares of about ``per_language`` texts of each language.

    Which texts are taken depends on their ids alone.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(label_col).count().collect()}
    if not sizes:
        return []
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, per_language / n))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for language, text in zip(*(c.to_pylist() for c in part.columns)):
                counts = np.zeros(1 << BUCKET_BITS)
                for buckets in subword_buckets(text.encode()):
                    counts += np.bincount(buckets, minlength=len(counts))
                used = np.flatnonzero(counts)
                if len(used):
                    shares = (counts[used] / counts.sum()).astype(np.float32)
                    rows.append((language, used.astype(np.uint16).tobytes(), shares.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind)
                 for i, kind in enumerate((pa.string(), pa.binary(), pa.binary()))],
                ["language", "buckets", "shares"])

    rows = (labelled.where(place < share[F.col(label_col)]).select(label_col, text_col)
            .mapInArrow(run, "language string, buckets binary, shares binary").collect())
    return sorted(((r.language, np.frombuffer(r.buckets, np.uint16),
                    np.frombuffer(r.shares, np.float32)) for r in rows),
                  key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes()))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "lang", per_language: int = SAMPLES_PER_LANGUAGE,
          false_rejections: float = FALSE_REJECTIONS, seed: int = 7) -> LanguageModel:
    """Learn the languages of ``labelled`` from a bounded sample of its rows.

    Rows without text or label are left out. Without any usable row the model
    knows only the undetermined language.
    """
    rows = _sample(labelled, id_col, text_col, label_col, per_language)
    if not rows:
        return LanguageModel([UNDETERMINED], np.zeros((1 << BUCKET_BITS, 1), np.float32),
                             np.zeros(1))
    languages = sorted({language for language, _, _ in rows})
    truth = np.array([languages.index(language) for language, _, _ in rows])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    # A fifth of the sample is for calibration, if that leaves enough to learn from.
    held = order[:len(rows) // 5]
    learn = order[len(held):]
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages))
    steps = EPOCHS * len(learn)
    for step in range(steps):
        if step % len(learn) == 0:
            rng.shuffle(learn)
        _, buckets, shares = rows[learn[step % len(learn)]]
        rate = LEARNING_RATE * (1 - step / steps)
        hidden = shares @ embeddings[buckets]
        error = _softmax(hidden @ layer + bias)
        error[truth[learn[step % len(learn)]]] -= 1
        back = layer @ error
        layer -= (rate * np.outer(hidden, error)).astype(np.float32)
        bias -= 0.01 * rate * error
        # A bucket's gradient is in proportion to its small share of the text.
        embeddings[buckets] -= (rate * shares[:, None] * back).astype(np.float32)
    model = LanguageModel(languages, (embeddings @ layer).astype(np.float32), bias)
    _calibrate(model, [rows[i] for i in held], truth[held], false_rejections)
    return model


def _calibrate(model: LanguageModel, rows: list[tuple[str, np.ndarray, np.ndarray]],
               truth: np.ndarray, false_rejections: float) -> None:
    """Fit the temperature, then the threshold, on texts that training left out."""
    if not rows:
        return
    scores = np.array([shares @ model.weights[buckets] for _, buckets, shares in rows])
    scores = scores + model.bias
    each = np.arange(len(rows))

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(_softmax(scores / temperature)[each, truth], 1e-12)).mean()

    model.temperature = float(min(np.geomspace(0.2, 10, 40), key=loss))
    chances = _softmax(scores / model.temperature)
    right = chances.argmax(axis=1) == truth
    if right.any():
        lost = np.quantile(chances[each, truth][right], false_rejections)
        model.threshold = float(min(lost, 0.5))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text; only the text is looked at.

    Returns one row per input row: the id, ``lang_pred``, ``score`` (the
    probability of that language, 0 to 1) and ``accepted`` (whether the score
    reaches the model's threshold). A null text or one without any letter is
    ``und`` with score 0 and isn't accepted. Equal scores go to the language
    that sorts first. No row moves between tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        threshold = shared.value.threshold
        for part in slices(batches):
            found = [shared.value.predict(text) for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([name for name, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64()),
                 pa.array([name != UNDETERMINED and score >= threshold
                           for name, score in found], pa.bool_())],
                [id_col, "lang_pred", "score", "accepted"])

    schema = f"`{id_col}` {id_type}, lang_pred string, score double, accepted boolean"
    return docs.select(id_col, text_col).mapInArrow(run, schema)
