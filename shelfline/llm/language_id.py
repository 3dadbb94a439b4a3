"""Language identification by sparse multinomial regression on letters.

Features are hashed runs of one to three characters weighted by TF-IDF. The
regression is trained with follow-the-regularised-leader, whose L1 part keeps
most weights at zero and whose L2 part keeps the rest small. Scores are then
calibrated by one temperature on documents that the training left out.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .bpe import text_groups
from .counters import summed_counters
from .rows import shape

FEATURES = 1 << 15
#: Documents of each language that the regression is fitted on.
SAMPLE = 400
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def features(text: str) -> np.ndarray:
    """Numbers of the character runs in a text, none if it has no letter.
    Anything but letters counts as one kind of gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    known = _letters()[points]
    if not known.any():
        return np.zeros(0, np.int64)
    points = np.concatenate([[0], np.where(known, points, 0), [0]]).astype(np.uint64)
    runs, found = points + np.uint64(1), []
    for n in (1, 2, 3):
        if n > 1:
            runs = runs[:-1] * np.uint64(0x100000001B3) + points[n - 1:]
        mixed = runs * np.uint64(0x9E3779B97F4A7C15)
        found.append(mixed[runs != n] >> np.uint64(49))
    return np.concatenate(found).astype(np.int64)


def weighted(found: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF vector of unit length, as features and their values."""
    counts = np.bincount(found, minlength=FEATURES)
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / np.linalg.norm(values)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def scores(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        logits = values @ self.weights[at] / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def predict(self, text: str) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` without any letter."""
        found = features(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        odds = self.scores(*weighted(found, self.idf))
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], idf: np.ndarray,
        rate: float = 1.0, l1: float = 0.02, l2: float = 0.1, rounds: int = 4) -> LanguageModel:
    """Fit on (features, values, language number); every fifth example is left
    out of the training and sets the temperature."""
    shape = (FEATURES, len(languages))
    z, n = np.zeros(shape), np.zeros(shape)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((1 + np.sqrt(n[at])) / rate + l2)

    training = [e for i, e in enumerate(examples) if i % 5]
    for turn in range(rounds):
        for i in np.random.default_rng(turn).permutation(len(training)):
            at, values, label = training[i]
            w = weights(at)
            logits = values @ w
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            slope = np.outer(values, error)
            step = (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / rate
            z[at] += slope - step * w
            n[at] += slope ** 2
    model = LanguageModel(languages, weights(slice(None)), idf)
    held = [(v @ model.weights[at], label) for i, (at, v, label) in enumerate(examples) if not i % 5]

    def loss(temperature: float) -> float:
        return sum(np.log(np.exp((x - x.max()) / temperature).sum()) - (x[y] - x.max()) / temperature for x, y in held)

    if held:
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    return model


def train(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          sample: int = SAMPLE) -> LanguageModel:
    """Learn from rows with a text and a language.

    Document frequencies come from all of them; the regression itself is fitted
    on the ``sample`` rows of each language whose keys hash lowest.
    """
    known = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())

    def seen(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in text_groups(batch, text):
            for value in texts:
                yield np.unique(features(value))

    frequency = summed_counters(known.select(text), seen, FEATURES)
    idf = np.log((known.count() + 1) / (frequency + 1)) + 1
    order = F.row_number().over(Window.partitionBy(language).orderBy(F.xxhash64(F.col(key).cast("string")), key))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(y, *weighted(x, idf)) for x, y in
                    ((features(t), y) for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())) if len(x)]
            if rows:
                labels, at, values = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array([a.tobytes() for a in at]),
                                                  pa.array([v.tobytes() for v in values])], ["label", "at", "v"])

    rows = (known.select(text, language, order.alias("order")).where(F.col("order") <= sample).orderBy("order", language)
            .select(text, language).mapInArrow(vectors, "label string, at binary, v binary").collect())
    languages = sorted({r["label"] for r in rows})
    examples = [(np.frombuffer(r["at"], np.int64), np.frombuffer(r["v"]), languages.index(r["label"])) for r in rows]
    return fit(examples, languages, idf)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace the text by ``lang_pred`` and its ``score`` from 0 to 1. A NULL
    text or one without letters is ``und`` with score 0."""
    others = [c for c in documents.columns if c not in (text, "lang_pred", "score")]
    source = documents.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"),
                              F.col(f"`{text}`").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch, "text"):
                named, scores = zip(*map(shared.value.predict, texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(named, pa.string()), pa.array(scores, pa.float64())],
                    ["row", "lang_pred", "score"])

    found = source.mapInArrow(predict, shape(row=source.schema["row"].dataType, lang_pred="string", score="double"))
    return found.select(*[F.col(f"row.`{c}`").alias(c) for c in others], "lang_pred", "score")
