"""Language of a text by sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.llm.arrays import text_blocks

BUCKETS, LONGEST = 1 << 15, 3


def gram_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of the 1- to 3-grams of each text's characters and how often each occurs."""
    for _, data, offsets in text_blocks(column):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets].tolist()
        points = np.where((points >= 65) & (points <= 90), points + 32, points)
        grams, rolling = [], np.zeros(len(points), np.uint32)
        for n in range(LONGEST):
            rolling = rolling[:len(points) - n] * np.uint32(0x01000193) + (points[n:] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
            grams.append(((rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(17)).astype(np.int32))
        for a, b in zip(before, before[1:]):
            counts = np.bincount(np.concatenate([g[a:max(a, b - n)] for n, g in enumerate(grams)]), minlength=BUCKETS)
            at = np.flatnonzero(counts)
            yield at, counts[at]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[at]
        return x / max(1e-9, np.sqrt(x @ x))

    def logits(self, at: np.ndarray, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[at]


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over all rows, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for at, _ in gram_counts(batch.column(0)):
                total[at] += 1
                total[-1] += 1
        yield pa.record_batch([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], ["bucket", "n"])

    sums = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(BUCKETS + 1, np.int64)
    found[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return found[:-1], int(found[-1])


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key: str = "doc_id", rows: int = 4_000, epochs: int = 3,
                  alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> LanguageModel:
    """Learn the values of ``lang_col`` from the texts of ``docs``.

    Inverse document frequencies come from all rows with a language; the weights from a sample
    of about ``rows`` of them, picked by a hash of ``key``. Weights are trained online by
    follow-the-regularised-leader with an elastic-net penalty (``l1``, ``l2``), which leaves
    most of them at zero. A fifth of the sample is set aside to fit the temperature that makes
    the probabilities honest. Rows without a language are ignored; without any row there is
    no language to predict.
    """
    known = docs.where(F.col(lang_col).isNotNull())
    frequency, total = document_frequencies(known, text_col)
    idf = np.log((total + 1) / (frequency + 1)) + 0.1

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = list(gram_counts(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array([a for a, _ in each], pa.list_(pa.int32())),
                                   pa.array([c for _, c in each], pa.list_(pa.int32()))], ["lang", "at", "counts"])

    picked = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) < 1_000_003 * min(1.0, rows / max(1, total)))
    sample = picked.select(lang_col, text_col).mapInArrow(grams, "lang string, at array<int>, counts array<int>").toArrow()
    labels = np.array(sample.column("lang").to_pylist(), object)
    languages = sorted(set(labels))
    size = (BUCKETS, len(languages))
    model = LanguageModel(languages, idf, np.zeros(size))
    if not languages:
        return model
    examples = []
    for at, counts in zip(sample.column("at"), sample.column("counts")):
        at = at.values.to_numpy()
        examples.append((at, model.features(at, counts.values.to_numpy())))
    target = np.searchsorted(languages, labels)
    order = np.random.default_rng(3).permutation(len(examples))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    lean, squares = np.zeros(size), np.zeros(size)
    for i in np.tile(used, epochs).tolist():
        at, x = examples[i]
        z, n = lean[at], squares[at]
        w = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
        wrong = softmax(x @ w)
        wrong[target[i]] -= 1
        g = x[:, None] * wrong
        lean[at] = z + g - (np.sqrt(n + g * g) - np.sqrt(n)) / alpha * w
        squares[at] = n + g * g
    model.weights[:] = np.where(np.abs(lean) <= l1, 0, (np.sign(lean) * l1 - lean) / ((beta + np.sqrt(squares)) / alpha + l2))
    if len(held):
        logits = np.stack([model.logits(*examples[i]) for i in held])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-12).mean()
        return LanguageModel(languages, idf, model.weights, float(min(np.geomspace(0.05, 5, 60), key=loss)))
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score``, its calibrated probability, from each whole text.

    Texts without a letter and NULL give ``und`` with score 0. One row per input row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.weights.astype(np.float64)
        for batch in batches:
            logits = [model.logits(at, model.features(at, counts)) for at, counts in gram_counts(batch.column(1))]
            chance = softmax(np.array(logits).reshape(len(logits), weights.shape[1]) / model.temperature) if len(logits) else np.zeros((0, 1))
            best = chance.argmax(1)
            lettered = batch.column(2).to_pylist()
            yield pa.record_batch([batch.column(0), pa.array([model.languages[b] if ok else "und" for b, ok in zip(best, lettered)], pa.string()),
                                   pa.array([c if ok else 0.0 for c, ok in zip(chance.max(1).tolist(), lettered)], pa.float64())], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    able = has_letter(F.col(text_col)) & F.lit(bool(model.languages))
    if not model.languages:
        return docs.select(id_col, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(id_col, text_col, able.alias("_letter")).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")
