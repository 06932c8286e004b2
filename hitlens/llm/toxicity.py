"""Severity of toxic language by cumulative-link ordinal regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm.arrays import FOLD_CASE, mix, row_bounds, span_hashes, text_blocks, word_spans
from hitlens.llm.columns import stage

#: Letters, digits and all bytes outside ASCII.
IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
PREFIXES = (4, 5, 6)


def term_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashes of all words and word beginnings of a block of texts, their rows, and the number of rows."""
    for _, data, offsets in text_blocks(column):
        data = FOLD_CASE[data]
        starts, ends, rows = word_spans(data, offsets, IN_WORD)
        spans = [(starts, ends), *((starts, np.minimum(ends, starts + n)) for n in PREFIXES)]
        parts = [mix(h + np.uint64(k)) for k, h in enumerate(span_hashes(data, *spans))]
        yield np.concatenate(parts), np.tile(rows, len(parts)), len(offsets) - 1


@dataclass(frozen=True)
class SeverityModel:
    """Weights shared by all thresholds: P(grade > k) = sigmoid(sum of weights - thresholds[k])."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, column: pa.Array) -> np.ndarray:
        """P(grade > k) for every text (rows) and threshold (columns)."""
        seen = np.zeros(1 << 20, bool)
        seen[self.terms & np.uint64((1 << 20) - 1)] = True
        scores = [np.zeros(0)]
        for hashes, rows, n in term_hashes(column):
            near = np.flatnonzero(seen[hashes & np.uint64((1 << 20) - 1)])
            at = np.searchsorted(self.terms, hashes[near])
            hit = (at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == hashes[near])
            once = np.unique(rows[near][hit] * len(self.terms) + at[hit])
            scores.append(np.bincount(once // max(1, len(self.terms)), self.weights[once % max(1, len(self.terms))], n))
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - np.concatenate(scores)[:, None], -50, 50)))


def labelled_sample(docs: DataFrame, grades: DataFrame, id_col: str, text_col: str, grade_col: str, rows: int) -> DataFrame:
    """``grade`` and ``text`` of about ``rows`` labelled documents, picked by a hash of their id and kept in the scratch folder."""
    known = grades.where(F.col(grade_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(grade_col).cast("int").alias("grade"))
    total = known.count()
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, rows / max(1, total)))
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    return stage(docs.sparkSession, labelled.select("grade", "text"), "labelled-texts")


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of a grade and a text: each ``term``, and how many toxic (``bad``) and other texts (``good``) hold it."""
    for batch in batches:
        row, toxic = 0, batch.column(0).to_numpy() > 0
        for hashes, at, n in term_hashes(batch.column(1)):
            order = np.lexsort((hashes, at))
            hashes, at = hashes[order], at[order]
            fresh = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (at[1:] != at[:-1])])[:len(at)]
            terms, which = np.unique(hashes[fresh], return_inverse=True)
            bad = np.bincount(which, toxic[row + at[fresh]], len(terms)).astype(np.int64)
            good = np.bincount(which, minlength=len(terms)) - bad
            yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(bad), pa.array(good)], ["term", "bad", "good"])
            row += n


def associated(sample: DataFrame, min_docs: int = 4, odds: float = 12.0) -> np.ndarray:
    """Terms far more frequent in toxic texts than in others, in order. Only these few reach the driver."""
    toxic, others = sample.agg(F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") <= 0)).first()
    counts = sample.select("grade", "text").mapInArrow(count_terms, "term long, bad long, good long").groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    ratio = (F.col("bad") + 0.5) / (toxic + 1) / ((F.col("good") + 0.5) / (others + 1))
    chosen = counts.where((F.col("bad") >= min_docs) & (ratio >= odds)).select("term").toArrow()
    return np.sort(chosen.column("term").to_numpy().view(np.uint64))


def held_terms(sample: DataFrame, terms: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Which of ``terms`` each text of the sample holds, by position, and its grade."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for hashes, at, n in term_hashes(batch.column(1)):
                known = np.isin(hashes, terms)
                held = np.unique(at[known] * len(terms) + np.searchsorted(terms, hashes[known]))
                bounds = row_bounds(held // len(terms), n)
                found += [held[a:b] % len(terms) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["grade", "held"])

    got = sample.select("grade", "text").mapInArrow(find, "grade int, held array<long>").toArrow()
    column = got.column("held").combine_chunks()
    values, ends = column.flatten().to_numpy(), np.cumsum([0, *pa.compute.list_value_length(column).to_numpy()])
    return [values[a:b] for a, b in zip(ends, ends[1:])], got.column("grade").to_numpy().astype(np.int64)


def fit_severity(docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "toxic",
                 rows: int = 10_000, levels: int = 3, steps: int = 500, rate: float = 0.3, ridge: float = 1e-5) -> SeverityModel:
    """Learn severity from labelled documents, of which at most about ``rows`` are used.

    A grade above 0 means toxic. If the labels only say yes or no, toxic documents are graded
    1 to ``levels`` by how many terms typical of toxic documents they hold. Features are the
    presence of such terms (words and word beginnings), so common words never add up to a
    verdict. Without toxic labels the model finds every text harmless.
    """
    sample = labelled_sample(docs, grades, id_col, text_col, grade_col, rows)
    terms = associated(sample)
    if not len(terms):
        return SeverityModel(terms, np.zeros(0), np.full(levels, 20.0))
    hits, grade = held_terms(sample, terms)
    counts = np.array([len(h) for h in hits])
    if grade.max() == 1 and levels > 1:
        cuts = np.quantile(counts[grade == 1], np.arange(1, levels) / levels)
        grade = np.where(grade == 1, 1 + np.searchsorted(cuts, counts, "left"), 0)
    owner, term = np.repeat(np.arange(len(hits)), counts), np.concatenate(hits).astype(np.int64)
    above = grade[:, None] > np.arange(grade.max())
    weights, cuts = np.zeros(len(terms)), np.linspace(0, 2, above.shape[1])
    moment, speed = np.zeros(len(terms) + len(cuts)), np.zeros(len(terms) + len(cuts))
    for step in range(1, steps + 1):
        score = np.bincount(owner, weights[term], len(grade))
        wrong = (1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50))) - above)
        slope = np.concatenate([np.bincount(term, wrong.sum(1)[owner], len(terms)) / len(grade) + ridge * weights, -wrong.mean(0)])
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        weights, cuts = weights - move[:len(terms)], np.maximum.accumulate(cuts - move[len(terms):])
    return SeverityModel(terms, weights, cuts)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``severity`` (the expected grade) and ``toxic`` (whether a grade above 0 is likelier than not).

    One row per input row, from the whole text. Empty and NULL texts are harmless.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = model.above(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(above.sum(1)), pa.array(above[:, 0] >= 0.5)], ["id", "severity", "toxic"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, severity double, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text the model doesn't find toxic; nothing is shuffled."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.above(batch.column(at))[:, 0] < 0.5))

    return docs.mapInArrow(run, docs.schema)
