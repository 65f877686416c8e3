"""Quality scores: random Fourier features of document statistics, ridge regression, isotonic calibration.

Cosines of random projections approximate a Gaussian kernel (Rahimi and Recht,
"Random Features for Large-Scale Kernel Machines", 2007), so a linear fit on
them can follow curved limits between good and bad text. Every partition sums
its part of the normal equations and Spark adds them up, so the fit takes all
labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinpages.operators.joins import join_lookup
from twinpages.llm.words import SPACED, hash_words, pieces, split_words
from twinpages.session import materialize

FOURIER_FEATURES = 192
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
CALIBRATION_BINS = 1000
KEEP_SCORE = 0.5

_BYTES = np.arange(256)
#: Kinds of bytes whose share in a text counts.
BYTE_KINDS = (
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    _BYTES >= 128,
    np.isin(_BYTES, [ord(c) for c in ".,;:?'\"-()"]),
    np.isin(_BYTES, [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]),
    _BYTES == 10,
)
STATISTICS = len(BYTE_KINDS) + 7


def _sums(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring limits, 0 where nothing lies between."""
    out = np.zeros(len(limits) - 1)
    full = np.flatnonzero(np.diff(limits))
    if len(full):
        out[full] = np.add.reduceat(values, limits[full], dtype=np.int64)
    return out


def _statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts, SPACED, fold=False)
    size, count = np.maximum(np.diff(words.text_limits), 1), np.maximum(words.counts, 1)
    hashes, text = hash_words(words)[0], words.text_of_word
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    pairs = hashes.copy()
    pairs[1:] += hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)

    def distinct(values: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, text))
        new = np.ones(len(values), bool)
        new[1:] = (values[order][1:] != values[order][:-1]) | (text[1:] != text[:-1])
        return _sums(new, words.first)

    marked = BYTE_KINDS[4][words.data[words.ends - 1]]
    capital = BYTE_KINDS[0][words.data[words.starts]]
    shares = [np.sqrt(_sums(kind[words.data], words.text_limits) / size) for kind in BYTE_KINDS]
    return np.stack(
        [
            *shares,
            np.log1p(words.counts),
            np.log(size / count),
            _sums(repeated, words.first) / count,
            np.log(np.maximum(distinct(hashes), 1) / count),
            np.log(np.maximum(distinct(pairs), 1) / count),
            _sums(marked, words.first) / count,
            _sums(capital, words.first) / count,
        ],
        axis=1,
    )


def statistics(text: Column) -> Column:
    """Statistics of each whole text as an array of doubles; null counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        values = np.concatenate([np.empty((0, STATISTICS)), *(_statistics(p) for _, p in pieces(texts))])
        limits = np.arange(len(values) + 1, dtype=np.int32) * STATISTICS
        return pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(values.ravel()))

    return measure(text)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, STATISTICS)


@dataclass
class QualityModel:
    """Scaling of the statistics, random projections, ridge weights and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(11)
        directions = random.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, FOURIER_FEATURES))
        phases = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        waves = np.cos((statistics - self.centre) / self.scale @ directions + phases)
        return np.hstack([waves * np.sqrt(2 / FOURIER_FEATURES), np.ones((len(statistics), 1))])

    def ridge(self, statistics: np.ndarray) -> np.ndarray:
        return self.fourier(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(statistics), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to the values, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            total = pools[-1][1] + w
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / total, total, pools[-1][2] + n]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def fit_quality(examples: DataFrame) -> QualityModel:
    """Fit on all rows of ``statistics, quality``. Without any example every text scores 1."""
    each = [F.get("statistics", i) for i in range(STATISTICS)]
    rows, *moments = examples.agg(F.count(F.lit(1)), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not rows:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FOURIER_FEATURES + 1), np.zeros(1), np.ones(1))
    centre, scale = np.array(moments[:STATISTICS]), np.maximum(moments[STATISTICS:], 1e-6)
    model = QualityModel(centre, scale, np.zeros(FOURIER_FEATURES + 1), np.zeros(1), np.zeros(1))
    width = FOURIER_FEATURES + 1

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            waves = model.fourier(_matrix(batch.column("statistics")))
            total += waves.T @ np.column_stack([waves, batch.column("quality").to_numpy()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width)), *map(pa.array, total.T)], names=["line", *(f"c{i}" for i in range(width + 1))]
        )

    names = [f"c{i}" for i in range(width + 1)]
    parts = examples.mapInArrow(equations, ", ".join(["line bigint", *(f"{n} double" for n in names)]))
    sums = parts.groupBy("line").agg(*[F.sum(n).alias(n) for n in names]).orderBy("line").toPandas()[names].to_numpy()
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * rows / width * np.eye(width), sums[:, -1])

    def ridge_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(np.round(model.ridge(_matrix(batch.column("statistics"))) * CALIBRATION_BINS), -CALIBRATION_BINS, 2 * CALIBRATION_BINS)
            yield pa.RecordBatch.from_arrays([pa.array(raw.astype(np.int64)), batch.column("quality")], names=["bin", "quality"])

    bins = examples.mapInArrow(ridge_scores, "bin bigint, quality int").groupBy("bin")
    curve = bins.agg(F.avg("quality").alias("good"), F.count(F.lit(1)).alias("rows")).orderBy("bin").toPandas()
    model.raw = curve["bin"].to_numpy() / CALIBRATION_BINS
    # A slight slope keeps the order of scores within a pool.
    level = isotonic(curve["good"].to_numpy(), curve["rows"].to_numpy())
    model.calibrated = np.clip(0.998 * level + 0.002 * np.linspace(0, 1, len(level)), 0, 1)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, score`` of every row: the chance from 0 to 1 that the document is good.

    Labels are learnt from documents whose ids are ``usable`` (a condition on
    ``doc_id``). Rows without a label, text or id are scored like all others.
    """
    measured = docs.select(F.col(id_col).alias("doc_id"), statistics(F.col(text_col)).alias("statistics"))
    measured = materialize(measured, "quality-statistics")
    known = labels.where(usable & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    examples = materialize(measured.join(known, "doc_id").select("statistics", "quality"), "quality-examples")
    return measured.select("doc_id", quality_score(F.col("statistics"), fit_quality(examples)).alias("score"))


def quality_score(measured: Column, model: QualityModel) -> Column:
    """Calibrated score of each array of statistics."""

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(values)))

    return score(measured)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score ``KEEP_SCORE`` or more, columns unchanged; rows that share an id stay or go together."""
    scores = quality_scores(docs, labels, F.lit(True))
    rejected = scores.groupBy("doc_id").agg(F.max("score").alias("score")).where(F.col("score") < KEEP_SCORE).select("doc_id")
    return join_lookup(docs, materialize(rejected, "quality-rejected"), ["doc_id"], "left_anti")
