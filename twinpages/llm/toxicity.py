"""Toxicity scores from non-negative positive-unlabelled learning.

Confirmed toxic documents are the positives; all other text is unlabelled and
may hold toxic documents too. The classifier minimises the risk estimator of
Kiryo et al. ("Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017), which takes the positives' expected share out of the unlabelled part
and doesn't let what is left fall below zero. Features are words and word
beginnings that are over-represented in the positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinpages.operators.joins import join_lookup
from twinpages.llm.words import ALPHANUMERIC, hash_words, pieces, split_words
from twinpages.session import materialize

#: Toxic examples that the classifier is fitted on, at most about so many. Unlabelled documents all count.
MAX_POSITIVE = 6_000
#: Word beginnings used as features, in bytes.
PREFIXES = (4, 5, 6)
#: Standard deviations by which a feature must be over-represented in the positives.
MIN_EXCESS = 4.0
#: Weight of the squared parameters in the risk.
PENALTY = 3e-4
_FILTER_BITS = 22


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every word and word beginning."""
    words = split_words(texts, ALPHANUMERIC)
    hashes = hash_words(words, PREFIXES)
    return np.tile(words.text_of_word, len(hashes)), np.concatenate(hashes)


def _distinct_pairs(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((feature, text))
    text, feature = text[order], feature[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
    return text[new], feature[new]


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every feature of every text, each once a text."""
    for batch in batches:
        for _, piece in pieces(batch.column("text")):
            feature = _distinct_pairs(*_features(piece))[1]
            yield pa.RecordBatch.from_arrays([pa.array(feature[feature != 0].view(np.int64))], names=["feature"])


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def find(self, texts: pa.Array, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text index and feature index of each distinct feature of the model in each text."""
        if not len(self.features):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        words = split_words(texts, ALPHANUMERIC)
        found = []
        for hashes in hash_words(words, PREFIXES):
            at = np.flatnonzero(present[hashes >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(self.features, hashes[at]), len(self.features) - 1)
            hit = self.features[place] == hashes[at]
            text = np.searchsorted(words.first, at[hit], "right") - 1
            found.append(text * len(self.features) + place[hit])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.features), pairs % len(self.features)

    def filter(self) -> np.ndarray:
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[self.features >> np.uint64(64 - _FILTER_BITS)] = True
        return present


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


Risk = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(risk: Risk, start: np.ndarray, steps: int = 15, memory: int = 8) -> np.ndarray:
    """Parameters of least risk by limited-memory BFGS; ``risk`` gives value and gradient."""
    at, (value, slope) = start, risk(start)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, weights = slope.copy(), []
        for move, change in reversed(moves):
            weights.append(move @ direction / (move @ change))
            direction -= weights[-1] * change
        if moves:
            move, change = moves[-1]
            direction *= move @ change / (change @ change)
        for (move, change), weight in zip(moves, reversed(weights), strict=True):
            direction += (weight - change @ direction / (move @ change)) * move
        length = 1.0 if moves else 1 / max(np.abs(slope).max(), 1e-12)
        for _ in range(8):
            new = at - length * direction
            new_value, new_slope = risk(new)
            if new_value <= value - 1e-4 * length * (slope @ direction):
                break
            length /= 4
        else:
            return at
        if (new - at) @ (new_slope - slope) > 1e-12:
            moves = [*moves, (new - at, new_slope - slope)][-memory:]
        done = value - new_value < 1e-6 * max(value, 1e-3)
        at, value, slope = new, new_value, new_slope
        if done:
            break
    return at


def nonnegative_risk(positives: tuple[np.ndarray, np.ndarray, int], unlabelled: Risk, prior: float, width: int) -> Risk:
    """The non-negative risk of a logistic classifier with ``width`` weights and a bias.

    ``positives`` are the non-zero places (row, column) of the toxic examples
    and their number; ``unlabelled`` gives the mean loss of all other text taken
    as clean, with its gradient.
    """
    rows, columns, n = positives

    def risk(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        margin = np.bincount(rows, parameters[columns], n) + parameters[-1]
        chance = _sigmoid(margin)

        def gradient(of_margin: np.ndarray) -> np.ndarray:
            return np.append(np.bincount(columns, of_margin[rows], width), of_margin.sum()) / n

        as_clean, slope = unlabelled(parameters)
        rest = as_clean - prior * np.logaddexp(0, margin).mean()
        value, total = prior * np.logaddexp(0, -margin).mean(), prior * gradient(chance - 1)
        if rest > 0:  # below zero, clean text would be fitted beyond its share
            value, total = value + rest, total + slope - prior * gradient(chance)
        return value + PENALTY / 2 * parameters @ parameters, total + PENALTY * parameters

    return risk


def _margins(batch: pa.RecordBatch, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and column of each feature found, and each row's margin."""
    found = batch.column("found")
    rows = np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy())
    columns = found.flatten().to_numpy()
    return rows, columns, np.bincount(rows, parameters[columns], len(batch)) + parameters[-1]


def _mean_loss(matrix: DataFrame, n: int, width: int) -> Risk:
    """Mean loss of all rows taken as clean: summed within each partition, then by Spark."""

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(width + 2)
            for batch in batches:
                rows, columns, margin = _margins(batch, parameters)
                chance = _sigmoid(margin)
                total[:width] += np.bincount(columns, chance[rows], width)
                total[width:] += chance.sum(), np.logaddexp(0, margin).sum()
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["place", "value"])

        found = matrix.mapInArrow(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        total = np.zeros(width + 2)
        total[found["place"]] = found["value"] / n
        return total[-1], total[:-1]

    return loss


def _balanced_bias(matrix: DataFrame, parameters: np.ndarray, n: int, prior: float) -> float:
    """The bias at which the mean chance of all rows is the class prior, from counts of rounded margins."""

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin, count = np.unique(np.round(_margins(batch, parameters)[2].clip(-50, 50), 2), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(margin), pa.array(count)], names=["margin", "n"])

    found = matrix.mapInArrow(rounded, "margin double, n bigint").groupBy("margin").agg(F.sum("n").alias("n")).toPandas()
    low, high = -80.0, 80.0
    for _ in range(40):
        shift = (low + high) / 2
        low, high = (shift, high) if (found["n"] * _sigmoid(found["margin"].to_numpy() + shift)).sum() < prior * n else (low, shift)
    return parameters[-1] + shift


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, text_col: str = "text", id_col: str = "doc_id") -> ToxicityModel:
    """Fit the classifier on the documents whose ids are ``usable`` (a condition on ``doc_id``).

    Only toxic labels are used as examples, about ``MAX_POSITIVE`` at most. The
    other labels give no more than the class prior: the toxic share of labelled
    documents. All usable documents are the unlabelled text; features are counted
    and the loss is summed over all of them. Without a toxic example every text
    gets the same low score.
    """
    nothing = ToxicityModel(np.empty(0, np.uint64), np.empty(0), -5.0)
    known = labels.where(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled, toxic = known.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not toxic:
        return nothing
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(usable)
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 11) / float(1 << 53)
    chosen = materialize(known.where((F.col("toxic") == 1) & (uniform < MAX_POSITIVE / toxic)).select("doc_id"), "toxic-chosen")
    examples = materialize(join_lookup(texts, chosen, ["doc_id"], "left_semi").select("text"), "toxic-examples")
    positives, others = examples.count(), texts.count()
    if not positives:
        return nothing
    prior = min(max(toxic / labelled, 0.001), 0.5)

    # Features of the examples, of which there are only so many; then how often all documents have them.
    own = examples.mapInArrow(_distinct_features, "feature bigint").groupBy("feature").agg(F.count(F.lit(1)).alias("n")).where("n >= 3").toPandas()
    own = own.assign(feature=own["feature"].to_numpy(np.int64).view(np.uint64)).sort_values("feature")
    candidates = ToxicityModel(own["feature"].to_numpy(), np.zeros(len(own)), 0.0)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, total = candidates.filter(), np.zeros(len(candidates.features), np.int64)
        for batch in batches:
            for _, piece in pieces(batch.column("text")):
                total += np.bincount(candidates.find(piece, present)[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["place", "n"])

    found = texts.select("text").mapInArrow(counted, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    everywhere = np.zeros(len(own))
    everywhere[found["place"]] = found["n"]
    expected = everywhere * (positives / others)
    features = candidates.features[(own["n"].to_numpy() - expected) / np.sqrt(expected + 1) >= MIN_EXCESS]
    model, width = ToxicityModel(features, np.zeros(len(features)), 0.0), len(features)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = model.filter()
        for batch in batches:
            for _, piece in pieces(batch.column("text")):
                text, feature = model.find(piece, present)
                limits = np.searchsorted(text, np.arange(len(piece) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(limits), pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([lists], names=["found"])

    toxic_rows = examples.mapInArrow(places, "found array<int>").toPandas()["found"]
    columns = np.concatenate([np.empty(0, np.int64), *toxic_rows]).astype(np.int64)
    matrix = materialize(texts.select("text").mapInArrow(places, "found array<int>"), "toxic-features")
    start = np.append(np.zeros(width), np.log(prior / (1 - prior)))
    places_of_toxic = np.repeat(np.arange(positives), toxic_rows.map(len).to_numpy()), columns, positives
    parameters = minimise(nonnegative_risk(places_of_toxic, _mean_loss(matrix, others, width), prior, width), start)
    return ToxicityModel(features, parameters[:-1], _balanced_bias(matrix, parameters, others, prior))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that a whole text is toxic; null texts score like empty ones."""
    cached = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not cached:
            cached.append(model.filter())
        out = []
        for _, piece in pieces(texts):
            row, feature = model.find(piece, cached[0])
            out.append(_sigmoid(np.bincount(row, model.weights[feature], len(piece)) + model.bias))
        return pa.array(np.concatenate([np.empty(0), *out]))

    return score(text)
