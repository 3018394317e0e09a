"""Logistic regression fitted and applied with plain column expressions.

Each Newton step is one aggregate over the rows: the sums of the gradient and of
the second derivatives, a few dozen numbers for a dozen features. Only those
reach the driver, and only coefficients go back, as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.ratios import ratio


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients of the raw features; the first is the constant."""

    features: tuple[str, ...]
    weights: tuple[float, ...]

    def probability(self) -> Column:
        total = F.lit(self.weights[0])
        for name, weight in zip(self.features, self.weights[1:]):
            total = total + F.col(name) * F.lit(weight)
        return 1 / (1 + F.exp(-total))


def fit(rows: DataFrame, features: tuple[str, ...], label: str, penalty: float = 0.01, steps: int = 25,
        tolerance: float = 1e-8) -> LogisticModel:
    """Fit ``label`` (0 or 1) to the features, which must not be null.

    Minimises the mean log loss plus ``penalty`` / 2 times the squared weights of the
    features scaled to unit variance. Features that never vary get no weight. The
    rows are read once per step, so pass a stored or cached table.
    """
    figures = rows.agg(F.count(F.lit(1)), *(F.avg(f) for f in features), *(F.stddev_pop(f) for f in features)).first()
    count, size = figures[0], len(features)
    if not count:
        raise ValueError("no rows to fit")
    mean, spread = np.array(figures[1:size + 1], float), np.array(figures[size + 1:], float)
    varies = [i for i in range(size) if spread[i] > 0]
    x = [F.lit(1.0), *((F.col(features[i]) - float(mean[i])) / float(spread[i]) for i in varies)]
    scaled = rows.select(F.col(label).cast("double").alias("y"), *(c.alias(f"x{i}") for i, c in enumerate(x)))
    names = [f"x{i}" for i in range(len(x))]
    weights, shrink = np.zeros(len(x)), np.array([0.0] + [penalty] * len(varies))
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    for _ in range(steps):
        guess = LogisticModel(tuple(names[1:]), tuple(weights.tolist())).probability()
        sums = scaled.withColumn("p", guess).withColumn("v", F.col("p") * (1 - F.col("p"))).agg(
            *(F.sum((F.col("p") - F.col("y")) * F.col(n)) for n in names),
            *(F.sum(F.col("v") * F.col(names[i]) * F.col(names[j])) for i, j in pairs)).first()
        slope = np.array(sums[:len(x)]) / count + shrink * weights
        bend = np.diag(shrink + 1e-9)
        for (i, j), value in zip(pairs, sums[len(x):]):
            bend[i, j] += value / count
            bend[j, i] = bend[i, j]
        step = np.linalg.solve(bend, slope)
        weights = weights - step
        if np.abs(step).max() < tolerance:
            break
    raw = np.zeros(size)
    raw[varies] = weights[1:] / spread[varies]
    return LogisticModel(tuple(features), (float(weights[0] - (raw * mean).sum()), *raw.tolist()))


def area_under_curve(rows: DataFrame, score: Column, label: str, digits: int = 4) -> float | None:
    """Chance that a row labelled 1 scores above one labelled 0, with scores rounded; None without both."""
    bins = rows.groupBy(F.round(score, digits).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    # At most 10**digits + 1 rows.
    below = F.coalesce(F.sum("zeros").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = F.sum(F.col("ones") * (F.col("below") + F.col("zeros") / 2))
    return bins.withColumn("below", below).agg(ratio(won, F.sum("ones").cast("double") * F.sum("zeros"))).first()[0]
