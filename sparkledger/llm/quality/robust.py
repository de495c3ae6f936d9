"""Minimum-covariance-determinant estimates for many groups at once, as aggregates and expressions.

The estimate is the mean and covariance of that share of a group's points whose covariance has the
least determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the
points nearest to the current estimate, estimate again from those, and the determinant cannot rise.
The steps start from two deterministic guesses, and the better end wins. A ridge keeps covariances
invertible where most points agree in a coordinate (Boudt and others, 2020).

A step is one aggregation of all points into thin shells of equal distance, so no group is ever
sorted or gathered, however large it is.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.common.frames import quoted_columns
from sparkledger.operators.lookups import first_per_key, lookup
from sparkledger.storage.scratch import IncrementalUnion, Scratch

logger = logging.getLogger(__name__)

# Estimates take some 300 bytes each. Up to this many are broadcast; more are joined by shuffle.
MAX_BROADCAST_ESTIMATES = 50_000

_SHELLS_PER_E_FOLD = 16
_CONVERGENCE_TOLERANCE = 0.01

# What tells one series of steps from another, and the log-determinant that it had before a step.
_SERIES_KEYS = ("group", "start", "previous")


class RobustFit:
    """Estimates for each `group` of `points`, whose `x` is an array of `dimensions` doubles.

    `ridge` is added to every variance, so coordinates should be in comparable units. Each start of
    each group takes steps until its own log-determinant stops falling. Any that are still moving
    after `max_steps` keep their last estimate, and are counted in `unsettled` and in a warning.
    """

    def __init__(
        self,
        points: DataFrame,
        dimensions: int,
        scratch: Scratch,
        support: float = 0.75,
        ridge: float = 1.0,
        max_steps: int = 30,
    ) -> None:
        self._axes = range(dimensions)
        self._support = support
        self._ridge = ridge
        self._cells = [(i, j) for i in self._axes for j in range(i + 1)]
        self._scratch = scratch
        settled = IncrementalUnion(scratch)
        moves = F.col("moves")
        starts = self._starts(points).withColumn("log_det", F.lit(math.inf))
        moving, self._count = scratch.keep_measured(starts, F.count("*"))
        for _ in range(max_steps):
            step = self._concentrated(points, moving)
            step = step.withColumn(
                "moves", F.col("previous") - F.col("log_det") >= _CONVERGENCE_TOLERANCE
            )
            step, self.unsettled = scratch.keep_measured(step, F.count_if(moves))
            settled.add(step.filter(~moves))
            moving = step.filter(moves)
            if not self.unsettled:
                break
        else:
            logger.warning(
                "%d estimates still move after %d steps", self.unsettled, max_steps
            )
        ends = settled.union().union(moving).drop("previous", "moves")
        self.estimates = scratch.keep(
            first_per_key(ends, "group", ["log_det", "start"])
        )

    def shrink_towards(self, group: str, even_size: float) -> None:
        """Blend every estimate with that of one group, and the more so the fewer points it has.

        The blend has the mean and covariance of a mixture of the two distributions. A group of
        `even_size` points has half of it, and its odds go with the square of its size.
        """
        moments = self.estimates.select("group", "size", *self._moments_of_estimate())
        if prior := moments.filter(F.col("group") == group).first():
            lent = 1 / (1 + F.pow(F.col("size") / even_size, 2))
            blend = {
                s: (1 - lent) * F.col(s) + lent * prior[s] for s in moments.columns[2:]
            }
            blended = self._estimate(
                moments.withColumns(blend), inflation=1.0, ridge=0.0
            )
            self.estimates = self._scratch.keep(blended)

    def with_distance(self, rows: DataFrame, group: Column, x: Column) -> DataFrame:
        """Add the squared Mahalanobis `distance` of each row's `x` from its group's estimate.

        It is null if the row's group had no points.
        """
        points = rows.select(F.struct(quoted_columns(rows.columns)), group, x).toDF(
            "row", "group", "x"
        )
        measured = self._measured(lookup(points, self._small(self.estimates), "group"))
        extended = F.col("row").withField("distance", F.col("distance"))
        return measured.select(extended.alias("row")).select("row.*")

    def _small(self, estimates: DataFrame) -> DataFrame:
        return (
            F.broadcast(estimates)
            if self._count <= MAX_BROADCAST_ESTIMATES
            else estimates
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """The plain mean and covariance, and a sphere around the coordinates' medians."""
        moments = self._moments(points, "group", F.lit(0).alias("start"))
        plain = self._estimate(moments, inflation=1.0, ridge=self._ridge)

        values = points.select("group", F.posexplode("x").alias("axis", "value"))
        counts = values.groupBy(
            "group", "axis", F.round("value", 1).alias("value")
        ).count()
        axis = Window.partitionBy("group", "axis")
        past_half = 2 * F.sum("count").over(axis.orderBy("value")) >= F.sum(
            "count"
        ).over(axis)
        upper = counts.withColumn("upper", past_half).filter("upper").groupBy("group")
        medians = [
            F.min(F.when(F.col("axis") == i, F.col("value"))) for i in self._axes
        ]
        sphere = {
            "start": F.lit(1),
            "factor": F.lit([float(i == j) for i, j in self._cells]),
        }
        central = upper.agg(F.array(*medians).alias("centre")).withColumns(sphere)
        return plain.unionByName(central, allowMissingColumns=True)

    def _concentrated(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        earlier = estimates.withColumn("previous", F.col("log_det"))
        current = self._small(earlier.select(*_SERIES_KEYS, "centre", "factor"))
        shell = F.floor(_SHELLS_PER_E_FOLD * F.log(F.col("distance") + 1e-3)).alias(
            "shell"
        )
        shells = self._moments(
            self._measured(points.join(current, "group")), *_SERIES_KEYS, shell
        )

        # The shell in which the support is reached counts in part.
        whole = Window.partitionBy(*_SERIES_KEYS)
        n = F.col("n")
        size = F.sum(n).over(whole)
        within = F.sum(n).over(whole.orderBy("shell")) - n
        part = F.greatest(
            F.least((self._support * size - within) / n, F.lit(1.0)), F.lit(0.0)
        )
        sums = shells.drop(*_SERIES_KEYS, "shell").columns
        nearest = shells.withColumn("part", part).groupBy(*_SERIES_KEYS)
        moments = nearest.agg(
            F.sum(n).alias("size"),
            *[F.sum(F.col("part") * F.col(s)).alias(s) for s in sums],
        )
        # The nearest points of a normal distribution vary less than all of them, by a known factor.
        edge = chi_square_quantile(self._support, len(self._axes))
        inflation = self._support / chi_square_cdf(edge, len(self._axes) + 2)
        return self._estimate(moments, inflation, self._ridge)

    def _moments(self, points: DataFrame, *keys: Column | str) -> DataFrame:
        x = F.col("x")
        return points.groupBy(*keys).agg(
            F.count("*").alias("n"),
            *[F.sum(x[i]).alias(f"sum_{i}") for i in self._axes],
            *[F.sum(x[i] * x[j]).alias(f"sum_{i}_{j}") for i, j in self._cells],
        )

    def _moments_of_estimate(self) -> list[Column]:
        """The moments, per point, of the distribution that a `centre` and `factor` describe."""
        factor = {cell: f"factor[{place}]" for place, cell in enumerate(self._cells)}
        moments = {"n": "1D", **{f"sum_{i}": f"centre[{i}]" for i in self._axes}}
        for i, j in self._cells:
            covariance = " + ".join(
                f"{factor[i, k]} * {factor[j, k]}" for k in range(j + 1)
            )
            moments[f"sum_{i}_{j}"] = f"{covariance} + centre[{i}] * centre[{j}]"
        return [F.expr(moment).alias(name) for name, moment in moments.items()]

    def _estimate(
        self, moments: DataFrame, inflation: float, ridge: float
    ) -> DataFrame:
        """The `centre`, the covariance's Cholesky `factor` row by row, and its `log_det`."""
        mean = [F.col(f"sum_{i}") / F.col("n") for i in self._axes]
        factor = {(i, j): F.col(f"factor_{i}_{j}") for i, j in self._cells}

        def unexplained(i: int, j: int) -> Column:
            covariance = inflation * (
                F.col(f"sum_{i}_{j}") / F.col("n") - mean[i] * mean[j]
            )
            return covariance - _sum(factor[i, k] * factor[j, k] for k in range(j))

        for j in self._axes:
            pivot = F.sqrt(F.greatest(unexplained(j, j), F.lit(0.0)) + ridge)
            below = {
                f"factor_{i}_{j}": unexplained(i, j) / pivot
                for i in self._axes[j + 1 :]
            }
            moments = moments.withColumns({f"factor_{j}_{j}": pivot, **below})
        return moments.select(
            *[name for name in (*_SERIES_KEYS, "size") if name in moments.columns],
            F.array(*mean).alias("centre"),
            F.array(*factor.values()).alias("factor"),
            (2 * _sum(F.log(factor[i, i]) for i in self._axes)).alias("log_det"),
        )

    def _measured(self, points: DataFrame) -> DataFrame:
        """Add `distance` to points that have their estimate, by forward substitution."""
        factor = {cell: f"factor[{place}]" for place, cell in enumerate(self._cells)}
        for i in self._axes:
            known = "".join(f" - {factor[i, j]} * z_{j}" for j in range(i))
            whitened = F.expr(f"(x[{i}] - centre[{i}]{known}) / {factor[i, i]}")
            points = points.withColumn(f"z_{i}", whitened)
        squares = " + ".join(f"z_{i} * z_{i}" for i in self._axes)
        return points.withColumn("distance", F.expr(squares))


def chi_square_cdf(value: float, freedom: int) -> float:
    """By the power series of the lower incomplete gamma function."""
    shape, half = freedom / 2, value / 2
    powers = (shape + term for term in range(100 + 2 * int(value)))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(chance: float, freedom: int) -> float:
    low, high = 0.0, 100.0 + 10 * freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, freedom) < chance
            else (low, middle)
        )
    return high


def _sum(terms: Iterable[Column]) -> Column:
    return reduce(add, terms, F.lit(0.0))
