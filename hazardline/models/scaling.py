"""Standardization of numeric columns to zero mean and unit variance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.functions.tallies import mean, with_copies


@dataclass(frozen=True)
class Scaling:
    """Per-column mean and population standard deviation. A constant column has deviation 0 and scales to 0."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit on the given columns, which must not contain nulls. Rows are weighted by ``copies`` if present."""
        df = with_copies(df)
        means = (
            df.selectExpr(
                *(f"coalesce({mean(name)}, 0D) AS {name}" for name in columns)
            )
            .first()
            .asDict()
        )
        # Rounding error in the mean would give a constant column a tiny variance, so compare min and max explicitly.
        variances = {
            name: mean(f"pow({name} - double('{column_mean!r}'), 2)")
            for name, column_mean in means.items()
        }
        stddevs = [
            f"IF(min({name}) < max({name}), sqrt({variances[name]}), 0D) AS {name}"
            for name in columns
        ]
        return cls(means, df.selectExpr(*stddevs).first().asDict())

    @classmethod
    def without_each(
        cls, df: DataFrame, columns: Sequence[str], group_key: str
    ) -> dict[int, "Scaling"]:
        """Fit all leave-one-group-out scalings in a single pass. Assumes few groups and unweighted rows."""
        moments = "struct(count(*) AS size, avg({0}) AS mean, var_pop({0}) AS var, array(min({0}), max({0})) AS ends)"
        groups = (
            df.groupBy(group_key)
            .agg(*(F.expr(moments.format(name)).alias(name) for name in columns))
            .collect()
        )

        def merge_moments(group_stats: list) -> tuple[float, float]:
            count = max(1, sum(stats.size for stats in group_stats))
            pooled_mean = sum(stats.size * stats.mean for stats in group_stats) / count
            sum_squares = sum(
                stats.size
                * (stats.var + (stats.mean - pooled_mean) * (stats.mean - pooled_mean))
                for stats in group_stats
            )
            return pooled_mean, (
                math.sqrt(sum_squares / count)
                if len({bound for stats in group_stats for bound in stats.ends}) > 1
                else 0.0
            )

        scalings = {}
        for held_out in groups:
            other_groups = sorted(group for group in groups if group is not held_out)
            means, stddevs = zip(
                *(
                    merge_moments([group[name] for group in other_groups])
                    for name in columns
                )
            )
            scalings[held_out[group_key]] = cls(
                dict(zip(columns, means)), dict(zip(columns, stddevs))
            )
        return scalings

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression that standardizes each column."""
        return {
            name: (
                f"({name} - double('{self.means[name]!r}')) / double('{stddev!r}')"
                if stddev
                else "0D"
            )
            for name, stddev in self.deviations.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardized values."""
        scaled = self.expressions()
        return df.selectExpr(
            *(
                f"{scaled[name]} AS {name}" if name in scaled else name
                for name in df.columns
            )
        )
