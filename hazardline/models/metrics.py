"""Classification metrics computed from counts of (actual, predicted) label pairs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.functions.tallies import with_copies
from hazardline.operators.lookups import materialize_adaptive
from hazardline.schemas import LEVELS

METRICS = ("precision", "recall", "f1_score")


@dataclass(frozen=True, eq=False)
class Outcomes:
    """Row counts per ``actual`` and ``predicted`` label. Metrics with a zero denominator evaluate to 0."""

    counts: DataFrame
    labels: Sequence[str]

    @classmethod
    def count(
        cls, df: DataFrame, actual: str, predicted: str, labels: Sequence[str] = LEVELS
    ) -> "Outcomes":
        """Count label pairs in a single pass. The given labels are reported even if absent from the data."""
        pairs = with_copies(df).selectExpr(
            f"{actual} AS actual", f"{predicted} AS predicted", "copies"
        )
        return cls(
            materialize_adaptive(
                pairs.groupBy("actual", "predicted").agg(F.expr("sum(copies) AS size"))
            ),
            labels,
        )

    def by_label(self) -> DataFrame:
        """Return the support, counts per predicted level, and metrics for each ``risk_label``."""
        single_row_df = self.counts.sparkSession.range(1, numPartitions=1)
        labels_df = single_row_df.select(
            F.explode(F.lit(list(self.labels))).alias("risk_label")
        )
        exploded_df = self.counts.selectExpr(
            "*", "explode(array_distinct(array(actual, predicted))) AS risk_label"
        )
        conditions = {
            "support": "actual = risk_label",
            **{
                level.lower(): f"actual = risk_label AND predicted = '{level}'"
                for level in LEVELS
            },
            "claimed": "predicted = risk_label",
            "correct": "actual = predicted",
        }
        return (
            exploded_df.unionByName(labels_df, allowMissingColumns=True)
            .groupBy("risk_label")
            .agg(
                *(
                    F.expr(f"sum(IF({condition}, size, 0)) AS {name}")
                    for name, condition in conditions.items()
                )
            )
            .selectExpr(
                "* EXCEPT (claimed)",
                f"{_safe_divide('correct', 'claimed')} AS precision",
                f"{_safe_divide('correct', 'support')} AS recall",
                f"{_safe_divide('2 * correct', 'claimed + support')} AS f1_score",
            )
        )

    def confusion_matrix(self) -> DataFrame:
        """Return the confusion matrix, with true labels as rows and predicted levels as columns."""
        return self.by_label().select(
            "risk_label", *(level.lower() for level in LEVELS)
        )

    def report(self) -> DataFrame:
        """Return a classification report: per-label metrics and support, plus accuracy, macro avg and weighted avg."""
        metrics_df = self.by_label()
        averages = {
            "accuracy": [_safe_divide("sum(correct)", "sum(support)")] * len(METRICS),
            "macro avg": [f"avg({name})" for name in METRICS],
            "weighted avg": [
                _safe_divide(f"sum({name} * support)", "sum(support)")
                for name in METRICS
            ],
        }
        structs = ", ".join(
            f"struct('{entry}', {', '.join(exprs)}, sum(support))"
            for entry, exprs in averages.items()
        )
        summary_df = metrics_df.selectExpr(f"array({structs}) AS entries").selectExpr(
            "inline(entries)"
        )
        return metrics_df.selectExpr("risk_label AS entry", *METRICS, "support").union(
            summary_df
        )


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
