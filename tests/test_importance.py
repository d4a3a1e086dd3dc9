"""Tests for the computational cost of permutation feature importance."""

import numpy as np

from hazardline.functions.rules import with_flags
from hazardline.models import validation
from hazardline.models.classifiers import LogisticModel
from hazardline.models.encoding import CATEGORICAL_FEATURES, FeatureEncoding
from hazardline.models.regression import Regression
from tests.support import collect_tuples


def test_rescores_only_rows_changed_by_permutation(spark, monkeypatch):
    # Synthetic rows in which gas_level is the only feature that varies.
    column_exprs = {
        name: "'OK'" if name in CATEGORICAL_FEATURES else "1D"
        for name in validation.PERMUTED_FEATURES
    }
    column_exprs |= {
        "gas_level": "double(id)",
        "risk_label": "IF(id < 50, 'Low', 'High')",
    }
    column_exprs |= {"reading_id": "id", "ping_id": "id", "copy_no": "1L"}
    df = with_flags(
        spark.range(0, 100, 1, 1).selectExpr(
            *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        )
    )
    encoding = FeatureEncoding.fit(df)
    scored_row_count = spark.sparkContext.accumulator(0)
    coefficients = np.zeros((2, encoding.width + 1))
    coefficients[0, validation.FEATURES.index("gas_level")] = 1
    model = Regression(coefficients, encoding.arrays.category_counts)
    score = model.chances()

    def score_spy(scaled_features, category_codes):
        scored_row_count.add(scaled_features.shape[1])
        return score(scaled_features, category_codes)

    monkeypatch.setattr(LogisticModel, "scorer", lambda _: score_spy)
    importance_df = validation.permutation_importance(
        LogisticModel(encoding, [model]), df
    )
    importance = dict(collect_tuples(importance_df.select("feature", "importance")))
    assert importance.pop("gas_level") > 0.3 and list(importance.values()) == [0] * 12
    assert scored_row_count.value == 2 * 100
