"""Feature scaling and category indexing for batches of rows, using NumPy inside Spark tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ArrowFeatureEncoder:
    """Encodes Arrow columns as NumPy arrays shaped (feature, row)."""

    def __init__(
        self,
        means: Sequence[float],
        deviations: Sequence[float],
        categories: Sequence[Sequence[str | None]],
    ):
        self.means = means
        self.deviations = deviations
        self.categories = categories
        self.category_counts = [len(values) for values in categories]

    def read(
        self, columns: Sequence[pa.Array], null_is_unknown: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unscaled numeric features (NaN for null) and category codes. Unknown values get the last code + 1."""
        numeric = np.array(
            [col.to_numpy(zero_copy_only=False) for col in columns[: len(self.means)]],
            dtype=float,
        )
        codes = [
            pc.index_in(col, pa.array(values, col.type), skip_nulls=null_is_unknown)
            .fill_null(len(values))
            .to_numpy()
            for col, values in zip(columns[len(self.means) :], self.categories)
        ]
        return numeric, np.array(
            codes, dtype=np.min_scalar_type(max(self.category_counts))
        )

    def scaled(self, numeric: np.ndarray) -> np.ndarray:
        standardized = np.zeros(numeric.shape)
        for output, values, mean, stddev in zip(
            standardized, numeric, self.means, self.deviations
        ):
            if stddev:
                np.divide(values - mean, stddev, out=output)
        return standardized
