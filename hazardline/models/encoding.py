"""Feature encoding for the classifiers: ten scaled numeric features and seven categorical features."""

from collections import Counter
from collections.abc import Collection
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hazardline.functions.rules import FLAGS
from hazardline.functions.tallies import with_copies
from hazardline.functions.values import drop_missing_numbers
from hazardline.models.feature_arrays import ArrowFeatureEncoder
from hazardline.models.scaling import Scaling
from hazardline.schemas import MEASURES
from hazardline.session import run_concurrently
from hazardline.sources import files

NUMERIC_FEATURES = (*MEASURES, "fault_history_count", *FLAGS)
CATEGORICAL_FEATURES = (
    "zone_id",
    "machine_status",
    "ppe_status",
    "risk_zone",
    "entry_status",
    "maintenance_status",
    "permit_status",
)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
LABEL = "risk_label"

# Columns of a training example. Including the timestamp lets duplicates be counted within the join's partitioning.
EXAMPLE_COLUMNS = ("reading_id", "ping_id", "ts", LABEL, *FEATURES)


def filter_labelled_examples(dataset: DataFrame) -> DataFrame:
    """Return the rows usable for training: those with a label and all five measures."""
    return drop_missing_numbers(dataset.filter(f"{LABEL} IS NOT NULL"), *MEASURES)


def feature_columns() -> list[Column]:
    """Return the input columns for ``ArrowFeatureEncoder``. Invalid UTF-8 is replaced, as in the fitted categories."""
    categorical_cols = (
        F.make_valid_utf8(F.col(name).cast("string")).alias(name)
        for name in CATEGORICAL_FEATURES
    )
    return [*map(F.col, NUMERIC_FEATURES), *categorical_cols]


def class_weights(examples: DataFrame) -> DataFrame:
    """Return each label's index, example count and balanced class weight."""
    return (
        with_copies(examples)
        .groupBy(LABEL)
        .agg(F.expr("sum(copies) AS examples"))
        .selectExpr(
            LABEL,
            f"row_number() OVER (ORDER BY {LABEL}) - 1 AS label_index",
            "examples",
            "sum(examples) OVER () / (count(*) OVER () * examples) AS weight",
        )
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Scaling parameters, categories and label counts fitted on the training examples.

    Categories and labels are sorted by code point, nulls last. Values unseen in training map to no category.
    """

    scaling: Scaling
    categories: dict[str, list[str | None]]
    label_counts: dict[str, int]

    @classmethod
    def fit(cls, examples: DataFrame, label: str = LABEL) -> "FeatureEncoding":
        counts_df = _value_counts(examples, label)
        scaling, count_rows = run_concurrently(
            examples.sparkSession,
            lambda: Scaling.fit(examples, NUMERIC_FEATURES),
            counts_df.collect,
        )
        return cls._of(scaling, count_rows)

    @classmethod
    def without_each(
        cls, examples: DataFrame, key: str
    ) -> dict[int, "FeatureEncoding"]:
        """Fit a leave-one-group-out encoding for each value of ``key``. Intended for a small number of groups."""
        scalings, count_rows = run_concurrently(
            examples.sparkSession,
            lambda: Scaling.without_each(examples, NUMERIC_FEATURES, key),
            _value_counts(examples, LABEL, key).collect,
        )
        return {
            group: cls._of(scaling, [row for row in count_rows if row[key] != group])
            for group, scaling in scalings.items()
        }

    @classmethod
    def covering(cls, encodings: Collection["FeatureEncoding"]) -> "FeatureEncoding":
        """Return an encoding with identity scaling and the union of the given encodings' categories and labels."""
        identity = Scaling(
            dict.fromkeys(NUMERIC_FEATURES, 0.0), dict.fromkeys(NUMERIC_FEATURES, 1.0)
        )
        categories = {
            name: sorted(
                {value for enc in encodings for value in enc.categories[name]},
                key=_nulls_last_key,
            )
            for name in CATEGORICAL_FEATURES
        }
        return cls(
            identity,
            categories,
            dict.fromkeys(
                sorted({label for enc in encodings for label in enc.labels}), 0
            ),
        )

    @classmethod
    def _of(cls, scaling: Scaling, count_rows: list[Row]) -> "FeatureEncoding":
        counts = [Counter() for _ in (*CATEGORICAL_FEATURES, LABEL)]
        for row in sorted(count_rows, key=lambda row: _nulls_last_key(row.col)):
            counts[row.pos][row.col] += row["count"]
        return cls(
            scaling,
            dict(zip(CATEGORICAL_FEATURES, map(list, counts))),
            dict(counts[-1]),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureEncoding":
        saved = files.read_json(spark, f"{folder}/encoding.json")
        return cls(
            Scaling(**saved["scaling"]), saved["categories"], saved["label_counts"]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/encoding.json", asdict(self))

    @property
    def labels(self) -> list[str]:
        return list(self.label_counts)

    @property
    def example_count(self) -> int:
        return sum(self.label_counts.values())

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return len(NUMERIC_FEATURES) + sum(map(len, self.categories.values()))

    @property
    def label_weights(self) -> list[float]:
        """Balanced class weights in label order, giving every label the same total weight."""
        return [
            self.example_count / (len(self.labels) * count)
            for count in self.label_counts.values()
        ]

    @property
    def arrays(self) -> ArrowFeatureEncoder:
        """An equivalent Arrow encoder for use inside Spark tasks."""
        means = [self.scaling.means[name] for name in NUMERIC_FEATURES]
        stddevs = [self.scaling.deviations[name] for name in NUMERIC_FEATURES]
        return ArrowFeatureEncoder(
            means, stddevs, [self.categories[name] for name in CATEGORICAL_FEATURES]
        )

    def label_index(self, label: str = LABEL) -> Column:
        return (
            F.array_position(F.lit(self.labels).cast("array<string>"), F.col(label)) - 1
        ).cast("int")

    def balanced_weight(self, label: str = LABEL) -> Column:
        return F.get(F.lit(self.label_weights), self.label_index(label))

    def encode(self, df: DataFrame, null_is_unknown: bool = False) -> DataFrame:
        """Add ``scaled`` (the scaled numeric features) and ``codes`` (category indices, null for unknown values)."""
        indexed_df, codes = df, []
        for name, values in self.categories.items():
            vocabulary = [value for value in values if value is not None]
            code = F.when(
                F.isnull(name),
                len(vocabulary) if None in values and not null_is_unknown else None,
            )
            if vocabulary:
                indexer = StringIndexerModel.from_labels(
                    vocabulary, name, f"_index_{name}", handleInvalid="keep"
                )
                indexed_df = indexer.transform(indexed_df)
                index = F.col(f"_index_{name}")
                code = code.when(index < len(vocabulary), index)
            codes.append(code.cast("int"))
        scaled = F.expr(
            f"array({', '.join(self.scaling.expressions().values())}) AS scaled"
        )
        return indexed_df.select(*df.columns, scaled, F.array(*codes).alias("codes"))

    def with_slots(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``slots``, the row's active indices in the concatenated one-hot vectors, and ``slot_count``."""
        *offsets, slot_count = accumulate(map(len, self.categories.values()), initial=0)
        slots = ", ".join(f"codes[{i}] + {offset}" for i, offset in enumerate(offsets))
        return encoded_df.selectExpr(
            "*",
            f"array_compact(array({slots})) AS slots",
            f"{slot_count} AS slot_count",
        )

    def with_vector(self, encoded_df: DataFrame) -> DataFrame:
        """Add the MLlib ``features`` vector: scaled numeric features followed by one-hot encoded categories."""
        metadata = {"ml_attr": {"num_attrs": len(NUMERIC_FEATURES)}}
        codes = [
            F.expr(f"double(coalesce(codes[{i}], {len(values)}))").alias(
                f"_code_{name}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}},
            )
            for i, (name, values) in enumerate(self.categories.items())
        ]
        df = encoded_df.select(
            "*",
            array_to_vector(F.col("scaled")).alias("_numbers", metadata=metadata),
            *codes,
        )
        one_hot_cols = {f"_code_{name}": f"_hot_{name}" for name in self.categories}
        # The encoder drops each column's last code, which is reserved for unknown values.
        encoder = OneHotEncoder(
            inputCols=list(one_hot_cols),
            outputCols=list(one_hot_cols.values()),
            dropLast=True,
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", *one_hot_cols.values()], outputCol="features"
        )
        return assembler.transform(encoder.fit(df).transform(df)).select(
            *encoded_df.columns, "features"
        )


def _value_counts(examples: DataFrame, label: str, *keys: str) -> DataFrame:
    """Count occurrences of each value ``col`` in the categorical column at index ``pos``. The label comes last."""
    exploded_df = examples.select(
        *keys, F.posexplode(F.array(*CATEGORICAL_FEATURES, label))
    )
    return exploded_df.groupBy(*keys, "pos", "col").count()


def _nulls_last_key(value: str | None) -> tuple:
    return value is None, value
