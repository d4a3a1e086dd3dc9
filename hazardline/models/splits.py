"""Train/test splits that hold out 25% of labelled rows by default. Sampling is hash-based, so it is reproducible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardline.models.encoding import LABEL
from hazardline.operators.lookups import broadcast_if_small, materialize
from hazardline.operators.ordering import count_duplicates, explode_duplicates
from hazardline.operators.ranks import locate_rank

SEED = 42
TEST_FRACTION = 0.25

# Composite key that uniquely identifies an example in a split.
EXAMPLE_KEY_COLUMNS = ["reading_id", "ping_id", "copy_no"]

_BORDER_ROWS = 100_000


def random_draw(columns: list[str], seed: int = SEED) -> Column:
    """Return a pseudo-random value in [0, 1) that depends only on the seed and the given columns."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}, {', '.join(columns)}), 11) / {2**53}D"
    )


def exact_stratified_split(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split`` column, assigning exactly ``test_fraction`` of each label to test, rounded half up.

    Each example gets a pseudo-random ``draw``, and the lowest draws form the test set. To avoid a full sort, a rank
    search finds the rows near each label's cutoff, and only those are sorted. Duplicates are distinguished by
    ``copy_no``. The result reads from a materialized copy of the examples, so it is cheap to reuse.
    """
    draws_df = explode_duplicates(materialize(count_duplicates(examples))).withColumn(
        "draw", random_draw(EXAMPLE_KEY_COLUMNS, seed)
    )
    test_count = f"floor(total * {test_fraction}D + 0.5D)"
    bounds_df = locate_rank(
        draws_df,
        [LABEL],
        ["draw"],
        test_count,
        expected=(0.0, 1.0),
        within=_BORDER_ROWS,
    )
    sort_key = f"struct(draw, {', '.join(EXAMPLE_KEY_COLUMNS)})"
    cutoffs_df = (
        draws_df.join(bounds_df, LABEL)
        .filter("draw >= draw_low AND draw <= draw_high")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {LABEL} ORDER BY {sort_key}) AS border_no",
        )
        .filter("border_no = draw_rank")
        .selectExpr(LABEL, f"{sort_key} AS last_test_row")
    )
    return draws_df.join(broadcast_if_small(cutoffs_df), LABEL, "left").selectExpr(
        *examples.columns,
        "copy_no",
        f"IF({sort_key} <= last_test_row, 'test', 'train') AS split",
    )


def split_by_id_hash(
    readings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Deduplicate labelled readings and assign ``split`` by ID hash, so new readings never change past assignments."""
    split_col = F.when(
        random_draw(["reading_id"], seed) < test_fraction, "test"
    ).otherwise("train")
    labelled_df = readings.filter(f"{LABEL} IS NOT NULL").select(
        "reading_id", "ts", "zone_id", LABEL
    )
    return labelled_df.distinct().withColumn("split", split_col)
