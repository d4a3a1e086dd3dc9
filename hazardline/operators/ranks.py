"""Exact order statistics for groups of any size.

Spark's exact percentile keeps a group's distinct values in one task's memory. This module uses iterative histogram
refinement instead: each pass counts the values in at most ``BINS`` bins, finds the bin containing the target rank
and narrows the search to it. Counts are aggregated map-side, so a huge group costs no more than many small ones.
Sensor values take two passes; a trillion distinct values take about four. Rows are weighted by their ``copies``
column, if present.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.functions.tallies import with_copies
from hazardline.operators.lookups import broadcast_if_small

BINS = 4096

_SEARCH_STATE_FIELDS = ("total", "size", "low", "high", "rank", "beyond")


def locate_rank(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rank_expr: str,
    expected: tuple[float, float],
    within: int = 1,
) -> DataFrame:
    """Return a lookup table with a narrow range around the value at a given rank, for each group and double column.

    Null and NaN values and null keys are skipped. ``df`` is read once per pass. ``rank_expr`` is a SQL expression
    for the 1-based rank in terms of the value count, ``total``. ``expected`` is a hint for the range of the
    results: a wrong hint costs an extra pass but does not affect correctness.

    Each column produces ``<column>_total`` and so on. Of the group's ``total`` values, ``size`` lie between ``low``
    and ``high``: at most ``within``, unless all are equal. ``rank`` is the target value's rank in that range, and
    ``beyond`` is the smallest value above it. All fields are null if no value has the requested rank.
    """
    keys = list(keys)
    df = with_copies(df).dropna(subset=keys).selectExpr(*keys, *columns, "copies")
    search_state = _build_initial_histograms(df, keys, columns, rank_expr, expected)
    needs_refinement = " OR ".join(
        f"({name}_size > {within} AND {name}_low < {name}_high)" for name in columns
    )
    while not search_state.filter(needs_refinement).isEmpty():
        search_state = _refine_histograms(df, keys, columns, search_state)
    return search_state


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantile: float,
    expected: tuple[float, float],
) -> DataFrame:
    """Return a lookup table with each column's quantile per group, interpolated between the two nearest values."""
    rank_bounds = locate_rank(
        df, keys, columns, f"floor({quantile}D * (total - 1)) + 1", expected
    )
    return rank_bounds.selectExpr(
        *keys, *(f"{_interpolation_expr(name, quantile)} AS {name}" for name in columns)
    )


def _interpolation_expr(name: str, quantile: float) -> str:
    lower = f"{name}_high"
    upper = f"IF({name}_rank < {name}_size, {name}_high, {name}_beyond)"
    weight = f"(({quantile}D * ({name}_total - 1)) % 1)"
    return f"IF({weight} = 0 OR {lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"


def _build_initial_histograms(
    df: DataFrame,
    keys: list[str],
    columns: Sequence[str],
    rank_expr: str,
    expected: tuple[float, float],
) -> DataFrame:
    """Run the first pass over all values. Those outside the expected range go into underflow and overflow bins."""
    values = df.unpivot([*keys, "copies"], list(columns), "name", "value").dropna(
        subset="value"
    )
    bins = _build_histograms(values, keys, f"{expected[0]}D", f"{expected[1]}D")
    initial_state = bins.selectExpr(
        "*", "counted AS total", "double(NULL) AS beyond"
    ).selectExpr("*", f"{rank_expr} AS rank")
    return _narrow_search_ranges(initial_state, keys, columns)


def _refine_histograms(
    df: DataFrame, keys: list[str], columns: Sequence[str], search_state: DataFrame
) -> DataFrame:
    """Re-bin the values in each search range to narrow it. A converged search only confirms its result."""
    if keys:
        df = df.join(search_state, keys)
    else:
        df = df.withColumns(
            {
                name: F.lit(value)
                for name, value in search_state.first().asDict().items()
            }
        )
    struct_exprs = [
        f"struct('{name}' AS name, {name} AS value, {', '.join(f'{name}_{field} AS {field}' for field in _SEARCH_STATE_FIELDS)})"
        for name in columns
    ]
    values = (
        df.filter(
            " OR ".join(
                f"({name} >= {name}_low AND {name} <= {name}_high)" for name in columns
            )
        )
        .selectExpr(*keys, "copies", f"inline(array({', '.join(struct_exprs)}))")
        .filter("value >= low AND value <= high")
    )
    return _narrow_search_ranges(
        _build_histograms(
            values, keys, "low", "high", carried=["total", "rank", "beyond"]
        ),
        keys,
        columns,
    )


def _build_histograms(
    values: DataFrame, keys: list[str], low: str, high: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Build equal-width bins from ``low`` to ``high`` with cumulative counts. Infinities get their own bins."""
    finite_bin = f"floor(least(greatest(try_divide(value - ({low}), {high} - ({low})) * {BINS}, -1D), {BINS}D))"
    bin_number = f"IF(abs(value) = double('inf'), bigint(signum(value)) * {2 * BINS}, {finite_bin}) AS bin"
    bins = values.groupBy(*keys, "name", *carried, F.expr(bin_number)).agg(
        F.expr("sum(copies) AS size"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    window_spec = f"PARTITION BY {', '.join([*keys, 'name'])} ORDER BY bin"
    return (bins.repartition(*keys) if keys else bins).selectExpr(
        "*",
        f"sum(size) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - size AS below",
        f"sum(size) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS counted",
        f"lead(low) OVER ({window_spec}) AS next_low",
    )


def _narrow_search_ranges(
    bins: DataFrame, keys: list[str], columns: Sequence[str]
) -> DataFrame:
    """Narrow each search to the bin containing its target rank, and pivot the results to one row per group."""
    target_bins = bins.filter("rank > below AND rank <= below + size").selectExpr(
        *keys,
        "name",
        "total",
        "size",
        "low",
        "high",
        "rank - below AS rank",
        "coalesce(next_low, beyond) AS beyond",
    )
    pivot_exprs = [
        f"max(IF(name = '{name}', {field}, NULL)) AS {name}_{field}"
        for name in columns
        for field in _SEARCH_STATE_FIELDS
    ]
    pivoted_df = target_bins.groupBy(*keys).agg(
        F.expr(f"struct({', '.join(pivot_exprs)}) AS states")
    )
    return broadcast_if_small(pivoted_df.selectExpr(*keys, "states.*"))
