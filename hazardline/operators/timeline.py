"""Per-key time series operators: as-of lookups, rolling sums and state periods.

A plant has few zones, so a window partitioned by zone would put a large fraction of the table in one task. These
operators split each key's history into time buckets. Row-level windows stay within a bucket, and windows over a
whole key read one summary row per bucket, so their size grows with the time span rather than the data volume.

Inputs have a timestamp column ``ts``. Rows with a null key or timestamp are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardline.functions.clock import time_bucket_index
from hazardline.operators.lookups import prefilter_by_keys

TIME_BUCKET_MINUTES = 10


def get_latest_event_asof(
    events: DataFrame, query_times: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Return the latest event at or before each distinct key and ``ts`` in ``query_times``, with no lookback limit.

    The ``event`` column is a struct of the event's ``ts`` and ID, or null. Ties are broken by the highest ID.
    """
    events = _with_time_bucket(events.select(key, "ts", id_column), key)
    query_times = _with_time_bucket(query_times.select(key, "ts"), key).withColumn(
        id_column, F.lit(None)
    )
    event_expr = f"IF({id_column} IS NULL, NULL, struct(ts, {id_column}))"

    latest_in_bucket = (
        prefilter_by_keys(events, query_times, [key, "slice"])
        .unionByName(query_times)
        .groupBy(key, "slice", "ts")
        .agg(
            F.expr(f"max({id_column}) AS {id_column}"),
            F.expr(f"bool_or({id_column} IS NULL) AS asked"),
        )
        .selectExpr(
            "*",
            f"max({event_expr}) OVER (PARTITION BY {key}, slice ORDER BY ts ROWS UNBOUNDED PRECEDING) AS near",
        )
        .filter("asked")
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_before_bucket = (
        events.unionByName(query_times)
        .groupBy("slice", key)
        .agg(
            F.expr(f"max({event_expr}) AS closing"),
            F.expr(f"bool_or({id_column} IS NULL) AS asked"),
        )
        .withColumn("far", F.max("closing").over(preceding_window))
        .filter("asked")
    )
    return latest_in_bucket.join(latest_before_bucket, [key, "slice"]).selectExpr(
        key, "ts", "coalesce(near, far) AS event"
    )


def compute_rolling_sums(
    events: DataFrame,
    query_times: DataFrame,
    key: str,
    value_columns: Sequence[str],
    minutes: int,
) -> DataFrame:
    """Sum event values over the trailing ``minutes`` for each distinct key and ``ts`` in ``query_times``.

    Both bounds are inclusive. A sum without values is null. Each window combines the tail of its first bucket, the
    full buckets in between and the head of its last, which avoids both a range join and subtracting running totals.
    """
    events = _with_time_bucket(events.select(key, "ts", *value_columns), key, minutes=1)
    query_times = _with_time_bucket(
        query_times.select(key, "ts"), key, minutes=1
    ).distinct()
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in value_columns]
    duration = f"INTERVAL {minutes} MINUTES"

    window_bounds = query_times.selectExpr(
        key,
        f"""inline(array(named_struct('slice', slice - {minutes}, 'ts', ts - {duration}, 'opens', true, 'closes', false),
                         named_struct('slice', slice, 'ts', ts, 'opens', false, 'closes', true)))""",
    )
    bucket_window = f"PARTITION BY {key}, slice ORDER BY ts"
    partial_bucket_sums = (
        prefilter_by_keys(events, window_bounds, [key, "slice"])
        .unionByName(window_bounds, allowMissingColumns=True)
        .groupBy(key, "slice", "ts")
        .agg(
            *sum_exprs,
            F.expr("bool_or(opens) AS opens"),
            F.expr("bool_or(closes) AS closes"),
        )
        .selectExpr(
            "*",
            *(
                f"sum({name}) OVER ({bucket_window} ROWS UNBOUNDED PRECEDING) AS head_{name}"
                for name in value_columns
            ),
            *(
                f"sum({name}) OVER ({bucket_window} DESC ROWS UNBOUNDED PRECEDING) AS tail_{name}"
                for name in value_columns
            ),
        )
        .selectExpr("*", "explode(array(true, false)) AS is_head")
        .filter("IF(is_head, closes, opens)")
        .selectExpr(
            key,
            f"IF(is_head, ts, ts + {duration}) AS ts",
            *(
                f"IF(is_head, head_{name}, tail_{name}) AS {name}"
                for name in value_columns
            ),
        )
    )
    full_bucket_sums = (
        query_times.selectExpr(key, "slice AS last_slice")
        .distinct()
        .selectExpr(
            "*", f"explode(sequence(last_slice - {minutes - 1}, last_slice)) AS slice"
        )
        .filter("slice < last_slice")
        .join(events.groupBy(key, "slice").agg(*sum_exprs), [key, "slice"])
        .groupBy(key, F.expr("last_slice AS slice"))
        .agg(*sum_exprs)
    )
    interior_sums = query_times.join(full_bucket_sums, [key, "slice"]).drop("slice")
    return (
        partial_bucket_sums.unionByName(interior_sums)
        .groupBy(key, "ts")
        .agg(*sum_exprs)
    )


def build_state_periods(states: DataFrame, key: str, state_column: str) -> DataFrame:
    """Collapse each key's consecutive rows with the same state into numbered periods, using null-safe equality.

    ``states`` must have at most one row per key and ``ts``. The result has the key, ``period_no``, the state,
    ``effective_from`` and ``effective_to``, which is the start of the next period or null.
    """
    bucket_window = f"PARTITION BY {key}, slice ORDER BY ts"
    runs = (
        _with_time_bucket(states.select(key, "ts", state_column), key)
        .selectExpr(
            "*",
            f"NOT {_matches_previous_state(state_column, state_column, bucket_window)} AS opens",
        )
        .filter("opens")
        .selectExpr(
            "*",
            f"row_number() OVER ({bucket_window}) AS run_no",
            f"lead(ts) OVER ({bucket_window}) AS next_run",
        )
    )
    key_window = f"PARTITION BY {key} ORDER BY slice"
    bucket_summaries = (
        runs.groupBy(key, "slice")
        .agg(
            F.expr("max(run_no) AS runs"),
            F.expr(f"min(struct(ts, {state_column}, next_run)) AS opening"),
            F.expr(f"max_by({state_column}, ts) AS closing_state"),
        )
        .withColumn(
            "continues",
            F.expr(
                _matches_previous_state(
                    f"opening.{state_column}", "closing_state", key_window
                )
            ),
        )
        .selectExpr(
            key,
            "slice",
            "continues",
            f"sum(runs - int(continues)) OVER ({key_window} ROWS UNBOUNDED PRECEDING) - runs AS periods_before",
            f"""min(IF(continues, opening.next_run, opening.ts))
                OVER ({key_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_period""",
        )
    )
    return (
        runs.join(bucket_summaries, [key, "slice"])
        .filter("run_no > 1 OR NOT continues")
        .selectExpr(
            key,
            "int(periods_before + run_no) AS period_no",
            state_column,
            "ts AS effective_from",
            "coalesce(next_run, next_period) AS effective_to",
        )
    )


def _matches_previous_state(
    state_column: str, lag_column: str, window_spec: str
) -> str:
    """Build a SQL predicate that a previous row exists and its ``lag_column`` equals this row's ``state_column``."""
    return f"(row_number() OVER ({window_spec}) > 1 AND lag({lag_column}) OVER ({window_spec}) <=> {state_column})"


def _with_time_bucket(
    df: DataFrame, key: str, minutes: int = TIME_BUCKET_MINUTES
) -> DataFrame:
    return df.filter(f"{key} IS NOT NULL AND ts IS NOT NULL").withColumn(
        "slice", time_bucket_index("ts", minutes)
    )
