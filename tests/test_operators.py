"""Compare the generic operators with brute-force implementations on random data with many ties."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from hazardline.operators import intervals, joins, lookups, ordering, ranks, timeline
from hazardline.session import run_concurrently, session_settings
from hazardline.sources import files
from tests.support import assert_same_rows, timestamp_at, create_df, collect_tuples


@pytest.fixture
def draw():
    return random.Random(3)


@pytest.fixture
def many_tasks(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("share", [0.0, 0.06, 0.5, 1.0])
def test_exact_quantiles_on_edge_case_distributions(spark, draw, monkeypatch, share):
    monkeypatch.setattr(ranks, "BINS", 16)
    groups = {
        "single": [3.5],
        "pair": [1.0, 2.0],
        "constant": [7.0] * 40,
        "ties": [float(draw.randrange(3)) for _ in range(100)],
        "far away": [draw.gauss(-1e12, 1) for _ in range(101)],
        "adjacent doubles": [1 + i * math.ulp(1) for i in range(60)],
        "many magnitudes": [10.0 ** draw.randrange(-6, 6) for _ in range(80)],
        "extremes": [-1.7e308, 0.0, 5e-324, 1.0, 1.7e308],
        "infinite": [-math.inf, 1.0, 2.0, math.inf, math.inf],
    }
    df = create_df(
        spark,
        {"key": "string", "value": "double"},
        [(key, v) for key, group in groups.items() for v in group],
    )
    quantiles = dict(
        collect_tuples(
            ranks.exact_quantiles(df, ["key"], ["value"], share, expected=(0.0, 10.0))
        )
    )
    for key, group in groups.items():
        position = share * (len(group) - 1)
        lower = sorted(group)[math.floor(position)]
        upper = sorted(group)[math.ceil(position)]
        assert quantiles[key] == (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )


def test_exact_quantiles_keep_results_that_converge_in_different_passes(spark, draw):
    rows = [
        (key, 5.0, draw.random() * scale, None)
        for key, scale in enumerate([0, 1e-9, 1e9])
        for _ in range(30)
    ]
    df = create_df(
        spark,
        {"key": "int", "fixed": "double", "varied": "double", "absent": "double"},
        rows,
    )
    result_df = ranks.exact_quantiles(
        df, ["key"], ["fixed", "varied", "absent"], 0.5, expected=(0.0, 10.0)
    )
    expected = [
        (key, 5.0, median(row[2] for row in rows if row[0] == key), None)
        for key in range(3)
    ]
    assert sorted(collect_tuples(result_df)) == expected


def test_exact_quantiles_without_keys_or_rows(spark):
    df = spark.range(100_001).selectExpr("double(id) AS value")
    assert collect_tuples(
        ranks.exact_quantiles(df, [], ["value"], 0.25, expected=(0.0, 1.0))
    ) == [(25_000.0,)]
    assert collect_tuples(
        ranks.exact_quantiles(df.limit(0), [], ["value"], 0.25, expected=(0.0, 1.0))
    ) == [(None,)]


@pytest.mark.parametrize(
    "rows_per_salt, hot_share", [(4, 0.01), (4, 4), (joins.ROWS_PER_SALT, 0.01)]
)
def test_salting_does_not_change_join_results(
    spark, draw, monkeypatch, rows_per_salt, hot_share
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    monkeypatch.setattr(joins, "HOT_SHARE", hot_share)
    left = [
        (draw.choice([1, 2, 2, 2, None, draw.randrange(40)]), draw.randrange(9))
        for _ in range(90)
    ]
    right = [
        (draw.choice([1, 1, 1, 99, None, draw.randrange(40)]), draw.randrange(9))
        for _ in range(90)
    ]
    right_by_key = {
        key: [b for right_key, b in right if right_key == key]
        for key, _ in right
        if key is not None
    }
    expected = [(key, a, b) for key, a in left for b in right_by_key.get(key, [None])]

    input_dfs = create_df(spark, {"key": "int", "a": "int"}, left), create_df(
        spark, {"key": "int", "b": "int"}, right
    )
    salted_join = joins.SaltedJoin.sample(["key"], *input_dfs)
    assert_same_rows(salted_join.join(*input_dfs), expected)
    assert_same_rows(
        salted_join.join(*input_dfs, "inner"),
        [row for row in expected if row[2] is not None],
    )
    assert_same_rows(
        salted_join.reduced_join(*map(salted_join.distinct, input_dfs)), set(expected)
    )
    counted_rows = collect_tuples(salted_join.counted_join(*input_dfs))
    assert_same_rows([row[:3] for row in counted_rows for _ in range(row[3])], expected)


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_distributes_duplicate_rows_across_partitions(spark, hot_side):
    skewed_df = spark.range(0, 1_200_000, 1, 24).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    unique_df = spark.range(1_200_000).selectExpr("id AS key")
    input_dfs = (skewed_df, unique_df) if hot_side == "left" else (unique_df, skewed_df)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "40"}
    ):
        joined_df = joins.SaltedJoin.sample(["key"], *input_dfs).join(*input_dfs)
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < 400_000 / 3


def test_counted_join_avoids_row_explosion_when_both_sides_share_a_hot_key(spark):
    df = spark.range(1_000_000).selectExpr("0 AS key")
    joined_df = joins.SaltedJoin.sample(["key"], df, df).counted_join(df, df)
    assert collect_tuples(joined_df) == [(0, 10**12)]


@pytest.mark.parametrize("limit", [10, 9])
def test_prefilter_applies_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", limit)
    assert (
        lookups.prefilter_by_keys(spark.range(100), spark.range(10), ["id"]).count()
        == 10
    )


def test_prepartitioned_join_input_is_not_reshuffled(spark, capsys):
    lookup_df = lookups.checkpoint_by_join_keys(
        spark.range(1000).selectExpr("id * 2 AS key"), ["key"]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(50).selectExpr("id + 1 AS key").join(lookup_df, "key")
        assert get_query_plan(joined_df, capsys).count("Exchange") == 1
        assert joined_df.count() == 25


def test_materialize_job_deletes_only_its_own_scratch_files(spark):
    existing_df = lookups.materialize(spark.range(3))
    scratch_files = []

    def job():
        (intermediate_df,) = run_concurrently(
            spark, lambda: lookups.materialize(existing_df)
        )
        scratch_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert lookups.materialize_job(spark, job).count() == existing_df.count() == 3
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_lookup_is_broadcast_only_within_size_limits(spark, monkeypatch, capsys, limit):
    fact_df = spark.range(100)
    lookup_df = spark.range(10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_query_plan(
            fact_df.join(lookups.broadcast_if_small(lookup_df), "id"), capsys
        )
        monkeypatch.setattr(lookups, limit, 9)
        joined_df = fact_df.join(lookups.broadcast_if_small(lookup_df), "id")
        assert "Broadcast" not in get_query_plan(joined_df, capsys)
        assert joined_df.count() == 10


def test_top_n_per_key_applies_group_limit_before_shuffle(spark, capsys):
    df = spark.range(1000).selectExpr("id % 3 AS key", "id")
    pre_shuffle_plan = get_query_plan(
        ordering.top_n_per_key(df, ["key"], ["id"], 120), capsys
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_add_row_numbers_across_partitions(spark, draw, many_tasks, keys):
    rows = [(draw.choice("aaaabc"), value) for value in draw.sample(range(5000), 800)]
    numbered_df = ordering.add_row_numbers(
        create_df(spark, {"key": "string", "value": "int"}, rows),
        [F.desc("value")],
        "no",
        keys,
    )
    expected = [
        (
            key,
            value,
            sum(
                other_value >= value and (not keys or other_key == key)
                for other_key, other_value in rows
            ),
        )
        for key, value in rows
    ]
    assert_same_rows(numbered_df, expected)


def test_explode_duplicates_numbers_heavily_duplicated_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "COPIES_PER_TASK", 10)
    counts = Counter({"once": 1, None: 10, "eleven": 11, "hot": 300})
    df = create_df(spark, {"text": "string"}, [(text,) for text in counts.elements()])
    numbered_df = ordering.explode_duplicates(ordering.count_duplicates(df))
    assert_same_rows(
        numbered_df,
        [(text, i + 1) for text, count in counts.items() for i in range(count)],
    )


def generate_random_events(rng, count):
    return [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice(
                [
                    None,
                    *[timestamp_at(rng.randrange(400) / 4, rng.randrange(-1, 2))] * 9,
                ]
            ),
        )
        for _ in range(count)
    ]


EVENT_COLUMNS = {"key": "string", "ts": "timestamp_ntz"}


@pytest.mark.parametrize("event_count", [12, 900])
def test_get_latest_event_asof(spark, draw, many_tasks, event_count):
    events = [
        (*event, draw.randrange(10_000))
        for event in generate_random_events(draw, event_count)
    ]
    probes = [
        *generate_random_events(draw, 200),
        ("a", timestamp_at(100_000)),
        ("a", timestamp_at(-5)),
        ("c", timestamp_at(0)),
    ]
    result_df = timeline.get_latest_event_asof(
        create_df(spark, EVENT_COLUMNS | {"id": "bigint"}, events),
        create_df(spark, EVENT_COLUMNS, probes),
        "key",
        "id",
    )
    expected = [
        (
            key,
            ts,
            *max(
                (
                    (time, n)
                    for event_key, time, n in events
                    if event_key == key and time and time <= ts
                ),
                default=(None, None),
            ),
        )
        for key, ts in set(probes)
        if key and ts
    ]
    assert_same_rows(
        result_df.selectExpr("key", "ts", "event.ts AS event_ts", "event.id"), expected
    )


@pytest.mark.parametrize("minutes", [1, 2, 30])
def test_compute_rolling_sums(spark, draw, many_tasks, minutes):
    events = [
        (*event, draw.choice([None, draw.randrange(100)]))
        for event in generate_random_events(draw, 900)
    ]
    probes = [
        *generate_random_events(draw, 200),
        ("a", timestamp_at(100_000)),
        ("c", timestamp_at(0)),
    ]
    result_df = timeline.compute_rolling_sums(
        create_df(spark, EVENT_COLUMNS | {"amount": "bigint"}, events),
        create_df(spark, EVENT_COLUMNS, probes),
        "key",
        ["amount"],
        minutes,
    )
    expected = []
    for key, ts in {probe for probe in probes if None not in probe}:
        start = ts - timedelta(minutes=minutes)
        amounts = [
            amount
            for event_key, time, amount in events
            if event_key == key and time and start <= time <= ts
        ]
        amounts = [amount for amount in amounts if amount is not None]
        expected.append((key, ts, sum(amounts) if amounts else None))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("states", [["on", "off", None], ["on"] * 20 + [None]])
def test_build_state_periods(spark, draw, many_tasks, states):
    rows = [
        (key, timestamp_at(minute), draw.choice(states))
        for key in "ab"
        for minute in sorted(draw.sample(range(400), 150))
    ]
    expected = []
    for key, history in groupby(rows, lambda row: row[0]):
        starts = [next(run) for _, run in groupby(history, lambda row: row[2])]
        ends = [*(ts for _, ts, _ in starts[1:]), None]
        expected += [
            (key, i + 1, state, ts, ends[i]) for i, (_, ts, state) in enumerate(starts)
        ]
    assert_same_rows(
        timeline.build_state_periods(
            create_df(spark, EVENT_COLUMNS | {"state": "string"}, rows), "key", "state"
        ),
        expected,
    )


@pytest.mark.parametrize("list_length", [0, 30, 1000])
def test_join_min_covering_value(spark, draw, monkeypatch, list_length):
    monkeypatch.setattr(intervals, "LIST_LENGTH", list_length)
    bounds = [
        0,
        intervals.MAX_POSITION,
        *(16**power + offset for power in range(1, 15) for offset in (-1, 0, 1)),
    ]
    positions = [*bounds, *draw.sample(range(5000), 60)]
    ranges = [
        (
            draw.choice(["a", "a", "a", "b", None]),
            *draw.choices(positions, k=2),
            draw.randrange(500),
        )
        for _ in range(90)
    ]
    ranges += [
        ("whole", 0, intervals.MAX_POSITION, 1),
        *(("dots", bound, bound, bound % 97) for bound in bounds),
    ]
    points = [
        (key, position)
        for key in ("a", "b", "c", "whole", "dots", None)
        for position in set(positions)
    ]
    result_df = intervals.join_min_covering_value(
        create_df(spark, {"key": "string", "position": "bigint"}, points),
        create_df(
            spark,
            {"key": "string", "first": "bigint", "last": "bigint", "value": "int"},
            ranges,
        ),
        joins.SaltedJoin(["key"]),
    )
    expected = [
        (
            key,
            position,
            min(
                (
                    v
                    for range_key, first, last, v in ranges
                    if key and range_key == key and first <= position <= last
                ),
                default=None,
            ),
        )
        for key, position in points
    ]
    assert_same_rows(result_df, expected)
