"""Incident analysis: sensor context, incident rates and alert threshold evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.analytics.dataset import TIME_ZONE_ID_KEYS, SafetyDataset
from hazardline.analytics.summaries import AVERAGED_MEASURES
from hazardline.functions.rules import BASE_SCORE, LABELLED_ALERT, MAX_SCORE, with_score
from hazardline.functions.values import nan_to_null
from hazardline.operators.joins import SaltedJoin, join_many_to_one
from hazardline.operators.lookups import materialize, prefilter_by_keys
from hazardline.operators.ordering import hash_prefixed_keys
from hazardline.operators.timeline import get_latest_event_asof, compute_rolling_sums
from hazardline.schemas import UNKNOWN_WORKER
from hazardline.session import run_concurrently

PRE_INCIDENT_MINUTES = 30


def with_incident_flag(
    df: DataFrame, incidents: DataFrame, readings: DataFrame | None = None
) -> DataFrame:
    """Add ``had_incident``, true if an incident was logged for the row's exact timestamp and zone.

    If the source ``readings`` are provided, hot keys are sampled from them, which is cheaper than sampling ``df``.
    """
    incident_keys = (
        incidents.select(*TIME_ZONE_ID_KEYS)
        .distinct()
        .selectExpr("*", "true AS had_incident")
    )
    salted_join = SaltedJoin.sample(
        TIME_ZONE_ID_KEYS, df if readings is None else readings
    )
    return salted_join.join(df, incident_keys).fillna({"had_incident": False})


def incident_context(incidents: DataFrame, dataset: SafetyDataset) -> DataFrame:
    """Enrich each incident with its zone's latest reading at that time, its maximum risk score and workers present."""
    asof_readings = get_latest_event_asof(
        dataset.readings, incidents, "zone_id", "reading_id"
    ).selectExpr(*TIME_ZONE_ID_KEYS, "event.reading_id", "event.ts AS reading_ts")
    matches, salted_join, _ = run_concurrently(
        incidents.sparkSession,
        lambda: materialize(asof_readings),
        lambda: SaltedJoin.sample(["reading_id"], dataset.readings),
        lambda: dataset.medians,
    )
    readings = materialize(
        salted_join.join(
            dataset.readings, matches.select("reading_id").distinct(), "inner"
        ).distinct()
    )
    pings = prefilter_by_keys(dataset.pings, readings, TIME_ZONE_ID_KEYS)
    joined = dataset.join(
        readings, pings, ["reading_id", "worker_id", "findings"], distinct=True
    )
    reading_context = (
        with_score(joined)
        .groupBy(*hash_prefixed_keys(["reading_id"]))
        .agg(
            F.expr("max(risk_score) AS risk_score"),
            F.expr(
                f"sort_array(collect_set(nullif(worker_id, '{UNKNOWN_WORKER}'))) AS workers"
            ),
        )
    )
    distinct_incidents = incidents.select(
        "incident_id", *TIME_ZONE_ID_KEYS, "severity"
    ).distinct()
    return join_many_to_one(
        distinct_incidents,
        join_many_to_one(matches, reading_context, ["reading_id"], "inner"),
        TIME_ZONE_ID_KEYS,
    ).select(
        "incident_id",
        "zone_id",
        "severity",
        "reading_id",
        "reading_ts",
        "risk_score",
        "workers",
    )


def summarize_pre_incident_readings(
    incidents: DataFrame,
    readings: DataFrame,
    lookback_minutes: int = PRE_INCIDENT_MINUTES,
) -> DataFrame:
    """Compute counts and raw measure means over the zone's distinct readings in each incident's lookback window."""
    metric_exprs = {
        "readings": "1",
        "labelled_alerts": f"IF({LABELLED_ALERT}, 1, 0)",
        **{f"sum_{name}": name for name in AVERAGED_MEASURES},
        **{f"count_{name}": f"int({name} IS NOT NULL)" for name in AVERAGED_MEASURES},
    }
    events = (
        nan_to_null(
            readings.select(
                "reading_id", *TIME_ZONE_ID_KEYS, "risk_label", *AVERAGED_MEASURES
            )
        )
        .distinct()
        .selectExpr(
            *TIME_ZONE_ID_KEYS,
            *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
        )
    )
    rolling_sums = compute_rolling_sums(
        events, incidents, "zone_id", list(metric_exprs), lookback_minutes
    )
    return join_many_to_one(
        incidents.select("incident_id", *TIME_ZONE_ID_KEYS).distinct(),
        rolling_sums,
        TIME_ZONE_ID_KEYS,
    ).selectExpr(
        "incident_id",
        "coalesce(readings, 0) AS readings",
        "coalesce(labelled_alerts, 0) AS labelled_alerts",
        *(
            f"try_divide(sum_{name}, count_{name}) AS mean_{name}"
            for name in AVERAGED_MEASURES
        ),
    )


def compute_incident_rates(
    incidents: DataFrame, readings: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute distinct incidents per 1,000 distinct readings for each zone in ``zones``, each unit and the plant."""
    reading_counts = readings.groupBy("zone_id").agg(
        F.count_distinct("reading_id").alias("readings")
    )
    incident_counts = (
        incidents.select("incident_id", "zone_id", "severity")
        .distinct()
        .groupBy("zone_id")
        .agg(
            F.expr("count(*) AS incidents"),
            F.expr("count_if(severity IN ('High', 'Critical')) AS severe_incidents"),
        )
    )
    return (
        zones.join(reading_counts, "zone_id", "left")
        .join(incident_counts, "zone_id", "left")
        .selectExpr(
            "*",
            "stack(3, 'zone', zone_id, 'unit', unit_name, 'plant', 'All') AS (scope, area)",
        )
        .groupBy("scope", "area")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("readings", "incidents", "severe_incidents")
            )
        )
        .selectExpr(
            "*", "try_divide(1000D * incidents, readings) AS incidents_per_1000"
        )
    )


def sweep_thresholds(
    dataset: DataFrame, incidents: DataFrame, readings: DataFrame | None = None
) -> DataFrame:
    """Compute flagged readings, true positives, precision and recall against incidents at every score threshold."""
    reading_scores = (
        with_score(dataset)
        .groupBy(*TIME_ZONE_ID_KEYS, "reading_id")
        .agg(F.expr("max(risk_score) AS threshold"))
    )
    scores_with_outcome = with_incident_flag(reading_scores, incidents, readings)
    score_counts = scores_with_outcome.selectExpr(
        "threshold", "1 AS size", "int(had_incident) AS hits"
    )
    all_thresholds = dataset.sparkSession.range(
        BASE_SCORE, MAX_SCORE + 1, 1, 1
    ).selectExpr("int(id)", "0", "0")
    return (
        score_counts.union(all_thresholds)
        .groupBy("threshold")
        .agg(F.expr("sum(size) AS size"), F.expr("sum(hits) AS hits"))
        .selectExpr(
            "threshold",
            "sum(size) OVER (ORDER BY threshold DESC) AS flagged",
            "sum(hits) OVER (ORDER BY threshold DESC) AS caught",
            "sum(hits) OVER () AS all_hits",
        )
        .selectExpr(
            "threshold",
            "flagged",
            "caught",
            "coalesce(try_divide(caught, flagged), 0D) AS precision",
            "coalesce(try_divide(caught, all_hits), 0D) AS recall",
        )
    )
