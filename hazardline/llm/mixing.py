"""Corpus resampling to target mixture weights, with soft domain assignments.

A document with n tokens, domain posterior p and sampling rate r contributes an expected ``n * p * r`` tokens to that
domain. Source assignment is hard. Rates are fitted by projected gradient descent to minimise the squared errors against
all targets, each divided by the supply (available tokens) of its domain or source. Each step is one aggregation that
computes the errors and one projection that updates and clips the rates. Source totals are a table joined to the
documents, so the number of sources is unbounded, and everything runs as Spark expressions. Tokens are words here.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardline.llm.corpus import deduplicate_by_id, staged, staged_job
from hazardline.llm.domains import DomainClassifier
from hazardline.operators.joins import join_many_to_one
from hazardline.operators.lookups import materialize_adaptive

# Either a mapping from name to weight, where omitted names get 0 and None is the null source, or a function that
# computes the weight from the name and token supply columns.
Weights = Mapping[str | None, float] | Callable[[Column, Column], Column]

MAX_STEPS = 60
# Gradient descent stops when every target, capped by its supply, is met within this relative tolerance, or when a
# step's relative loss improvement is below ``MIN_GAIN``, as happens when the targets are infeasible.
TOLERANCE = 0.005
MIN_GAIN = 0.01

_STEPS_PER_TABLE = 6
_BUDGET_ATTEMPTS = 5
_DOMAIN_SLOPES = "collect_list(if(is_domain, struct(name, slope), NULL))"


class TokenTotals(NamedTuple):
    """Token counts for a domain or source: its supply in the corpus, and its target and expected mixture counts."""

    supply: float
    target: float
    expected: float


@dataclass(frozen=True, eq=False)
class Mixture:
    """A fitted mixture of per-document sampling rates and the resulting token totals.

    ``rates`` holds each document's ``source``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies``.
    ``sources`` has one row per ``source``, with the ``TokenTotals`` fields as columns.
    """

    rates: DataFrame
    domains: dict[str, TokenTotals]
    sources: DataFrame

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return each document repeated ``copies`` times, with the columns of ``docs``."""
        nested_df = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
        sampled_df = nested_df.join(
            self.rates.filter("copies > 0").select("doc_id", "copies"), "doc_id"
        )
        return sampled_df.selectExpr("row", "explode(sequence(1, copies))").select(
            "row.*"
        )


def temperature_weights(
    exponent: float, multipliers: Mapping[str | None, float] | None = None
) -> Weights:
    """Weight by ``supply ** exponent``, scaled by ``multipliers``. Exponent 1 is proportional and 0 is uniform."""
    return lambda name, supply: supply**exponent * _lookup_value(
        name, multipliers or {}, default=1.0
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Weights,
    source_weights: Weights = temperature_weights(1),
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` for a mixture of ``budget`` times the corpus token count.

    Weights are normalized over the non-empty domains and sources. If the targets are infeasible, the error is
    minimised and shows in the result's totals. Documents without words get rate 0.
    ``copies`` is the rate after unbiased stochastic rounding, based on a hash of the id.

    If ``budget`` is None, use the largest budget that meets the targets to within ``TOLERANCE`` of the mixture size.
    If none is found, for example because the weights conflict, fall back to the largest that the supplies allow.
    """
    domains, target = classifier.domains, None

    def fit_rates() -> DataFrame:
        nonlocal target
        memberships = staged(classifier.memberships(docs, "source"))
        supplies = materialize_adaptive(
            _compute_totals(memberships.withColumn("rate", F.lit(1.0)), domains)
        )
        full_target = _full_budget_target(supplies, domain_weights, source_weights)
        scale = (
            max_rate * _compute_supply_limited_budget(supplies, full_target)
            if budget is None
            else budget
        )
        target = scale * full_target
        df = _descend(
            memberships.withColumn("rate", F.lit(float(min(scale, max_rate)))),
            domains,
            target,
            max_rate,
        )
        if budget is None:
            df, target = _scale_targets_until_feasible(
                df, domains, target, max_rate
            ) or (df, target)

        uniform_noise = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 32) / 2**32
        )
        return df.withColumn("rate", F.expr("if(n_tokens > 0, rate, 0D)")).select(
            "doc_id",
            "source",
            "n_tokens",
            F.map_from_arrays(F.lit(domains), "posteriors").alias("posteriors"),
            "rate",
            F.floor(F.col("rate") + uniform_noise).alias("copies"),
        )

    rates = staged_job(docs.sparkSession, fit_rates)
    totals = _compute_totals(
        rates.withColumn("posteriors", F.map_values("posteriors")), domains
    ).withColumn("target", target)
    by_domain = {
        name: TokenTotals(*counts)
        for name, *counts in totals.filter("is_domain")
        .select("name", *TokenTotals._fields)
        .collect()
    }
    return Mixture(
        rates,
        {name: by_domain.get(name, TokenTotals(0.0, 0.0, 0.0)) for name in domains},
        totals.filter("NOT is_domain").selectExpr(
            "name AS source", *TokenTotals._fields
        ),
    )


def _lookup_value(
    name: Column, mapping: Mapping[str | None, float], default: float
) -> Column:
    if any(value < 0 for value in mapping.values()):
        raise ValueError("Weights cannot be negative")
    items = (
        F.lit(item)
        for key, value in mapping.items()
        if key is not None
        for item in (key, float(value))
    )
    mapped_value = F.try_element_at(
        F.create_map(*items).cast("map<string, double>"), name
    )
    return F.when(name.isNull(), float(mapping.get(None, default))).otherwise(
        F.coalesce(mapped_value, F.lit(default))
    )


def _compute_totals(rates: DataFrame, domains: list[str]) -> DataFrame:
    """Aggregate ``supply`` and ``expected`` tokens at the current rates, grouped by ``is_domain`` and ``name``."""
    entries = [
        (F.lit(True), F.lit(name), F.col("posteriors")[i])
        for i, name in enumerate(domains)
    ]
    entries.append((F.lit(False), F.col("source").cast("string"), F.lit(1.0)))
    memberships = F.array(
        *(
            F.struct(a.alias("is_domain"), b.alias("name"), c.alias("part"))
            for a, b, c in entries
        )
    )
    return (
        rates.select("n_tokens", "rate", F.inline(memberships))
        .groupBy("is_domain", "name")
        .agg(
            F.expr("sum(n_tokens * part) AS supply"),
            F.expr("sum(n_tokens * part * rate) AS expected"),
        )
    )


def _full_budget_target(
    supplies: DataFrame, domain_weights: Weights, source_weights: Weights
) -> Column:
    """Return an expression for each domain's or source's target token count at a budget of 1 (the corpus size)."""
    name = F.col("name")
    supply = F.col("supply")
    is_domain = F.col("is_domain")
    domain_weight, source_weight = (
        (
            weights(name, supply)
            if callable(weights)
            else _lookup_value(name, weights, default=0.0)
        )
        for weights in (domain_weights, source_weights)
    )
    weight = (
        F.when(supply == 0, 0.0).when(is_domain, domain_weight).otherwise(source_weight)
    )
    stats = (
        supplies.groupBy(is_domain)
        .agg(F.sum(supply), F.sum(weight), F.min(weight))
        .collect()
    )
    if any(min_weight < 0 for *_, min_weight in stats):
        raise ValueError("Weights cannot be negative")
    scales = {
        kind: total_tokens / total_weight
        for kind, total_tokens, total_weight, _ in stats
        if total_weight
    }
    return weight * F.when(is_domain, scales.get(True, 0.0)).otherwise(
        scales.get(False, 0.0)
    )


def _compute_supply_limited_budget(supplies: DataFrame, full_target: Column) -> float:
    """Return the budget at which the first domain or source exhausts its supply, at a sampling rate of 1.

    The scarcest ones are ignored while their combined target is at most ``TOLERANCE`` of the mixture. They contribute
    their entire supply instead, so that a tiny source cannot limit the size of the whole mixture.
    """
    targets_df = supplies.withColumn("target", full_target).filter("target > 0")
    # Log-scale buckets about 0.1% wide bound the rows collected to the driver, regardless of the number of sources.
    buckets = targets_df.groupBy(
        "is_domain", F.expr("floor(1000 * ln(supply / target))")
    ).agg(F.expr("min(supply / target) AS budget"), F.sum("target").alias("target"))
    buckets = sorted(buckets.collect(), key=lambda bucket: bucket.budget)
    slack = {
        kind: TOLERANCE * sum(b.target for b in buckets if b.is_domain == kind)
        for kind in (False, True)
    }
    for bucket in buckets:
        slack[bucket.is_domain] -= bucket.target
        if slack[bucket.is_domain] < 0:
            return bucket.budget
    return 1.0


def _scale_targets_until_feasible(
    rates: DataFrame, domains: list[str], target: Column, max_rate: float
) -> tuple[DataFrame, Column] | None:
    """Scale down the targets when domains and sources compete for the same documents. Return None if still infeasible.

    Uses the shortfalls of each token's domains and source as dual prices. A mixture's value is bounded by that of all
    positively priced documents at ``max_rate``, so targets that exceed this bound must shrink by at least that ratio.
    """
    for attempt in range(_BUDGET_ATTEMPTS + 1):
        capped_target = F.least(target, max_rate * F.col("supply"))
        totals = _compute_totals_with_slopes(rates, domains, capped_target)
        agg_exprs = map(
            F.expr,
            [
                "sum(abs(expected - target))",
                "sum(target)",
                "sum(-slope * target)",
                _DOMAIN_SLOPES,
            ],
        )
        total_error, total_target, target_value, slopes = totals.agg(*agg_exprs).first()
        if not total_target or total_error <= TOLERANCE * total_target:
            return rates, target
        if attempt == _BUDGET_ATTEMPTS or target_value <= 0:
            return None
        grads = _with_gradient(rates, [dict(slopes)[name] for name in domains], totals)
        scale = min(
            max_rate
            * grads.agg(F.expr("sum(n_tokens * greatest(-gradient, 0D))")).first()[0]
            / target_value,
            1.0,
        )
        if scale <= TOLERANCE:
            return None
        target = scale * target
        rates = _descend(staged(rates), domains, target, max_rate)


def _compute_totals_with_slopes(
    rates: DataFrame, domains: list[str], target: Column
) -> DataFrame:
    slope = F.expr("if(supply > 0, (expected - target) / supply, 0D)")
    return materialize_adaptive(
        _compute_totals(rates, domains)
        .withColumn("target", target)
        .withColumn("slope", slope)
    )


def _descend(
    rates: DataFrame, domains: list[str], target: Column, max_rate: float
) -> DataFrame:
    """Run projected gradient descent and return the documents with their final sampling rates."""
    capped_target = F.least("target", max_rate * F.col("supply"))
    is_met = F.abs(F.col("expected") - capped_target) <= TOLERANCE * F.coalesce(
        F.nullifzero(capped_target), "supply"
    )
    # Exclude irreducible error from the loss, or a few tiny sources would mask improvements in all the others.
    error = F.try_divide(
        (F.col("expected") - F.col("target")) ** 2
        - (capped_target - F.col("target")) ** 2,
        "supply",
    )
    agg_exprs = F.every(is_met), F.sum(error), F.expr(_DOMAIN_SLOPES)
    steps, prev_loss = 0, float("inf")
    while True:
        totals = _compute_totals_with_slopes(rates, domains, target)
        [(all_met, loss, slopes)] = (
            (totals.coalesce(1) if totals.isLocal() else totals)
            .agg(*agg_exprs)
            .collect()
        )
        if (
            steps == MAX_STEPS
            or all_met
            or not loss
            or loss > (1 - MIN_GAIN) * prev_loss
        ):
            return rates
        # A document's memberships sum to 2, so any step size below 1 reduces the loss.
        rate = F.least(
            F.greatest(F.expr("rate - 0.8D * gradient"), F.lit(0.0)),
            F.lit(float(max_rate)),
        )
        grads = _with_gradient(rates, [dict(slopes)[name] for name in domains], totals)
        rates = grads.withColumn("rate", rate).drop("gradient")
        steps = steps + 1
        prev_loss = loss
        if steps % _STEPS_PER_TABLE == 0 or not totals.isLocal():
            rates = staged(rates)


def _with_gradient(
    rates: DataFrame, domain_slopes: list[float], totals: DataFrame
) -> DataFrame:
    """Add ``gradient``: the slope of each document's source plus its posterior-weighted domain slopes."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = rates.selectExpr("*", "struct(string(source) AS name) AS source_key")
    source_slopes = totals.filter("NOT is_domain").selectExpr(
        "struct(name) AS source_key", "slope"
    )
    if totals.isLocal():
        joined_df = keyed_df.join(F.broadcast(source_slopes), "source_key", "left")
    else:
        joined_df = join_many_to_one(keyed_df, source_slopes, ["source_key"])
    gradient = sum(
        (F.col("posteriors")[n] * slope for n, slope in enumerate(domain_slopes)),
        F.col("slope"),
    )
    return joined_df.select(*rates.columns, gradient.alias("gradient"))
