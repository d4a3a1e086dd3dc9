"""A naive Bayes domain classifier for documents, with training and inference in native Spark expressions."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.llm.corpus import WORD_PATTERN, deduplicate_by_id, staged

# Fallback domain for a classifier fitted without training examples.
UNLABELLED = "unlabelled"

MAX_EXAMPLES = 20_000
# Number of feature hashing buckets, which bounds the size of the weights table.
FEATURES = 1 << 16
# Interpolation weight of the overall word distribution in each domain's word probabilities.
SMOOTHING = 0.1
# Cap on a document's effective word count, because its words are far from independent.
EVIDENCE_WORDS = 16


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """A fitted model: sorted domains, their log priors, and each ``feature``'s ``weight_<n>`` for domain n."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "DomainClassifier":
        """Train on the full text of labelled documents. ``labels`` maps ``doc_id`` to ``domain``.

        Samples at most ``max_examples`` labels by id hash. Labels with nulls, and labels of missing or empty documents,
        contribute no features. A document with multiple labels is a training example for each.
        """
        matched = (
            labels.select("doc_id", "domain")
            .dropna()
            .distinct()
            .join(docs.select("doc_id"), "doc_id", "semi")
        )
        sampled_labels = staged(
            matched.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(
                max_examples
            )
        )
        examples = deduplicate_by_id(docs.select("doc_id", "text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        counts = staged(
            _extract_features(examples, "domain")
            .dropna()
            .groupBy("feature", "domain")
            .count()
        )
        n_words = dict(counts.groupBy("domain").sum("count").collect())
        if not n_words:
            return cls(
                [UNLABELLED], [0.0], counts.selectExpr("feature", "0D AS weight_0")
            )

        domains = sorted(n_words)
        n_docs = dict(sampled_labels.groupBy("domain").count().collect())
        overall_prob = F.sum("count") / sum(n_words.values())
        probs = [
            F.sum(F.when(F.col("domain") == d, F.col("count")).otherwise(0))
            / n_words[d]
            for d in domains
        ]
        log_ratios = [
            F.ln((1 - SMOOTHING) * prob / overall_prob + SMOOTHING) for prob in probs
        ]
        weights = counts.groupBy("feature").agg(
            *(ratio.alias(f"weight_{n}") for n, ratio in enumerate(log_ratios))
        )
        return cls(
            domains, [math.log(n_docs[name]) for name in domains], staged(weights)
        )

    def memberships(self, docs: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each ``doc_id`` with its word count as ``n_tokens`` and its ``posteriors`` in domain order.

        Text that is null or has no words gets the priors. Word weights are aggregated map-side, so only one row per
        document is shuffled.
        """
        indices = range(len(self.domains))
        doc_scores = (
            _extract_features(
                deduplicate_by_id(docs.select("doc_id", "text", *extra_cols)),
                "doc_id",
                *extra_cols,
            )
            .join(F.broadcast(self.weights), "feature", "left")
            .groupBy("doc_id", *extra_cols)
            .agg(
                F.count("feature").alias("n_tokens"),
                *(F.sum(f"weight_{n}").alias(f"weight_{n}") for n in indices),
            )
        )
        damping = EVIDENCE_WORDS / F.greatest("n_tokens", F.lit(EVIDENCE_WORDS))
        logits = F.array(
            *(
                self.log_priors[n] + damping * F.zeroifnull(f"weight_{n}")
                for n in indices
            )
        )
        return (
            doc_scores.withColumn("logits", logits)
            .selectExpr(
                "*",
                "transform(logits, logit -> exp(logit - array_max(logits))) AS odds",
            )
            .selectExpr(
                "*",
                "transform(odds, odd -> odd / aggregate(odds, 0D, (a, b) -> a + b)) AS posteriors",
            )
            .select("doc_id", *extra_cols, "n_tokens", "posteriors")
        )


def _extract_features(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per word with its hashed ``feature``. Text without words yields a single null feature."""
    words = docs.select(
        *keep_cols,
        F.explode_outer(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)).alias(
            "word"
        ),
    )
    return words.select(
        *keep_cols,
        F.expr(f"if(word IS NULL, NULL, pmod(xxhash64(word), {FEATURES})) AS feature"),
    )
