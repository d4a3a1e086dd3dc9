from collections import Counter

import pytest

from hazardline.llm.domains import UNLABELLED, DomainClassifier
from hazardline.llm.mixing import fit_mixture, temperature_weights
from hazardline.operators import joins, lookups
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.support import collect_records

# Three synthetic domains with small, disjoint alphabets.
LETTERS = {"code": "ab", "law": "klm", "news": "xyz"}
DOMAINS = ["news", "news", "news", "news", "law", "law", "code"]


@pytest.fixture(scope="module")
def corpus(spark):
    def make_row(doc_id: int) -> tuple:
        domain = DOMAINS[doc_id % len(DOMAINS)]
        code_snippet = (
            f" {generate_text(-doc_id, 20, LETTERS['code'])}"
            if doc_id % 10 == 1
            else ""
        )
        return (
            doc_id,
            generate_text(doc_id, 20 + doc_id % 11, LETTERS[domain]) + code_snippet,
            domain,
            "web" if doc_id % 3 else "books",
        )

    return documents(spark, map(make_row, range(3000)))


@pytest.fixture(scope="module")
def classifier(corpus):
    return DomainClassifier.fit(
        corpus,
        corpus.filter("doc_id % 2 = 0").selectExpr("doc_id", "lang AS domain"),
        600,
    )


def test_posteriors_are_accurate_for_unlabelled_docs_and_soft_for_mixed_docs(
    corpus, classifier
):
    memberships = collect_records(
        classifier.memberships(corpus.filter("doc_id % 2 = 1"), "lang")
    )
    assert all(sum(row["posteriors"]) == pytest.approx(1) for row in memberships)
    true_domain_probs = {
        row["doc_id"]: row["posteriors"][classifier.domains.index(row["lang"])]
        for row in memberships
    }
    assert all(
        posterior > 0.99
        for doc_id, posterior in true_domain_probs.items()
        if doc_id % 10 != 1
    )
    assert sum(0.05 < posterior < 0.95 for posterior in true_domain_probs.values()) > 20


def test_expected_and_sampled_token_counts_meet_targets(corpus, classifier):
    domain_weights = {"code": 0.4, "law": 0.35, "news": 0.25}
    source_weights = {"web": 0.5, "books": 0.5}
    mixture = fit_mixture(
        corpus, classifier, domain_weights, source_weights, budget=0.8
    )
    rows = collect_records(mixture.rates)
    token_budget = 0.8 * sum(row["n_tokens"] for row in rows)
    assert all(
        0 <= row["rate"] <= 4 and abs(row["copies"] - row["rate"]) < 1 for row in rows
    )
    for column, tolerance in (("rate", 0.006), ("copies", 0.08)):
        for name, weight in domain_weights.items():
            token_count = sum(
                row["n_tokens"] * row[column] * dict(row["posteriors"])[name]
                for row in rows
            )
            assert token_count == pytest.approx(weight * token_budget, rel=tolerance)
        for name, weight in source_weights.items():
            token_count = sum(
                row["n_tokens"] * row[column] for row in rows if row["source"] == name
            )
            assert token_count == pytest.approx(weight * token_budget, rel=tolerance)
    sampled_counts = Counter(
        row["doc_id"] for row in collect_records(mixture.draw(corpus))
    )
    assert sampled_counts == Counter({row["doc_id"]: row["copies"] for row in rows})


def test_infeasible_targets_clamp_rates_and_report_shortfall(corpus, classifier):
    mixture = fit_mixture(
        corpus,
        classifier,
        {"code": 0.9, "law": 0.1, "absent": 5},
        budget=0.5,
        max_rate=1.0,
    )
    rates = [row["rate"] for row in collect_records(mixture.rates)]
    code_stats = mixture.domains["code"]
    assert 0 <= min(rates) and max(rates) == 1
    assert (
        0.9 * code_stats.supply
        < code_stats.expected
        <= code_stats.supply
        < code_stats.target
    )


@pytest.mark.parametrize("salted", [False, True])
def test_meets_per_source_targets_with_skewed_high_cardinality_sources(
    spark, no_docs, monkeypatch, salted
):
    if salted:
        monkeypatch.setattr(lookups, "BROADCAST_ROWS", 100)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    sources = ["hot"] * 1000 + [f"site{i}" for i in range(2000)] + [None] * 5
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    empty_classifier = DomainClassifier.fit(
        no_docs, no_docs.selectExpr("doc_id", "lang AS domain")
    )
    mixture = fit_mixture(
        docs, empty_classifier, temperature_weights(1), temperature_weights(0.7)
    )

    sizes = Counter(sources)
    scale = len(sources) / sum(size**0.7 for size in sizes.values())
    expected_rates = {source: scale * size**-0.3 for source, size in sizes.items()}
    rates = collect_records(mixture.rates)
    assert len(rates) == len(sources)
    assert all(
        row["rate"] == pytest.approx(expected_rates[row["source"]], rel=0.006)
        for row in rates
    )
    assert {
        row["source"]: row["target"] / row["supply"]
        for row in collect_records(mixture.sources)
    } == pytest.approx(expected_rates)


def test_derived_budget_exhausts_scarce_source_but_ignores_negligible_source(
    spark, classifier
):
    word_counts = {"web": 9000, "books": 3000, "note": 1}
    docs = documents(
        spark,
        [(size, "xyz " * size, "news", source) for source, size in word_counts.items()],
    )
    mixture = fit_mixture(
        docs,
        classifier,
        temperature_weights(1),
        temperature_weights(0.7),
        budget=None,
        max_rate=1.0,
    )
    rates = {row["source"]: row["rate"] for row in collect_records(mixture.rates)}
    assert rates == pytest.approx({"web": 3**-0.3, "books": 1, "note": 1}, rel=0.01)


def test_derived_budget_shrinks_when_domain_and_source_targets_overlap(
    spark, classifier
):
    # Law and books each have a 75% target, so the 100 words in both must make up half of the mixture.
    rows = [
        ("klm " * 100, "law", "books"),
        ("klm " * 200, "law", "web"),
        ("xyz " * 200, "news", "books"),
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    mixture = fit_mixture(
        docs,
        classifier,
        {"law": 3, "news": 1},
        {"books": 3, "web": 1},
        budget=None,
        max_rate=1.0,
    )
    rates = {row["doc_id"]: row["rate"] for row in collect_records(mixture.rates)}
    assert rates == pytest.approx({0: 1, 1: 0.25, 2: 0.25}, abs=0.02)


def test_assigns_rates_to_edge_case_rows_with_and_without_labels(odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "lang AS domain")
    mixture = fit_mixture(
        odd_docs, DomainClassifier.fit(odd_docs, labels), temperature_weights(0.9)
    )
    rates = {row["doc_id"]: row["rate"] for row in collect_records(mixture.rates)}
    assert (
        rates.keys() == get_texts_by_id(make_edge_case_rows()).keys()
        and rates[0] == rates[1] == rates[2] == 0
    )
    sampled_df = mixture.draw(odd_docs)
    assert sampled_df.dtypes == odd_docs.dtypes and sampled_df.count() > 0

    empty_classifier = DomainClassifier.fit(no_docs, labels)
    assert empty_classifier.domains == [UNLABELLED]
    assert {
        row.rate
        for row in fit_mixture(
            odd_docs, empty_classifier, temperature_weights(0.5), budget=0.5
        ).rates.collect()
    } == {0, 0.5}
    assert (
        fit_mixture(no_docs, empty_classifier, temperature_weights(0.5)).rates.collect()
        == []
    )
