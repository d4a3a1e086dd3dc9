import re
from collections import Counter

import pytest

from hazardline.llm.quality import MEASURES, assess_quality, filter_by_quality
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_records


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    ngram = "a b c d e"
    texts = [
        *(text for _, text, *_ in make_edge_case_rows()),
        "a a a a a",
        "a a a a a a",
        f"{ngram} {generate_text(1, 40)} {ngram}",
        f"{ngram} {generate_text(1, 39)} {ngram}",
        "ab c d e f a bc d e f",
        "x\nx\n\n\n \n \nx\r\n<a> & #b",
    ]
    metrics_df = assess_quality(documents(spark, enumerate(texts))).select(
        "doc_id", *MEASURES[:-1]
    )
    assert_same_rows(
        metrics_df,
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    ("rule", "lines"),
    [
        (
            "navigation",
            [
                "Home | News | Sport | Contact.",
                "Skip to main content",
                "» Page 2 of 10.",
            ],
        ),
        (
            "boilerplate",
            ["Copyright 2020 Example. All rights reserved.", "This site uses cookies."],
        ),
        (
            "punctuation",
            ["cheap flights cheap hotels best deals", "BUY!!! NOW!!! $$$ ###"],
        ),
    ],
)
def test_failing_lines_are_removed_and_counted(spark, rule, lines):
    first_line = generate_text(1, 60)
    last_line = f"Our privacy policy is {generate_text(2, 60)} See example.org"
    [result] = collect_records(
        assess_quality(
            documents(
                spark, {1: "\n".join([first_line, *lines, "", "Why not?", last_line])}
            )
        )
    )
    assert result["clean_text"] == f"{first_line}\n\nWhy not?\n{last_line}"
    assert result[f"n_{rule}_lines"] == len(lines) and result["kept"]


def test_rejects_document_when_too_much_text_is_removed(spark):
    menu = " | ".join(generate_text(3, 30).split())
    docs = documents(
        spark,
        {1: f"{menu}\n{generate_text(1, 30)}", 2: f"{menu}\n{generate_text(2, 300)}"},
    )
    assessed_df = assess_quality(docs).select("doc_id", "base_failed", "kept")
    assert_same_rows(assessed_df, [(1, False, False), (2, False, True)])
    assert_same_rows(
        filter_by_quality(docs),
        [(2, generate_text(2, 300), "en", "web", len(generate_text(2, 300)))],
    )


def test_assesses_all_edge_case_rows_and_preserves_schema(odd_docs, no_docs):
    assessed_df = assess_quality(odd_docs)
    filtered_df = filter_by_quality(odd_docs)
    assert assessed_df.count() == len(make_edge_case_rows()) and len(
        set(assessed_df.columns)
    ) == len(assessed_df.columns)
    assert filtered_df.dtypes == odd_docs.dtypes
    counts = Counter(
        (row["doc_id"], row["kept"]) for row in collect_records(filtered_df)
    )
    assert (
        counts[7, "extra"] == 3
        and counts[None, "extra"] == 1
        and not {0, 1, 2, 3} & {doc_id for doc_id, _ in counts}
    )
    assert filter_by_quality(no_docs).count() == 0


def test_filter_plan_has_no_shuffle_or_python_udf(odd_docs):
    plan = filter_by_quality(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
