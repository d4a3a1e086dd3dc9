import random

import numpy as np
import pyarrow as pa
import pytest

from hazardline.llm.languages import LanguageFilters, estimate_true_hits
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import collect_records

# Ten synthetic languages, each with its own alphabet.
ALPHABETS = {
    f"l{n}": "".join(random.Random(n).sample("abcdefghijklmnopqrstuvwxyzäéñ", 9))
    for n in range(10)
}


def examples(seeds: range, num_words: int) -> list[tuple]:
    return [
        (seed, generate_text(seed, num_words, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def filters(spark):
    mislabelled = [(99, generate_text(99, 100, ALPHABETS["l0"]), "l1")]
    return LanguageFilters.fit(documents(spark, examples(range(10), 200) + mislabelled))


def test_classifies_unseen_texts_across_more_than_eight_languages(spark, filters):
    predictions = collect_records(
        filters.predict(documents(spark, examples(range(100, 110), 15)))
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0 < row["score"] <= 1 for row in predictions
    )


def test_prediction_uses_full_text_and_ignores_case(spark, filters):
    text = (
        generate_text(1, 3000, ALPHABETS["l2"])
        + generate_text(2, 9000, ALPHABETS["l9"]).upper()
    )
    assert filters.predict(documents(spark, {1: text})).first().lang_pred == "l9"


def test_hit_estimate_corrects_for_false_positives_in_saturated_filter(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 1500, "abcdefghij"), "rich"),
            (2, generate_text(2, 30, "xyz"), "poor"),
        ],
    )
    model = LanguageFilters.fit(docs, filter_bits=14)
    assert model.false_positives[1] > 0.4
    text = pa.array(
        [generate_text(3, 2000, "klmnopqrstuvw") + generate_text(4, 600, "xyz")]
    )
    assert estimate_true_hits(
        text, model.slices, np.zeros(2)
    ).argmax() == model.languages.index("rich")
    assert estimate_true_hits(
        text, model.slices, model.false_positives
    ).argmax() == model.languages.index("poor")


def test_rare_ngrams_match_every_language_containing_them(spark):
    rows = [(1, "klm " * 100, "brief"), (2, "abab " * 100_000 + "xyzzy klm", "wordy")]
    model = LanguageFilters.fit(documents(spark, rows))
    hits = estimate_true_hits(pa.array(["klm"]), model.slices, model.false_positives)
    assert hits[0] == pytest.approx([9, 9])
    assert model.predict(documents(spark, {1: "xyzzy"})).first().lang_pred == "wordy"


def test_filter_size_scales_with_ngram_count(spark):
    text = generate_text(1, 60_000)
    model = LanguageFilters.fit(documents(spark, {1: text}))
    assert model.slices.shape[1] > 2**20 and model.false_positives[0] < 0.006


def test_save_load_round_trip(spark, filters, tmp_path):
    filters.save(spark, str(tmp_path / "filters"))
    loaded = LanguageFilters.load(spark, str(tmp_path / "filters"))
    assert loaded.languages == filters.languages and np.array_equal(
        loaded.slices, filters.slices
    )
    assert np.array_equal(loaded.typical_slices, filters.typical_slices)


def test_predicts_language_only_for_edge_case_rows_with_letters(
    spark, odd_docs, no_docs
):
    model = LanguageFilters.fit(odd_docs)
    predictions = collect_records(model.predict(odd_docs)) + collect_records(
        model.predict(documents(spark, {1: "12 ... 😀", 2: "ж"}))
    )
    assert len(predictions) == len(make_edge_case_rows()) + 2
    for row in predictions:
        has_letter = any(char.isalpha() for char in row["text"] or "")
        assert (
            row["lang_pred"] in (("de", "en") if has_letter else ("und",))
            and 0 <= row["score"] <= 1
        )
    assert model.predict(no_docs).collect() == []
    assert {
        row.lang_pred
        for row in LanguageFilters.fit(no_docs).predict(odd_docs).collect()
    } == {"und"}
