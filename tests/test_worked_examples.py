"""Test jobs on small synthetic tables against hand-calculated expected values."""

import json
from math import log, sqrt

import pytest

from corpusmill.jobs import JOBS
from tests.support import assert_same_rows, collect_rows, write_tables

POSITIVE_TEXT = "good film, good cast"
HTML_TEXT = "good film,<br>good cast"
NEGATIVE_TEXT = "dull plot &amp; плохо снято"
JANUARY = "2026-02-01T00:30:00+01:00"
FEBRUARY = "2026-02-01T00:30:00+00:00"

# Text lengths are 20, 20, 20, 19, 23, 27, 1 and 100, so Q1 is 19.75 and Q3 is 24. After cleaning
# and exact deduplication they are 20, 20, 19, 23, 0 and 100; the second text is a near-duplicate.
RAW_TEXTS = [
    (1, POSITIVE_TEXT, "1", "a", FEBRUARY),
    (2, POSITIVE_TEXT, "neg", "a", JANUARY),
    (3, POSITIVE_TEXT.upper(), "TRUE", "a", JANUARY),
    (4, "good film good cast", "1", "a", JANUARY),
    (5, HTML_TEXT, None, "rss:b", JANUARY),
    (6, NEGATIVE_TEXT, None, "rss:b", None),
    (7, " ", "1", None, JANUARY),
    (8, "x" * 100, "1", "a", JANUARY),
    (9, None, None, "a", JANUARY),
]


def make_review_row(review_id, task_id, text, *choices):
    results = (
        [{"type": "choices", "value": {"choices": [c] if c else []}}] for c in choices
    )
    task = {
        "data": {"text": text},
        "annotations": [{"result": result} for result in results],
    }
    return review_id, task_id, json.dumps(task)


def score(example_id, true_label, prob_a, prob_b):
    return (
        example_id,
        "m",
        true_label,
        [{"label": "b", "p": prob_b}, {"label": "a", "p": prob_a}],
    )


TABLES = {
    "raw_texts": RAW_TEXTS,
    "annotator_replies": [
        (1, 5, 2, 1, '[{"label": "neg", "confidence": null}]'),
        (
            2,
            5,
            2,
            2,
            'Sure: [{"label": "NEG", "confidence": "0.7"}, {"label": "irony"}, 3]',
        ),
        (3, 8, 2, 1, '```json\n[{"label": "mixed", "confidence": 2}]\n```'),
        (4, 9, 1, 4, '[{"label": "neg", "confidence": 1}]'),
        (5, 1, 1, 3, None),
    ],
    "labeled_texts": [
        (1, "aa bb", "pos", "a", None, "pos", 0.85),
        (2, "aa", "neg", "a", None, "neg", 0.7),
        (3, "aa", "pos", "b", None, "neg", 0.5),
        (4, "?", None, "b", None, "neg", 1.0),
        (5, None, "neg", "b", None, None, None),
    ],
    "review_exports": [
        make_review_row(1, 4, None, "neg", "mixed"),
        make_review_row(2, 4, "?", "pos"),
        make_review_row(3, 1, "aa", "pos"),
        make_review_row(4, 3, "aa", "pos", None),
        (5, 3, "{cut"),
    ],
    "model_scores": [
        *[score(1, "a", 0.5, 0.5)] * 2,
        score(2, "a", 0.4, 0.6),
        score(3, "b", 0.1, 0.9),
        score(4, "c", 0.1, 0.9),
        score(5, None, 0.75, 0.25),
        score(6, None, 0.25, 0.75),
        score(7, None, 0.5, 0.5),
        (8, "m", None, None),
    ],
    "learning_histories": [
        (1, "random", 0, 50, 0.5, 0.25),
        (1, "random", 1, 100, 0.5, 0.5),
        (1, "margin", 0, 50, 0.5, 0.5),
        (1, "margin", 1, 50, 1.0, 0.5),
        (2, "margin", 0, 50, 1.0, 1.0),
    ],
    "advisor_replies": [
        (1, 1, "active_learning", 4, 1, 1, 'Try {"model": "nb", "seed_size": 8}.'),
        (2, 1, "active_learning", 11, 1, 1, '{"model": "NB", "seed_size": 21}'),
        (3, 1, "training", 2, 100, 305, "{cut"),
        (4, 1, "training", 2, 100, 306, None),
    ],
    "documents": [(1, "Aa, x aa AA")],
    "source_specs": [
        {
            "source_id": 1,
            "source_type": "HF_dataset",
            "locator": "h",
            "max_rows": 3,
            "features": [
                {"name": "body"},
                {"name": "class", "class_names": ["no", "yes"]},
            ],
        },
        {"source_id": 2, "source_type": "api", "locator": "u", "label_field": "a.b"},
    ],
    "hub_rows": [
        *(
            (n, 1, "train", json.dumps({"body": f" t{n} ", "class": c}))
            for n, c in enumerate([1, 1, 0, 2, None])
        ),
        (5, 1, "test", '{"body": "other split"}'),
    ],
    "http_responses": [
        (
            1,
            2,
            399,
            '{"items": [], "data": [{"text": " "}, {"text": 42, "a.b": true}]}',
        ),
        (2, 2, 400, '[{"text": "error"}]'),
        (3, 2, 200, '[{"text": "among other things"}, 1]'),
    ],
}

# "aa" appears in three of the four texts; "bb" and "aa bb" appear only in the first.
COMMON, RARE = log(5 / 4) + 1, log(5 / 2) + 1
NORM = sqrt(COMMON**2 + 2 * RARE**2)
POS_ODDS = (
    1 / 4 * (COMMON / NORM + 1) / ((COMMON + 2 * RARE) / NORM + 3) / (3 / 4 * 3 / 5)
)

# Each case is (job name, selected columns with an optional filter condition, expected rows).
CASES = [
    (
        "clean_text_noise",
        "row_id, text: changed",
        [(5, POSITIVE_TEXT), (6, "dull plot & плохо снято"), (7, "")],
    ),
    (
        "normalize_labels",
        "row_id, label: changed",
        [(n, "pos") for n in (1, 3, 4, 7, 8)],
    ),
    ("clean_conservative", "row_id", [1, 3, 4, 6, 7, 8]),
    ("clean_balanced", "row_id", [1, 3, 4, 6]),
    ("clean_aggressive", "row_id, label", [(1, "pos"), (6, None)]),
    ("clean_zscore_preset", "row_id", [1, 3, 4, 5, 6, 8]),
    ("fill_or_drop_nulls", "row_id: policy = 'drop'", [1, 2, 3, 4, 5, 8]),
    ("fill_or_drop_nulls", "row_id: '' in (text, source, collected_at)", [6, 7, 9]),
    (
        "preset_removal_summary",
        "*",
        [
            ("conservative", 9, 6, 1, 2, 0, 0, 0, 300 / 9),
            ("balanced", 9, 4, 1, 2, 0, 2, 0, 500 / 9),
            ("aggressive", 9, 2, 1, 2, 1, 2, 1, 700 / 9),
        ],
    ),
    (
        "dedup_exact",
        "row_id, n_copies, n_labels: row_id in (1, 2, 5)",
        [(1, 2, 2), (5, 1, 0)],
    ),
    (
        "dedup_near_whitespace",
        "row_id, n_copies, n_spellings: row_id < 5",
        [(1, 3, 2), (4, 1, 1)],
    ),
    (
        "dedup_near_punctuation",
        "row_id, n_copies, n_spellings: row_id < 6",
        [(1, 4, 3), (5, 1, 1)],
    ),
    (
        "merge_monthly_collections",
        "row_id, delivery, times_seen: row_id in (1, 2, 6, 7)",
        [(2, "2026-01", 2), (6, "unknown", 1)],
    ),
    (
        "detect_quality_issues",
        "*: metric rlike 'iqr|inconsistent'",
        [
            ("iqr_lower", "", 13.375),
            ("iqr_upper", "", 30.375),
            ("inconsistent_label", "1", 4),
            ("inconsistent_label", "TRUE", 1),
        ],
    ),
    (
        "compare_quality",
        "metric, value_before, value_after",
        [
            *[("total_rows", 9, 2), ("duplicates", 1, 0), ("near_duplicates", 1, 0)],
            *[
                ("length_outliers", 2, 0),
                ("empty_texts", 1, 0),
                ("encoding_issues", 2, 0),
            ],
            *[("short_texts", 2, 0), ("imbalance_ratio", 4, 1)],
        ],
    ),
    (
        "quality_by_source",
        "*: source = 'a'",
        [("a", 6, 1, 1, 1, 2, 0, 1, 0, 0, 35.8, 20, 3)],
    ),
    (
        "flag_row_issues",
        "row_id: is_short or is_duplicate or has_noise",
        [2, 4, 5, 6, 7],
    ),
    (
        "flag_row_issues",
        "row_id: is_outlier or is_near_duplicate or is_missing",
        [3, 7, 8, 9],
    ),
    ("flag_script_mix", "*: is_mixed", [(6, 11, 10, 10 / 21, True)]),
    ("preview_noise", "*", [(5, HTML_TEXT, 2), (6, NEGATIVE_TEXT, 2)]),
    (
        "eda_report",
        "name, value: section = 'source' or name rlike 'avg|positive'",
        [
            *[("a", 6), ("RSS: b", 2), ("unknown", 1)],
            *[("positive", 4), ("avg_chars", 28.75), ("avg_words", 3.125)],
        ],
    ),
    (
        "describe_lengths",
        "measure, minimum, q1, median, q3, maximum",
        [("chars", 1, 19.75, 20, 24, 100), ("words", 0, 2.5, 4, 4, 5)],
    ),
    (
        "length_histograms",
        "bin, n: chart = 'words' and n > 0",
        [(0, 1), (10, 1), (30, 1), (40, 4), (49, 1)],
    ),
    (
        "before_after_lengths",
        "bin, bin_start, bin_end, n: stage = 'cleaned' and n > 0",
        [(0, 20, 20.06, 1), (49, 22.94, 23, 1)],
    ),
    (
        "word_histogram_by_class",
        "*: class_label = 'neg' and n > 0",
        [("neg", 20, 4, 4.025, 1)],
    ),
    (
        "word_boxplot_by_class",
        "*",
        [
            ("pos", 5, 0, 0, 1, 4, 4, 4, 4, 0),
            ("neg", 1, 4, 4, 4, 4, 4, 4, 4, 0),
            ("unlabeled", 2, 3, 3, 3.5, 4, 4.5, 5, 5, 0),
        ],
    ),
    (
        "top_words",
        "*: rank < 5",
        [(1, "good", 10), (2, "cast", 5), (3, "film", 5), (4, "amp", 1)],
    ),
    (
        "top_words_by_class",
        "*: rank = 2",
        [("pos", 2, "cast", 3), ("neg", 2, "cast", 1)],
    ),
    (
        "annotate_with_supplied_classifier",
        "*: row_id between 5 and 7",
        [(5, "pos", 1, False), (6, "neg", 1, False), (7, "neutral", 0.5, True)],
    ),
    (
        "parse_annotator_replies",
        "*: reply_id < 4",
        [
            *[(1, 1, 5, False, "pos", 0, False), (1, 2, 6, False, "pos", 0, False)],
            *[(2, 1, 5, True, "neg", 0.7, False), (2, 2, 6, True, "irony", 0.5, True)],
            *[(3, 1, 8, True, "mixed", 1, False), (3, 2, 9, True, "pos", 0, False)],
        ],
    ),
    ("failed_annotation_batches", "*", [(1, 1, 1, False)]),
    (
        "auto_label_texts",
        "row_id, auto_label, confidence, is_disputed: confidence > 0",
        [(5, "neg", 0.7, False), (6, "pos", 0.5, True), (8, "mixed", 1, False)],
    ),
    (
        "label_unlabeled_only",
        "row_id, auto_label, confidence: row_id > 7",
        [(8, "pos", 1), (9, "pos", 0)],
    ),
    (
        "clean_and_label_corpus",
        "row_id, auto_label, confidence",
        [(1, "pos", 1), (6, "pos", 0.5)],
    ),
    ("examples_per_label", "*", [("pos", 1, 1, "aa bb"), ("neg", 1, 4, "?")]),
    (
        "annotation_quality_report",
        "*",
        [
            (
                5,
                3,
                2 / 3,
                0.4,
                0.7625,
                0.775,
                sqrt(0.136875 / 3),
                1,
                0.2,
                ["neg", "pos"],
                [3, 1],
            )
        ],
    ),
    ("agreement_by_source", "*", [("a", 2, 2, 1, 1, 0), ("b", 3, 1, 0, 0, 1 / 3)]),
    (
        "confidence_histogram",
        "bin, n, n_disputed: n > 0",
        [(0, 1, 1), (7, 1, 0), (14, 1, 0), (19, 1, 0)],
    ),
    (
        "swap_inverted_labels",
        "text_id, label: source_inverted",
        [(3, "neg"), (4, None), (5, "pos")],
    ),
    (
        "parse_review_exports",
        "review_id, readable, choice",
        [
            (1, True, "mixed"),
            (2, True, "pos"),
            (3, True, "pos"),
            (4, True, None),
            (5, False, None),
        ],
    ),
    (
        "import_reviews",
        "text_id, label, auto_label: reviewed",
        [(2, "neg", "pos"), (4, "mixed", "pos")],
    ),
    (
        "review_effect_report",
        "*: stage = 'after'",
        [("after", 5, 4, 0.25, -1 / 3, 0.8375, 1, 2, 2)],
    ),
    ("term_counts", "*", [(1, "aa", 3), (1, "aa aa", 2)]),
    (
        "vocabulary_idf",
        "*",
        [("aa", 1, 3, 3, COMMON), ("aa bb", 2, 1, 1, RARE), ("bb", 3, 1, 1, RARE)],
    ),
    (
        "tfidf_weights",
        "text_id, weight: term = 'aa'",
        [(1, COMMON / NORM), (2, 1), (3, 1)],
    ),
    (
        "tfidf_for_new_texts",
        "*: row_id in (5, 7)",
        [(5, 7, 0, [], []), (7, 0, 0, [], [])],
    ),
    (
        "train_naive_bayes",
        "text_id, probability: class_label = 'pos' and text_id > 2",
        [(3, POS_ODDS / (1 + POS_ODDS)), (4, 0.25)],
    ),
    ("choose_model_by_profile", "*", [(4, 2, 1, 3, 3, 2, "logreg", 50)]),
    (
        "parse_model_advice",
        "parsed, model_key, seed_size",
        [
            (True, "nb", 8),
            (True, "logreg", 55),
            (False, "logreg", None),
            (False, "logreg_balanced", None),
        ],
    ),
    (
        "confusion_matrix",
        "true_label, n: predicted_label = 'a'",
        [("a", 1), ("b", 0), ("c", 0)],
    ),
    (
        "per_class_report",
        "*",
        [
            ("m", "a", 1, 0.5, 2 / 3, 2),
            ("m", "b", 1 / 3, 1, 0.5, 1),
            ("m", "c", 0, 0, 0, 1),
        ],
    ),
    ("evaluation_report", "*", [("m", 4, 3, 0.5, 4 / 9, 0.5, 7 / 18, 11 / 24)]),
    ("select_by_margin", "*", [("m", 1, 7, 0), ("m", 2, 5, 0.5), ("m", 3, 6, 0.5)]),
    ("select_by_entropy", "rank, example_id", [(1, 7), (2, 5), (3, 6)]),
    (
        "active_learning_step",
        "example_id, added_in: example_id in (4, 7, 8)",
        [(4, 0), (7, 1), (8, None)],
    ),
    (
        "learning_curve_table",
        "*: random_f1 = 0.25",
        [(1, 50, None, None, 0.75, 0.5, 0.5, 0.25)],
    ),
    (
        "active_learning_report",
        "strategy, reached_at, saved_pct, is_best",
        [
            ("margin", 50, 50, True),
            ("random", 100, 0, False),
            ("margin", None, None, True),
        ],
    ),
    (
        "strategy_results_across_runs",
        "*",
        [
            ("margin", 2, 2, 0.75, sqrt(0.125), 1, 0, 1, 50),
            ("random", 1, 0, 0.5, None, 1, 0, 1, 0),
        ],
    ),
    ("detect_source_columns", "*", [(1, "body", "class", True, 6, 6, 4)]),
    (
        "load_hub_datasets",
        "text, label: hub_row_id > 1",
        [("t2", "no"), ("t3", None), ("t4", None)],
    ),
    ("stratified_source_cap", "hub_row_id", [0, 2, 3]),
    ("unwrap_api_responses", "*", [(1, 2, "42", "true", "api:u")]),
    ("stream_clean_texts", "row_id", [1, 6, 8]),
    (
        "stream_auto_label",
        "row_id, confidence: answered",
        [(5, 0.7), (6, 0.5), (8, 1), (9, 0)],
    ),
    (
        "stream_review_upsert",
        "*",
        [(2, "neg", "pos", 1, 1, 3), (4, "mixed", "pos", 1, 2, 2)],
    ),
    (
        "stream_daily_source_quality",
        "n_rows, n_short, avg_chars: source = 'a'",
        [(5, 1, 39.75), (1, 0, 20)],
    ),
    ("stream_score_texts", "*: row_id > 7", [(8, "neg", 0.75, False)]),
]


@pytest.fixture(scope="module")
def worked_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize(
    ("name", "view", "expected"), CASES, ids=[case[0] for case in CASES]
)
def test_job_returns_expected_rows(spark, worked_data, name, view, expected):
    columns, _, condition = view.partition(": ")
    actual_df = (
        JOBS[name](spark, worked_data)
        .filter(condition or "true")
        .select(*columns.split(", "))
    )
    expected_rows = (row if isinstance(row, tuple) else (row,) for row in expected)
    assert_same_rows(
        collect_rows(actual_df),
        [dict(zip(actual_df.columns, row, strict=True)) for row in expected_rows],
    )
