import numpy as np
import pytest
from pyspark.sql.functions import lit

from corpusmill.llm.jobs import language_predictions
from corpusmill.llm.language import fit_language_model, identify_languages
from corpusmill.sources.tables import read_table
from tests.llm.corpus import make_documents_df, generate_text

# Synthetic languages: each maps the digits in generated words to a distinct alphabet.
ALPHABETS = {
    "aa": "abcdefghij",
    "bb": "klmnopqrst",
    "bb-other-script": "абвгдежзик",
    "new": "αβγδεζηθικ",
}


def generate_language_text(alphabet, seed, n_words=60):
    return generate_text(seed, n_words).translate(
        str.maketrans("0123456789", ALPHABETS[alphabet], "w")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(name, n), name[:2])
        for name in list(ALPHABETS)[:3]
        for n in range(60)
    ]
    rows += [
        (None, None, "cc"),
        (1, "123", "cc"),
        (1, generate_language_text("new", 1), None),
    ]
    rows += [(2, "zzz uuu zzz", "rare")] * 500
    return fit_language_model(make_documents_df(spark, rows), sample_per_language=50)


def test_held_out_accuracy(spark, data):
    ground_truth = read_table(spark, data, "documents").select("doc_id", "lang")
    rows = language_predictions(spark, data).join(ground_truth, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == ground_truth.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.95
    assert np.mean([row.rejected for row in held_out]) < 0.1
    assert all(0 <= row.score <= 1 for row in rows)


def test_language_can_have_multiple_unit_norm_centroids(model):
    assert set(model.languages) == {"aa", "bb", "rare"}
    assert model.languages.count("bb") > 1 and model.languages.count("rare") == 1
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1, abs=1e-4)


def test_handles_multiple_scripts_unknown_languages_and_edge_cases(spark, model):
    long_text = f"{generate_language_text('aa', 1, 500)} {generate_language_text('bb', 1, 200_000)}"
    expected = {
        generate_language_text("aa", 99).upper(): "aa",
        generate_language_text("bb", 99): "bb",
        long_text: "bb",
    }
    expected |= {
        generate_language_text("bb-other-script", 99): "bb",
        generate_language_text("new", 99): "und",
    }
    expected |= dict.fromkeys([None, "", "12 + 😀 …"], "und")
    docs = make_documents_df(
        spark, [(None, text, "rare") for text in expected] * 2
    ).withColumn("score", lit("x"))
    rows = identify_languages(docs, model).collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.text: row.language for row in rows} == expected
    )
    unknown_row = next(
        row for row in rows if row.text == generate_language_text("new", 99)
    )
    assert unknown_row.rejected and unknown_row.nearest in model.languages
    assert {(row.nearest, row.score) for row in rows if not row.text} == {("und", 0)}


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    [row] = identify_languages(
        make_documents_df(spark, [(1, "some words")]), empty_model
    ).collect()
    assert (row.language, row.nearest, row.score) == ("und", "und", 0)
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []
