"""Test language identification on held-out documents and edge-case rows."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    collect_dicts,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm import jobs
from tillbook.llm.language_id import (
    fit_language_model,
    identify_languages,
    count_ngrams,
)
from tillbook.llm.softmax import Ftrl, fit_temperature

# Synthetic languages with different alphabets.
ALPHABETS = {"north": "abcdeklm", "south": "abcdeøåz", "east": "жзиклмно"}


def test_held_out_documents_are_predicted_and_excluded_from_training(
    spark, medium_dir, tmp_path
):
    predictions_df = jobs.language_predictions(spark, medium_dir)
    rows = predictions_df.join(
        jobs.DOCUMENTS.read(spark, medium_dir), "doc_id"
    ).collect()
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == row.lang for row in held_out])
    assert accuracy > 0.97 and np.mean(
        [row.score for row in held_out]
    ) == pytest.approx(accuracy, abs=0.03)

    modified_rows = [
        (row.doc_id, *(("zzz", "zz") if row.held_out else (row.text, row.lang)))
        for row in rows[::-1]
    ]
    rerun_df = jobs.language_predictions(spark, write_corpus(tmp_path, modified_rows))
    assert sorted(collect_rows(rerun_df.filter("NOT held_out"))) == sorted(
        collect_rows(predictions_df.filter("NOT held_out"))
    )


def test_ngrams_ignore_case_and_punctuation_and_do_not_span_documents():
    counts = count_ngrams(pa.array(["Éa, éA!", None, "éa éa"]))
    first, last = (counts.take(np.array([row])) for row in (0, 2))
    assert first.features.tolist() == last.features.tolist()
    assert sorted(first.values) == sorted(last.values) == [1, 2, 2, 2, 2, 2, 2, 2, 3]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_learns_rare_language_despite_duplicates_and_edge_case_rows(spark):
    class_sizes = {"north": 300, "south": 40, "east": 2}
    rows = [
        (None, random_text(n, 30, ALPHABETS[lang]), lang)
        for lang, size in class_sizes.items()
        for n in range(size)
    ]
    rows += [
        *rows[:1] * 200,
        (1, None, "none"),
        (2, "123", "digits"),
        (3, "unlabelled", None),
    ]
    model = fit_language_model(documents(spark, rows), max_training_rows=60)
    assert model.languages == sorted(ALPHABETS)

    texts = [
        *(random_text("new", 12, alphabet) for alphabet in ALPHABETS.values()),
        random_text(0, 250_000, ALPHABETS["south"]),
    ]
    input_df = with_conflicting_columns(
        documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS])), "score"
    )
    predictions = collect_dicts(identify_languages(input_df, model))
    assert [row["lang_pred"] for row in predictions[:4]] == [*ALPHABETS, "south"]
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == (0 < row["score"] <= 1) == has_letter
    assert_columns_preserved(predictions)


def test_l1_penalty_increases_sparsity_and_model_without_labels_predicts_und(spark):
    docs = documents(
        spark,
        [
            (n, random_text(n, 30, ALPHABETS[lang]), lang)
            for lang in ALPHABETS
            for n in range(30)
        ],
    )
    dense_size, sparse_size = (
        fit_language_model(docs, settings=Ftrl(l1=l1)).weights.size for l1 in (0.0, 0.5)
    )
    assert 0 < sparse_size < dense_size / 4
    model = fit_language_model(docs.filter("lang IS NULL"))
    assert set(
        collect_rows(identify_languages(docs, model).select("lang_pred", "score"))
    ) == {("und", 0)}
