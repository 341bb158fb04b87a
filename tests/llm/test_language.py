"""Test language identification on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.documents import read_table
from starforge.llm.language import Ftrl, fit_language_model, identify_language
from starforge.llm.queries import language_predictions
from starforge.session import create_local_dataframe
from tests.llm.corpora import SENTENCE, create_documents_df, read_table_rows


def create_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string")


def test_held_out_accuracy(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_scores_are_calibrated_when_labels_are_noisy(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    random_label = F.lit(["de", "en", "es", "fr"])[F.pmod(F.hash("doc_id"), F.lit(4))]
    noisy_df = docs.withColumn(
        "lang", F.when(F.col("doc_id") % 3 == 0, random_label).otherwise(F.col("lang"))
    )
    predictions_df = identify_language(
        noisy_df.filter("doc_id % 2 = 1"),
        fit_language_model(noisy_df.filter("doc_id % 2 = 0")),
    )
    accuracy, confidence = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy < 0.8 and confidence == pytest.approx(accuracy, abs=0.1)


def test_l1_penalty_makes_weights_sparse(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    dense, sparse = (
        fit_language_model(docs, 20, Ftrl(l1=l1, passes=1)).weights for l1 in (0, 0.05)
    )
    assert 0 < np.count_nonzero(sparse) < np.count_nonzero(dense) / 3


def test_handles_edge_cases(spark):
    training = [
        *[(SENTENCE, "en")] * 2,
        ("быстрая лиса", "ru"),
        (None, "xx"),
        ("123", "xx"),
        ("words", None),
    ]
    model = fit_language_model(create_labelled_df(spark, training))
    cases = {
        None: "und",
        "": "und",
        "12 ² ... 😀": "und",
        "The lazy dog": "en",
        "ЛИСА": "ru",
        "лиса " * 100_000: "ru",
    }
    predictions = identify_language(
        create_documents_df(spark, [(None, text) for text in cases]), model
    ).collect()
    assert (
        model.languages == ("en", "ru")
        and {row.text: row.lang_pred for row in predictions} == cases
    )
    assert all((row.score > 0.5) == (row.lang_pred != "und") for row in predictions)
    assert identify_language(
        create_documents_df(spark, [(1, "語")]), model
    ).first().score == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(
    ("training", "expected"), [([], ("und", 0.0)), ([(SENTENCE, "en")], ("en", 1.0))]
)
def test_fewer_than_two_languages(spark, training, expected):
    model = fit_language_model(create_labelled_df(spark, training))
    assert (
        identify_language(create_documents_df(spark, [(1, "any text")]), model).first()[
            2:
        ]
        == expected
    )
