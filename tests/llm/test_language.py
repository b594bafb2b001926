import random

import numpy as np
import pytest

from orthant.llm.language import drop_rejected, fit_language_model, identify_language
from orthant.llm.queries import document_languages
from tests.llm.support import SYLLABLES, random_text, table, with_conflicting_columns
from tests.support import to_multiset

LABELLED_SCHEMA = "text string, lang string"
LATIN_TO_GREEK = str.maketrans("kaiutnm", "καιυτνμ")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, rng.randint(5, 200), lang), lang)
        for lang in SYLLABLES
        for _ in range(80)
    ]
    rows += [(random_text(rng, 80).translate(LATIN_TO_GREEK), "ka") for _ in range(40)]
    rows += [(None, "ka"), ("", "ka"), ("123", "digits"), ("or er", None), rows[0]]
    return with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA), "language key")


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_identifies_known_languages_and_rejects_other_text(spark, model):
    rng = random.Random(1)
    cases = [
        (random_text(rng, n, lang).upper(), lang, False)
        for lang in SYLLABLES
        for n in (2, 50)
    ]
    cases += [
        (random_text(rng, 200, "or") + random_text(rng, 300_000, "sz"), "sz", False)
    ]
    cases += [(text, "und", True) for text in (None, None, "", " 12 ?! 😀 ²")]
    docs = with_conflicting_columns(
        table(spark, [(None, c[0]) for c in cases]), "lang_pred score document"
    )
    predictions = identify_language(docs, model)
    assert to_multiset(
        predictions.select("text", "lang_pred", "rejected")
    ) == to_multiset(cases)
    assert (
        predictions.filter("score < 0 OR score > 1 OR (score = 0) != rejected").count()
        == 0
    )
    accepted = drop_rejected(docs, model)
    assert accepted.dtypes == docs.dtypes
    assert to_multiset(accepted.select("text")) == to_multiset(
        case[:1] for case in cases if not case[2]
    )


def test_fits_centroid_per_script_and_rejects_unknown_script(spark, model):
    texts = [
        random_text(random.Random(2), 80).translate(LATIN_TO_GREEK),
        "это выдуманный текст для проверки",
    ]
    greek, unknown = sorted(
        identify_language(table(spark, enumerate(texts)), model).collect()
    )
    assert (greek.lang_pred, greek.rejected) == ("ka", False)
    assert greek.score > 0.85
    assert unknown.rejected
    assert unknown.lang_pred in SYLLABLES


def test_model_is_independent_of_partitioning(training, model):
    assert np.array_equal(
        fit_language_model(training.repartition(5)).centroids, model.centroids
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert identify_language(table(spark, []), model).collect() == []
    assert identify_language(table(spark, [(1, "ka")]), model).first()[2:] == (
        "und",
        0,
        True,
    )


def test_held_out_accuracy_and_rejection_rate(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    docs = spark.read.parquet(str(sf_dir / "documents.parquet"))
    held_out = (
        document_languages(spark, str(sf_dir)).filter("held_out").join(docs, "doc_id")
    )
    accuracy, rejection_rate = held_out.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98
    assert rejection_rate < 0.005
