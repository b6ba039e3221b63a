"""Test toxicity classification on held-out texts. The insults are made-up words."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.abuse_features import Lexicon, WordBatch
from quayside.llm.boosting import fit_calibration, fit_forest
from quayside.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    make_df_with_extra_columns,
    edge_case_documents,
    random_text,
)
from tests.samples import make_df

INSULTS = ["blorgish", "snivet", "grumwit", "fozzle"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text(doc_id: int) -> str:
    """Generate random text, inserting two to four insults when doc_id is a multiple of 4."""
    rng = Random(doc_id)
    words = random_text(doc_id, 20 + doc_id % 200).split()
    for _ in range(rng.randint(2, 4) if doc_id % 4 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_text(doc_id)) for doc_id in range(300)
    ] + edge_case_documents()
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (900, 0), (908, 0), (12_345, 1)]
    return train_toxicity_model(
        make_df_with_extra_columns(spark, rows), make_df(spark, LABEL_SCHEMA, labels)
    )


def test_drop_toxic_filters_held_out_texts_accurately(spark, model):
    docs_df = make_df_with_extra_columns(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000, 1400)]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    misclassified_ids = {row.doc_id for row in filtered_df.collect()} ^ {
        n for n in range(1000, 1400) if n % 4
    }
    assert len(misclassified_ids) <= 4


def test_detects_obfuscated_insults_and_insults_at_end_of_long_text(model):
    texts = [
        f"{random_text(5, 30)} BL0RG1SH!! s.n.i.v.e.t",
        f"{random_text(6, 5000)} gruuuumwit fozzle snivet",
    ]
    assert (model.scores(pa.array(texts)) > 0.5).all()


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = make_df_with_extra_columns(spark, edge_case_documents())
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == docs_df.columns
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score < 0.5 for score in scores
    )
    assert score_toxicity(make_df_with_extra_columns(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_df_with_extra_columns(spark, [(1, "one"), (2, "two")])
    trained_model = train_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert trained_model.scores(pa.array(["", "one", "three"])).tolist() == [score] * 3


def test_features_reflect_style_and_second_person_proximity():
    lexicon = Lexicon(pa.array(["snivet"]), np.array([20.0]))
    pairs = [
        ("you a b c d e f snivet", "a b c d e f you snivet"),
        ("snivet", "SNIVET"),
        ("snivet.", "snivet!"),
        ("snivet", "sn1vet"),
    ]
    for pair in pairs:
        mild, harsh = WordBatch(pa.array(pair)).features(lexicon)
        assert (harsh >= mild).all() and (harsh > mild).any()
    baseline, after_pronoun_doc = (
        WordBatch(pa.array([t, "snivet"])).features(lexicon)[1] for t in ("a", "you")
    )
    assert (baseline == after_pronoun_doc).all()


def test_forest_learns_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 4))
    in_region = (features[:, 0] > 0.4) & (features[:, 1] < 0.6)
    labels = (rng.random(9000) < np.where(in_region, 0.9, 0.1)).astype(int)
    forest = fit_forest(features[:3000], labels[:3000])
    calibration = fit_calibration(
        forest.margins(features[3000:6000]), labels[3000:6000]
    )
    scores = calibration.apply(forest.margins(features[6000:]))
    assert np.abs(scores - np.where(in_region[6000:], 0.9, 0.1)).mean() < 0.05


def test_isotonic_calibration_pools_adjacent_violators():
    margins = np.array([1.0, 2.0, 3.0, 3.0, 4.0, 5.0])
    calibration = fit_calibration(margins, np.array([0, 1, 1, 0, 0, 1]))
    assert calibration.apply(np.array([0, 2, 4, 4.5, 9])).tolist() == [
        0,
        0.5,
        0.5,
        0.75,
        1,
    ]
