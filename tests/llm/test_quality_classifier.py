"""Tests for the rule ensemble, covering held-out accuracy and lasso optimality conditions."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.quality_classifier import (
    RuleEnsemble,
    classify,
    filter_by_score,
    fit_rule_ensemble,
)
from quayside.llm.rule_fitting import fit_rules, holds, lasso_logistic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    with_edge_case_ids,
)
from tests.support.compare import physical_plan, values

LABEL_SCHEMA = "doc_id long, quality int"


def test_lasso_is_optimal_and_drops_irrelevant_features():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(4_000, bool), rng.random((4_000, 12)) < 0.4])
    labels = (rng.logistic(size=4_000) < 3 * design[:, 1] - 2 * design[:, 2]).astype(
        float
    )
    weights = lasso_logistic(design, labels, penalty=0.01)
    gradient = design.T @ (1 / (1 + np.exp(-(design @ weights))) - labels) / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.01, 0.01], abs=1e-5)
        and abs(gradient[3:]).max() <= 0.01
    )


def test_fit_rules_learns_conjunction():
    features = np.random.default_rng(1).random((3_000, 4))
    labels = ((features[:, 0] > 0.5) & (features[:, 2] <= 0.4)).astype(float)
    intercept, rules = fit_rules(
        features[:2_000], labels[:2_000], trees=20, depth=3, penalty=0.005, seed=0
    )
    margins = intercept + sum(
        weight * holds(path, features[2_000:]) for path, weight in rules.items()
    )
    assert np.mean((margins > 0) == labels[2_000:]) > 0.99
    assert len(rules) < 15 and {
        condition.feature for condition in max(rules, key=rules.get)
    } == {0, 2}


def test_score_is_sigmoid_of_intercept_plus_matching_rule_weights(spark):
    model = RuleEnsemble.from_json(
        RuleEnsemble(-1.0, {"n_words > 1 AND capital_share <= 0.5": 3.0}).to_json()
    )
    actual = values(
        classify(
            documents(spark, [(1, "two words"), (2, "TWO WORDS"), (3, None)]), model
        )
    )
    high_score = pytest.approx(1 / (1 + np.exp(-2)))
    low_score = pytest.approx(1 / (1 + np.e))
    assert actual == [(1, high_score, 1), (2, low_score, 0), (3, low_score, 0)]


def test_model_is_independent_of_partitioning_and_scores_edge_case_rows(spark):
    # Every second text is uppercased and labelled low quality.
    texts = [
        (
            doc_id,
            random_text(doc_id, 60).upper() if doc_id % 2 else random_text(doc_id, 60),
        )
        for doc_id in range(200)
    ]
    edge_case_labels = [(None, 1), (3, None), (4, 7), (999, 0), (6, 1)]
    labels_df = spark.createDataFrame(
        [*((doc_id, 1 - doc_id % 2) for doc_id in range(150)), *edge_case_labels],
        LABEL_SCHEMA,
    )
    model = fit_rule_ensemble(documents(spark, texts), labels_df, max_examples=100)
    assert model == fit_rule_ensemble(
        documents(spark, texts[::-1], 1), labels_df.repartition(5), max_examples=100
    )

    filtered_df = filter_by_score(documents(spark, texts), model)
    assert values(filtered_df, "doc_id") == [(doc_id,) for doc_id in range(0, 200, 2)]
    assert_extra_columns_preserved(filtered_df)
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, random_text(0, 100_000)])
    assert classify(documents(spark, rows), model).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(rows)


@pytest.mark.parametrize(("labelled", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labelled, score):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    model = fit_rule_ensemble(docs_df, spark.createDataFrame(labelled, LABEL_SCHEMA))
    assert values(classify(docs_df, model), "score") == [(pytest.approx(score),)] * 2
    assert classify(documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, sample_dir)
    labels_df = queries.read_table(spark, sample_dir, "labels")
    assert not re.search("Python|Arrow|Exchange", physical_plan(scores_df))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out in values(scores_df, "doc_id", "held_out")
    )
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    class_accuracy_df = held_out_df.groupBy("quality").agg(
        F.expr("avg(int(predicted = quality))")
    )
    assert [accuracy > 0.9 for _, accuracy in values(class_accuracy_df)] == [True, True]

    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(F.col("quality") - queries.is_held_out().cast("int"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert values(queries.quality_scores(spark, str(tmp_path))) == values(scores_df)
