"""An interpretable quality classifier: a small ensemble of weighted rules over text statistics.

The fitted rules compile to a single Spark column expression, so scoring a corpus needs no Python UDF or shuffle and
computes only the features referenced by the selected rules.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.measures import measure_column
from quayside.llm.rule_fitting import Path, fit_rules

FEATURES = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "distinct_word_share",
    "doubled_word_share",
    "dup_line_share",
    "symbol_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "exclamation_share",
)
THRESHOLD = 0.7


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of high quality as `intercept` plus the weights of matching rules (Spark SQL conditions)."""

    intercept: float
    rules: dict[str, float]

    def score(self) -> Column:
        """Return the probability that the full `text` is high quality. Never null; null text is scored as empty."""
        terms = [
            f"if({condition}, {weight!r}D, 0D)"
            for condition, weight in self.rules.items()
        ]
        margin = f"aggregate(array({', '.join(['0D', *terms])}), {self.intercept!r}D, (total, term) -> total + term)"
        return measure_column(f"1 / (1 + exp(-{margin}))")

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        return cls(**json.loads(text))


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    features: Sequence[str] = FEATURES,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 3e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model that predicts the `quality` label (0 or 1) from `text` statistics, joining `labels` on `doc_id`.

    Training uses at most `max_examples` labelled documents, sampled by id hash so that the model does not depend on
    partitioning. Labels that are null, invalid or have no matching document are ignored; duplicate and conflicting
    labels each count as an example. Unless both classes are present, every text gets the same score.
    """
    sample_key = F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        sample_key, "doc_id", "quality"
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy("draw", "doc_id", "quality").limit(
        max_examples
    )
    feature_columns = F.inline(
        measure_column(f"array(struct({', '.join(features)}))")
    ).alias(*features)
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    training_df = labelled_df.select("draw", "quality", feature_columns)
    sample = np.array(
        training_df.orderBy(*training_df.columns)
        .limit(max_examples)
        .drop("draw")
        .collect(),
        float,
    )
    sample = sample.reshape(-1, 1 + len(features))

    def path_to_sql(path: Path) -> str:
        return " AND ".join(
            f"{features[i]} {'>' if above else '<='} {threshold!r}D"
            for i, threshold, above in path
        )

    intercept, weights = fit_rules(
        sample[:, 1:], sample[:, 0], trees, depth, penalty, seed
    )
    ranked_paths = sorted(weights, key=lambda path: -abs(weights[path]))
    return RuleEnsemble(
        intercept, {path_to_sql(path): weights[path] for path in ranked_paths}
    )


def classify(
    documents: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score` >= `threshold`) for every row, including duplicates."""
    scored_df = documents.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_score(
    documents: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`."""
    return documents.filter(model.score() >= threshold)
