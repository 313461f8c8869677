"""Quality rules evaluated as a short-circuit cascade, using only built-in Spark functions.

A text is rejected if any rule matches, so rules can run in any order and evaluation stops at the first match. Ordering
them by rejections per unit cost minimizes the expected cost. Selectivity and cost are estimated on a sample, which
affects performance but never which texts are rejected.
"""

import time
from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.measures import measure_column, bind_measures
from quayside.runtime import scratch_scope, snapshot

# Rules are Spark SQL conditions over the names in `measures.MEASURES`. A null result does not reject the row.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
}
STYLE_RULES = {
    "symbol_heavy": "symbol_share > 0.05",
    "shouting": "capital_share > 0.4",
    "mostly_digits": "digit_share > 0.5",
    "repeated_lines": "dup_line_share > 0.5",
    "odd_word_length": "mean_word_length NOT BETWEEN 2 AND 20",
}
RULES = BASE_RULES | STYLE_RULES

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SAMPLE_ROWS = 1_000
# Rule timings below this are indistinguishable from noise in job overhead.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class RuleEstimate:
    """A rule with its rejection rate and runtime, as measured on the sample."""

    name: str
    condition: str
    selectivity: float
    seconds: float

    @property
    def rejections_per_cost(self) -> float:
        return self.selectivity / self.seconds


class Cascade:
    """Rules in evaluation order: most rejections per unit cost first, with ties broken by lowest cost."""

    def __init__(self, estimates: Sequence[RuleEstimate]):
        self.steps = sorted(
            estimates, key=lambda rule: (-rule.rejections_per_cost, rule.seconds)
        )

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        rules: Mapping[str, str] = RULES,
        sample_rows: int = _SAMPLE_ROWS,
    ) -> "Cascade":
        """Build a cascade by profiling each rule on about `sample_rows` full texts sampled across `documents`."""
        fraction = min(1.0, sample_rows / max(documents.count(), 1))
        with scratch_scope():
            sample_df = snapshot(
                documents.select("text").sample(fraction, seed=0).repartition(1)
            )
            baseline_seconds = min(
                _profile_rule(sample_df, "body = ''")[1] for _ in range(2)
            )
            profiles = {
                name: _profile_rule(sample_df, condition)
                for name, condition in rules.items()
            }
        return cls(
            [
                RuleEstimate(
                    name,
                    rules[name],
                    selectivity,
                    max(seconds - baseline_seconds, _MIN_SECONDS),
                )
                for name, (selectivity, seconds) in profiles.items()
            ]
        )

    def rejected_by(self) -> Column:
        """Return the name of the first rule that rejects `text`, or null. Measures are computed lazily on first use."""
        names = F.array(*(F.lit(rule.name) for rule in self.steps)).cast(
            "array<string>"
        )
        return F.get(names, F.expr(self.first_rejection()))

    def first_rejection(
        self, bound_measures: Set[str] = frozenset(), step: int = 0
    ) -> str:
        """Return Spark SQL for the index of the first matching rule at or after `step`, reusing `bound_measures`."""
        if step == len(self.steps):
            return "int(NULL)"
        condition = self.steps[step].condition
        return bind_measures(
            condition,
            lambda bound: f"if({condition}, {step}, {self.first_rejection(bound, step + 1)})",
            bound_measures,
        )


def _profile_rule(sample_df: DataFrame, condition: str) -> tuple[float, float]:
    counts_df = sample_df.coalesce(1).agg(
        F.count_if(measure_column(condition)), F.count("*")
    )
    start_time = time.perf_counter()
    ((rejected_count, row_count),) = counts_df.collect()
    return rejected_count / max(row_count, 1), time.perf_counter() - start_time


def filter_by_rules(
    documents: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Return rows whose full `text` passes all rules, evaluated per row. Null or empty text counts as too short."""
    return documents.filter(Cascade.plan(documents, rules).rejected_by().isNull())


def evaluate_rules(
    documents: DataFrame, rules: Mapping[str, str] = STYLE_RULES
) -> DataFrame:
    """Return `doc_id`, the `BASE_MEASURES`, `base_failed` and `kept` for every row, including duplicates.

    `base_failed` is true if any of the `BASE_RULES` matches. Texts that pass go through a cascade of the additional
    `rules`, which reuses the base measures. Null or empty text gets 0 for every measure and fails.
    """
    cascade = Cascade.plan(documents, rules)
    measures_sql = ", ".join(BASE_MEASURES)
    failed_sql = " OR ".join(BASE_RULES.values())

    def build_result_sql(bound_measures: Set[str]) -> str:
        kept_sql = f"if({failed_sql}, false, {cascade.first_rejection(bound_measures)} IS NULL)"
        return f"array(struct({measures_sql}, {failed_sql}, {kept_sql}))"

    evaluated_df = documents.select(
        "doc_id", F.inline(F.expr(bind_measures(measures_sql, build_result_sql)))
    )
    return evaluated_df.toDF("doc_id", *BASE_MEASURES, "base_failed", "kept")
