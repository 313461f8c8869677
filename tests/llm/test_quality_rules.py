"""Tests for the quality rule cascade and its metrics, using synthetic low-quality texts."""

import random
import re
from collections import Counter

from quayside.llm import queries, sql
from quayside.llm.quality_rules import (
    RULES,
    Cascade,
    RuleEstimate,
    evaluate_rules,
    filter_by_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    with_edge_case_ids,
)
from tests.support.compare import assert_tables_equal, physical_plan, run_sql, values

LOW_QUALITY_TEXTS = {
    "too_short": random_text(0, 19),
    "repeated_phrases": f"{random_text(1, 30)} {random_text(2, 20)} {random_text(1, 30)}",
    "symbol_heavy": random_text(3, 50).replace(" ", " | "),
    "shouting": random_text(4, 50).upper(),
    "mostly_digits": " ".join(str(number**3) for number in range(50)),
    "repeated_lines": "".join(
        f"{word}\nmenu\nhome\nback\n" for word in random_text(5, 20).split()
    ),
    "odd_word_length": " ".join(
        random_text(seed, 9).replace(" ", "") for seed in range(30)
    ),
}


def reference_metrics(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n"], k=size))
        for size in range(0, 200, 3)
    ]
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            *LOW_QUALITY_TEXTS.values(),
            *repetitive_texts,
            "a " * 8,
            "a " * 9,
            f"{random_text(6, 50_000)} " * 2,
        ]
    )
    actual = values(evaluate_rules(documents(spark, rows)).drop("kept"))
    assert Counter(actual) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_its_target_defect_and_keeps_clean_text(spark):
    docs_df = documents(
        spark,
        enumerate(
            [*LOW_QUALITY_TEXTS.values(), random_text(7, 20), random_text(8, 500), None]
        ),
    )
    reasons_df = docs_df.select("doc_id", Cascade.plan(docs_df).rejected_by()).filter(
        "doc_id < 9"
    )
    assert values(reasons_df) == list(enumerate([*LOW_QUALITY_TEXTS, None, None]))
    filtered_df = filter_by_rules(docs_df)
    assert values(filtered_df, "doc_id") == [(7,), (8,)]
    assert_extra_columns_preserved(filtered_df)


def test_rules_are_ordered_by_rejection_rate_per_unit_cost():
    estimates = [
        RuleEstimate("dear", "", 0.9, 9),
        RuleEstimate("idle", "", 0, 1),
        RuleEstimate("keen", "", 0.2, 1),
    ]
    assert [rule.name for rule in Cascade(estimates).steps] == ["keen", "dear", "idle"]


def test_plan_estimates_cost_and_selectivity_from_sample(spark):
    expensive_predicate = "size(filter(sequence(1, 200000 + int(n_words)), number -> sha2(string(number), 256) = '')) >= 0"
    docs_df = documents(spark, enumerate(["a", "b", "c", "long"] * 3))
    first, second = Cascade.plan(
        docs_df, {"dear": expensive_predicate, "cheap": "n_characters = 1"}
    ).steps
    assert (first.name, first.selectivity, second.selectivity) == ("cheap", 0.75, 1)


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = RuleEstimate(
        "trap", "if(n_characters < 5, raise_error('reached'), false)", 0.1, 1
    )
    cascade = Cascade(
        [raising_rule, RuleEstimate("too_short", RULES["too_short"], 0.5, 1)]
    )
    docs_df = documents(spark, [(1, "few"), (2, random_text(0, 30))])
    assert values(docs_df.select("doc_id", cascade.rejected_by())) == [
        (1, "too_short"),
        (2, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_rules(documents(spark, [])).isEmpty()


def test_query_matches_sql_without_python_udfs_or_shuffles(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    result_df = queries.rule_verdicts(spark, input_dir)
    assert_tables_equal(result_df, run_sql(sql.RULE_VERDICTS, input_dir))
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
