"""Spark SQL expressions for statistics of a `text` column, used by the quality rules and the quality classifier.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and lines without words are ignored.
Null text is treated as an empty string, and ratios with a zero denominator are 0.
"""

import re
from collections.abc import Callable, Set

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.plans import let

_WINDOW = 8


def _double_ngram_hashes(ngrams: str, n: int) -> str:
    """Build SQL that combines the word n-grams at each position into 64-bit hashes of 2n-grams."""
    return f"zip_with({ngrams}, slice({ngrams}, {n + 1}, size({ngrams})), (first, second) -> xxhash64(first, second))"


# Listed in dependency order: a measure may only reference those above it.
MEASURES = {
    "body": "coalesce(text, '')",
    "words": r"array_remove(split(body, r'\s+'), '')",
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(length(array_join(words, '')))",
    "n_distinct_words": "bigint(size(array_distinct(words)))",
    "n_doubled_words": "bigint(size(filter(words, (word, i) -> word = get(words, i - 1))))",
    "n_characters": "bigint(length(body))",
    "n_symbols": "bigint(regexp_count(body, '[#*$%&|<>]'))",
    "n_capitals": r"bigint(regexp_count(body, r'\p{Lu}'))",
    "n_digits": "bigint(regexp_count(body, '[0-9]'))",
    "n_stops": "bigint(octet_length(body) - octet_length(replace(body, '.')))",
    "n_exclamations": "bigint(octet_length(body) - octet_length(replace(body, '!')))",
    "lines": r"filter(split(body, '\n'), line -> line RLIKE r'\S')",
    "n_lines": "bigint(size(lines))",
    "n_dup_lines": "n_lines - size(array_distinct(lines))",
    "word_pairs": _double_ngram_hashes("words", 1),
    "word_fours": _double_ngram_hashes("word_pairs", 2),
    "windows": f"slice({_double_ngram_hashes('word_fours', 4)}, 1, int(greatest(n_words - {_WINDOW - 1}, 0)))",
    # Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    "sorted_windows": """if(
        size(array_distinct(windows)) = size(windows),
        array(),
        sort_array(transform(windows, (phrase, i) -> named_struct('phrase', phrase, 'start', i))))""",
    "repeat_starts": """sort_array(filter(
        sorted_windows,
        (one, i) -> one.phrase IN (get(sorted_windows, i - 1).phrase, get(sorted_windows, i + 1).phrase)).start)""",
    "n_repeat_words": f"""aggregate(
        transform(repeat_starts, (start, i) -> least({_WINDOW}, get(repeat_starts, i + 1) - start)),
        0L,
        (total, covered) -> total + covered)""",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "doubled_word_share": "n_doubled_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(n_characters, 1)",
    "capital_share": "n_capitals / greatest(n_characters, 1)",
    "digit_share": "n_digits / greatest(n_characters, 1)",
    "stop_share": "n_stops / greatest(n_characters, 1)",
    "exclamation_share": "n_exclamations / greatest(n_characters, 1)",
}


def measure_column(expression: str) -> Column:
    """Convert a Spark SQL expression over measure names to a column that evaluates each measure once."""
    return F.expr(bind_measures(expression, lambda _: expression))


def bind_measures(
    expression: str,
    build_body: Callable[[Set[str]], str],
    bound: Set[str] = frozenset(),
) -> str:
    """Wrap the SQL from `build_body` in bindings for the measures `expression` needs, except those already `bound`.

    `build_body` receives the names of all measures in scope.
    """
    required = _referenced_measures(expression)
    for name in reversed(MEASURES):
        if name in required - bound:
            required |= _referenced_measures(MEASURES[name])
    sql = build_body(bound | required)
    for name in reversed(MEASURES):
        if name in required - bound:
            sql = let(name, MEASURES[name], sql)
    return sql


def _referenced_measures(expression: str) -> set[str]:
    return set(re.findall(r"\w+", expression)) & MEASURES.keys()
