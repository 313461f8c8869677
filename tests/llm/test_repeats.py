"""Tests for suffix sorting and substring deduplication, using brute-force implementations as references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries, repeats
from quayside.llm.repeats import remove_repeats, repeated_spans
from quayside.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    with_edge_case_ids,
)
from tests.support.compare import values

# Long runs of short patterns, including null bytes, produce suffixes that tie over many difference cover periods.
MOTIFS = st.sampled_from([b"a", b"ab", b"\0", b"\xffab\0", b"abcdefg"])
RUNS = st.lists(st.tuples(MOTIFS, st.integers(1, 200)), max_size=6)
REPETITIVE_BYTES = RUNS.map(
    lambda runs: b"".join(motif * count for motif, count in runs) * 2
)


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + window]
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    result = repeated_spans(documents(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, window), key=repr
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(REPETITIVE_BYTES | st.binary(), st.integers(20, 500))
def test_buckets_respect_size_limit_and_concatenate_to_suffix_array(text, bucket_size):
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
            np.arange(len(text)), bucket_size
        )
    )
    assert max(map(len, buckets)) <= bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("window", [5, 30, 400])
def test_repeated_spans_match_brute_force(spark, window):
    rng = random.Random(window)
    source = random_text(0, 3_000).replace("é", "e")
    halves = [
        source[5_000 : 5_000 + window - 1],
        source[5_000 + window - 1 : 5_000 + 2 * window - 2],
    ]
    boundary_cases = [f"<{source[:window]}>", f"[{source[1_000 : 1_000 + window - 1]}]"]
    periodic = [
        "q" * window,
        "z" * (window + 1),
        "ab" * window,
        f"{'the cat ' * 90}sat {'the cat ' * 51}",
    ]
    spliced = [
        "".join(
            source[start : start + 2 * window]
            for start in rng.sample(range(9_000, 15_000), 3)
        )
        for _ in range(8)
    ]
    long_text = random_text(1, 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        source,
        *halves,
        *boundary_cases,
        *periodic,
        *spliced,
        long_text,
        long_text[60_000:70_000],
    ]
    assert_matches_brute_force(spark, with_edge_case_ids(texts), window)


def test_frequent_passage_is_split_into_bounded_blocks(spark, monkeypatch):
    original_repeated_windows = repeats.repeated_windows

    def find_repeats_with_size_check(text, *args):
        if len(text) > 2 * 3_000 + 200:
            raise OverflowError(len(text))
        return original_repeated_windows(text, *args)

    monkeypatch.setattr(repeats, "repeated_windows", find_repeats_with_size_check)
    shared = [random_text(0, 40), random_text(1, 10)]
    texts = [
        f"{random_text(seed % 190, 15)} {shared[seed % 2]} {random_text(seed % 170 + 500, 15)}"
        for seed in range(2, 400)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 100, block_bytes=3_000)


def test_remove_repeats_preserves_valid_utf8_and_extra_columns(spark):
    # The repeated byte span starts and ends inside multi-byte characters.
    passage = random_text(0, 30)
    duplicate = random_text(1, 30)
    texts = [
        f"aä{passage}éb",
        f"cŤ{passage}èd",
        duplicate,
        duplicate,
        None,
        "",
        "untouched",
    ]
    docs_df = documents(spark, enumerate(texts))
    deduplicated_df = remove_repeats(docs_df, 50)
    assert values(deduplicated_df, "doc_id", "text") == [
        (0, "ab"),
        (1, "cd"),
        (4, None),
        (5, ""),
        (6, "untouched"),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_spans(spark):
    assert repeated_spans(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    expected = brute_force_repeats(
        values(queries.read_table(spark, input_dir, "documents"), "doc_id", "text"), 400
    )
    assert values(queries.repeated_passages(spark, input_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    ]
