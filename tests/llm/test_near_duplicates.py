"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import near_duplicates, queries, sql
from quayside.llm.minhash import LSHConfig, CirculantMinHash
from quayside.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)
from tests.support.compare import assert_tables_equal, run_sql, values


def brute_force_groups(texts: list, width: int) -> list[tuple]:
    tokenized = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    shingles = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(LSHConfig(bands=4, rows=3, dimension=64))
    shingles = np.array([3, -70, 1 << 40, 17, 63])
    indices = minhash.scramble[shingles % 64]
    assert sorted(minhash.scramble) == sorted(minhash.shifted) == list(range(64))
    assert minhash.signature(shingles).tolist() == [
        np.roll(minhash.shifted, -k)[indices].min() for k in range(12)
    ]


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = CirculantMinHash(LSHConfig())
    shingles = np.random.default_rng(0).integers(1 << 62, size=(200, 1_000))
    matches = np.array(
        [
            minhash.signature(union[:900]) == minhash.signature(union[100:])
            for union in shingles
        ]
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.reshape(-1, 6).all(axis=1).mean() == pytest.approx(0.8**6, abs=0.02)


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    chain = [random_text(1, 150)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 12 // width, step))
    unique_words = [f"w{i}" for i in range(99 + width)]
    at_threshold = [
        " ".join(unique_words),
        " ".join(unique_words[20:]),
        " ".join(unique_words[:-21]),
    ]
    borderline = [
        apply_random_edits(random_text(2, 60 * width), 2 + seed % 4, seed)
        for seed in range(120)
    ]
    long_texts = [
        random_text(3, 30_000),
        apply_random_edits(random_text(3, 30_000), 100, 0),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        *chain[::2],
        *chain[1::2],
        *at_threshold,
        *borderline,
        *long_texts,
    ]
    assert values(
        near_duplicate_groups(documents(spark, enumerate(texts)), width)
    ) == brute_force_groups(texts, width)


def test_large_groups_and_shared_passages_require_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", count_and_confirm)
    overlapping = [
        f"{random_text(5, 100)} {random_text(100 + seed, 25)}" for seed in range(300)
    ]
    texts = [
        *(apply_random_edits(random_text(4, 120), 2, seed) for seed in range(300)),
        *[random_text(6, 50)] * 300,
        *overlapping,
    ]
    texts += [apply_random_edits(text, 3, 0) for text in overlapping[::50]]
    assert values(
        near_duplicate_groups(documents(spark, enumerate(texts)), 2)
    ) == brute_force_groups(texts, 2)
    assert sum(pair_counts) < 2 * len(texts)


def test_handles_edge_case_ids_and_preserves_extra_columns(spark):
    text = random_text(1, 40)
    other_text = random_text(2, 40)
    df = documents(
        spark,
        [
            (None, text),
            (-4, text),
            (-4, text),
            (3, text),
            (5, None),
            (6, None),
            (7, other_text),
        ],
    )
    deduplicated_df = drop_near_duplicates(df)
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (-4, text),
        (5, None),
        (6, None),
        (7, other_text),
    ]
    assert deduplicated_df.columns == df.columns
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        queries.near_duplicate_documents(spark, sample_dir),
        run_sql(sql.NEAR_DUPLICATE_GROUPS, sample_dir),
    )
