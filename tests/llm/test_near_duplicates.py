"""Test clustering against brute force, and weighted MinHash against exact Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, replace_words, prose, with_conflicting_columns
from tests.support.comparison import collect_sorted_rows
from tillsight.llm import band_links, near_duplicates
from tillsight.llm.kernels.weighted_sets import weighted_samples
from tillsight.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def brute_force_clusters(texts):
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    def is_similar(left, right):
        return (left & right).total() >= 0.8 * (left | right).total()

    tf = {text: count_shingles(text.split()) for text in texts}
    doc_freq = Counter(shingle for counts in tf.values() for shingle in counts)
    idf = {
        shingle: 1 + math.log((1 + len(tf)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    weighted = [Counter({s: n * idf[s] for s, n in tf[text].items()}) for text in texts]
    unweighted = [Counter(set(tf[text])) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and any(
            is_similar(sets[a], sets[b]) for sets in (weighted, unweighted)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def test_sample_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    elements = rng.integers(-(2**63), 2**63, 600)
    left = rng.uniform(0.1, 30, 600)
    right = left * rng.choice([0.3, 1, 1, 1, 2], 600)
    collision_rate = np.equal(
        *(weighted_samples(elements, w, 8000) for w in (left, right))
    ).mean()
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert collision_rate == pytest.approx(similarity, abs=0.02)


@pytest.mark.parametrize("crowded", [False, True])
def test_clusters_match_brute_force(spark, request, monkeypatch, crowded):
    if crowded:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(band_links, "BLOCK_BYTES", 5 * band_links.TEXT_BYTES)
        monkeypatch.setattr(near_duplicates, "PILOT_SHARE", 1.0)
    rng = random.Random(0)
    notice = prose("notice", 30)
    texts = [f"{notice} {prose(n, 6)}" for n in range(25)] + [prose("copied", 40)] * 20
    for group_id, size in enumerate([70, 12, 12, 6, 3, 2, 2, 2]):
        variants = [prose(f"family {group_id}", 160)]
        for n in range(size):
            positions = rng.sample(range(160), rng.randint(1, 5))
            variants.append(replace_words(rng.choice(variants), positions, f"edit{n}x"))
        texts += variants
    texts += [f"{prose('loop', 9)} " * n for n in (10, 11, 20)]
    rng.shuffle(texts)
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id"
    ) == brute_force_clusters(texts)


def test_large_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    original = prose("copied", 600)
    template = prose("form", 150)
    texts = [replace_words(original, [n % 600], f"edit{n}x") for n in range(1500)]
    texts += [replace_words(template, [70], f"name{n}x") for n in range(1500)]
    verify, row_counts = band_links._verified, []

    def count_and_verify(tiles, *args):
        row_counts.append(tiles.count())
        return verify(tiles, *args)

    monkeypatch.setattr(band_links, "_verified", count_and_verify)
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert Counter(collect_sorted_rows(clusters_df, "class_size")) == {(1500,): 3000}
    assert sum(row_counts) < 1.1 * len(texts)


@pytest.mark.parametrize("n_copies", [2, 300])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, n_copies):
    rng = random.Random(0)
    original = prose("original", 150)
    variants = [
        replace_words(original, rng.sample(range(150), 3), f"v{n % 9}x")
        for n in range(n_copies)
    ]
    texts = [original, *variants, *(prose(n, 40) for n in range(50))]
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    expected = [(n, 0 if n <= n_copies else n) for n in range(len(texts))]
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == expected


def test_finds_duplicate_despite_added_boilerplate(spark):
    article = prose("article", 100)
    notice = prose("notice", 50)
    texts = [
        article,
        f"{article} {notice}",
        *(f"{prose(n, 40)} {notice}" for n in range(100)),
    ]
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        clusters_df.filter("class_size > 1"), "doc_id", "class_id"
    ) == [(0, 0), (1, 0)]


def test_shared_repeated_phrase_does_not_cluster_distinct_texts(spark):
    texts = [prose(n, 40) + " and again" * 200 for n in range(100)]
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(clusters_df, "class_size") == [(1,)] * 100


def test_texts_below_threshold_stay_separate_without_all_pairs_comparison(
    spark, monkeypatch
):
    template = prose("form", 150)
    texts = [
        replace_words(template, [30, 60, 90, 120], f"name{n}x") for n in range(1500)
    ]
    verify, row_counts = band_links._verified, []

    def count_and_verify(tiles, *args):
        row_counts.append(tiles.count())
        return verify(tiles, *args)

    monkeypatch.setattr(band_links, "_verified", count_and_verify)
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert Counter(collect_sorted_rows(clusters_df, "class_size")) == {(1,): 1500}
    assert sum(row_counts) < 1.1 * len(texts)


def test_keeps_exactly_one_row_per_cluster(spark):
    long_text = prose("long", 60_000)
    rows = [
        *[(1, "same row")] * 3,
        (None, "Same,\nrow!"),
        (2, None),
        (3, ""),
        (4, "???"),
        (5, "!!!"),
        (6, long_text),
        (7, replace_words(long_text, [5])),
        (8, f"{long_text[: len(long_text) // 2]} {prose('other end', 30_000)}"),
        (9, "one id"),
        (9, "with two texts"),
        (None, "no id"),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        1,
        2,
        4,
        5,
        6,
        8,
        9,
        9,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
