import itertools
import random
from unittest import mock

import numpy as np
import pytest

from staylake.llm import near_duplicates, queries
from staylake.llm.minhash import (
    NUM_PERMUTATIONS,
    SimilarityConfig,
    estimate_similarity,
    with_signatures,
)
from staylake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lowercase,
    in_order,
    documents_from_texts,
    generate_words,
    stored,
    windows,
    split_words,
)


def shingles(text, width):
    words = split_words(ascii_lowercase(text))
    return set(windows(words, min(width, len(words)))) if words else set()


def brute_force_clusters(rows, config):
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, config.shingle_words)))
        for doc_id, text in rows
    }
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        ):
            min_label, max_label = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component[doc_id],
            doc_id == component[doc_id],
        )
        for doc_id, _ in rows
    )


def apply_random_edits(words, num_edits, rng):
    edited_words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        edited_words[i] = f"new{rng.random()}"
    return edited_words


def as_tuples(df):
    return [tuple(row.values()) for row in in_order(df)]


def test_extract_clusters_match_brute_force(spark, medium_extract):
    expected = brute_force_clusters(
        stored(medium_extract, "documents", "doc_id", "text"), SimilarityConfig(3, 85)
    )
    assert as_tuples(queries.near_duplicate_groups(spark, medium_extract)) == expected


@pytest.mark.parametrize("block_documents", [16, 256])
def test_dense_clusters_near_threshold_match_brute_force(spark, block_documents):
    rng = random.Random(0)
    base_words = generate_words(150, 0)
    variants = [
        apply_random_edits(base_words, rng.randint(2, 5), rng) for _ in range(150)
    ]
    variants += [apply_random_edits(variant, 1, rng) for variant in variants[:50]]
    edit_chain = itertools.accumulate(
        range(30),
        lambda words, _: apply_random_edits(words, 3, rng),
        initial=generate_words(150, 1),
    )
    texts = [
        *map(" ".join, [*variants, *edit_chain]),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "one\ttwo",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows += rows[:3]
    result_df = group_near_duplicates(
        documents(rows), SimilarityConfig(3, 85), block_documents
    )
    assert as_tuples(result_df) == brute_force_clusters(rows, SimilarityConfig(3, 85))


def test_shared_passage_or_template_avoids_all_pairs_comparison(spark):
    passage = generate_words(100, 0)
    template = generate_words(100, 1)
    passage_docs = [passage + generate_words(25, seed) for seed in range(100, 400)]
    # These are not near-duplicates of each other, but each matches the bare template, whose ID is
    # too large for it to be a bucket's representative.
    template_docs = [template + generate_words(12, seed) for seed in range(400, 700)]
    rows = list(
        enumerate(
            map(
                " ".join,
                [*passage_docs, *template_docs, template, passage_docs[200][:-2]],
            )
        )
    )
    tile_counts = []
    original_links_in_tiles = near_duplicates._links_in_tiles

    def links_in_tiles_spy(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_links_in_tiles(tiles_df, *args)

    config = SimilarityConfig(3, 85)
    with mock.patch.object(near_duplicates, "_links_in_tiles", links_in_tiles_spy):
        result_df = group_near_duplicates(documents(rows), config, block_documents=8)
    assert as_tuples(result_df) == brute_force_clusters(rows, config)
    assert tile_counts[0] < config.banding[0] * len(template_docs)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    words = generate_words(104, 0)
    other_words = generate_words(104, 1)
    texts = [
        " ".join(doc_words)
        for doc_words in (words, words[:84], other_words, other_words[:83])
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[0]),
        (None, texts[0]),
        (8, None),
        (9, None),
    ]
    deduplicated_rows = in_order(
        drop_near_duplicates(
            documents(rows).selectExpr("*", "7 AS kept", "8 AS _nth", "9 AS node")
        )
    )
    assert [row["doc_id"] for row in deduplicated_rows] == [0, 2, 3, 8, 9, None, None]
    assert deduplicated_rows[0] == {
        "doc_id": 0,
        "text": texts[0],
        "kept": 7,
        "_nth": 8,
        "node": 9,
    }


def test_odd_sketches_estimate_high_jaccard_similarity_accurately(spark):
    config = SimilarityConfig(1, 85)
    pairs = [
        (words := generate_words(400, seed), words[: 340 + seed % 60])
        for seed in range(300)
    ]
    texts = [" ".join(words) for pair in pairs for words in pair]
    rows = in_order(with_signatures(documents_from_texts(texts), config))
    for (left_words, right_words), left, right in zip(
        pairs, rows[::2], rows[1::2], strict=True
    ):
        hamming_distance = np.bitwise_count(
            (np.array(left["sketch"]) ^ right["sketch"]).view(np.uint64)
        ).sum()
        jaccard = len(set(right_words)) / len(set(left_words))
        assert estimate_similarity(hamming_distance) == pytest.approx(
            jaccard, abs=0.02 + 0.4 * (1 - jaccard)
        )
        assert hamming_distance <= config.max_distance and set(left["bands"]) & set(
            right["bands"]
        )


@pytest.mark.parametrize("percent", [10, 50, 80, 85, 100])
def test_lsh_banding_bounds_false_negative_rate(percent):
    num_bands, rows_per_band = SimilarityConfig(percent=percent).banding
    assert (
        num_bands * rows_per_band <= NUM_PERMUTATIONS
        and (1 - (percent / 100) ** rows_per_band) ** num_bands <= 1e-6
    )
