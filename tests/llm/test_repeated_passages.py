import random

import pytest

from staylake.llm import queries
from staylake.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    generate_words,
    sha256,
    stored,
    windows,
    remove_spans,
    split_words,
)


def expected_remaining_words(rows, window_size):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in windows(split_words(text), window_size):
            first_doc_ids.setdefault(window, doc_id)

    def get_remaining_words(doc_id, text):
        words = split_words(text)
        if doc_id is None:
            return words
        repeat_starts = [
            i
            for i, window in enumerate(windows(words, window_size))
            if first_doc_ids[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in repeat_starts for offset in range(window_size)
        }
        return [word for i, word in enumerate(words) if i not in removed_indices]

    return {row: get_remaining_words(*row) for row in rows}


def test_passage_removals_match_brute_force_on_extract(spark, medium_extract):
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(remaining),
            sha256(" ".join(remaining)),
        )
        for (doc_id, text), remaining in expected_remaining_words(
            stored(medium_extract, "documents", "doc_id", "text"), 50
        ).items()
    ]
    assert [
        tuple(row.values())
        for row in in_order(queries.passage_removals(spark, medium_extract))
    ] == expected
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


@pytest.mark.parametrize("bucket_bytes, fan_out", [(2000, 4), (2**22, 4096)])
def test_edge_cases_match_brute_force_regardless_of_bucketing(
    spark, bucket_bytes, fan_out
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(rng.choices(["a", "A", "é\n", "🌴"], k=40)) for _ in range(60)),
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts, strict=True))
    rows += [
        rows[-1],
        (rows[-2][0], texts[-3]),
        (None, texts[-4]),
        (2**62, texts[-5]),
        (-(2**63), texts[-6]),
    ]
    expected = expected_remaining_words(rows, 5)
    result = in_order(
        remove_repeated_passages(
            documents(rows).repartition(3), 5, bucket_bytes, fan_out
        )
    )
    assert len(result) == len(rows)
    for row in result:
        assert split_words(row["clean_text"]) == expected[row["doc_id"], row["text"]]
        assert row["clean_text"] == remove_spans(row["text"], row["spans"])
        assert row["n_words"] - row["n_removed"] == len(split_words(row["clean_text"]))


def test_merges_overlapping_windows_and_keeps_passage_only_in_first_document(spark):
    passage = " ".join(generate_words(120, 0))
    short_passage = " ".join(generate_words(49, 1))
    rows = [
        (doc_id, f"{short_passage} a{doc_id} {passage} b{doc_id} {passage}")
        for doc_id in range(500)
    ]
    first_row, *later_rows = in_order(remove_repeated_passages(documents(rows)))
    assert first_row["clean_text"] == first_row["text"]
    assert {(row["n_removed"], len(row["spans"])) for row in later_rows} == {(240, 2)}
