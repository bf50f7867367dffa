"""Tests for PII sanitisation. All addresses, card numbers, phone numbers and names are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from staylake.llm import queries
from staylake.llm.personal_data import PII_ENTITY_TYPES, EntityType
from staylake.llm.sanitisation import SanitisationPolicy, disclosure_score, sanitise
from staylake.session import settings
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    documents_from_texts,
    generate_sentence,
    sha256,
    stored,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_span_tuples(row):
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def test_pii_spans_match_brute_force_on_extract_without_python_udfs(
    spark, medium_extract
):
    result = queries.personal_data_spans(spark, medium_extract)
    for row, (_, text) in zip(
        in_order(result),
        stored(medium_extract, "documents", "doc_id", "text"),
        strict=True,
    ):
        expected_spans = [":".join(map(str, span)) for span in find_pii_spans(text)]
        assert row["base_sha256"] == sha256(",".join(expected_spans))
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("term")
        ] == expected_spans
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PII_PATTERNS
        )
        assert expected_spans or not row["spans"]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_adjacent_and_overlapping_identifiers_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "1.2.3.4",
        "0256.1.1.1",
        "0" * 30 + "7.0.0.255",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    parts += [*"@.-+_ \n🌴é1", "9" * 25, "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f+g@h.i",
        *("".join(rng.choices(parts, k=8)) for _ in range(600)),
    ]
    for row in in_order(
        sanitise(documents_from_texts(texts), SanitisationPolicy(generalise_at=2))
    ):
        assert get_span_tuples(row) == find_pii_spans(row["text"])
        redacted_indices = {
            i for _, start, end in get_span_tuples(row) for i in range(start, end)
        }
        remaining_text = "".join(
            char
            for i, char in enumerate(row["text"] or "")
            if i not in redacted_indices
        )
        assert re.sub(r"\[[A-Z]+\]", "", row["clean_text"]) == remaining_text


def test_handles_long_character_runs_and_many_matches(spark):
    many_emails = " ".join(f"u{i}@x.example" for i in range(20_000))
    texts = ["1 " * 200_000, "a" * 500_000 + " @", "a@b" + ".c" * 100_000, many_emails]
    rows = in_order(sanitise(documents_from_texts(texts)))
    assert [row["clean_text"] for row in rows] == [
        *texts[:2],
        "[EMAIL]",
        " ".join(["[EMAIL]"] * 20_000),
    ]


def test_terms_are_redacted_by_disclosure_score(spark):
    filler = "the " * 12 + generate_sentence(30, 0)
    texts = [
        f"Ask the baker Zorvath at kim@bakery.example in room 4711, once. {filler} Bye, zorvath.",
        f"ZORVATH, the baker, is KIM@bakery.example in room 4711. {filler}",
        "A perfume is called 4711.",
        *["Copies of lee@mill.example prove nothing about Quillon."] * 3,
        *(f"the baker is in room {i}" for i in range(200)),
    ]
    first, second, unrelated, duplicate, *_ = in_order(
        sanitise(documents_from_texts(texts))
    )
    expected_prefix = (
        "[WORD] the baker [REMOVED] [WORD] [EMAIL] in room [NUMBER], [WORD]."
    )
    assert first["clean_text"] == f"{expected_prefix} {filler} Bye, [REMOVED]."
    assert get_span_tuples(second) == [
        ("term", 0, 7),
        ("email", 23, 41),
        ("term", 50, 54),
    ]
    assert (unrelated["clean_text"], unrelated["spans"]) == (texts[2], [])
    assert (
        duplicate["clean_text"] == "[WORD] [WORD] [EMAIL] [WORD] [WORD] [WORD] [WORD]."
    )


@pytest.mark.parametrize("copies", [1, 2000])
def test_name_near_email_in_one_distinct_text_is_generalised(spark, copies):
    texts = ["Write to Quillon at lee@mill.example."] * copies + [
        "Write to us at noon."
    ] * 2000
    rows = in_order(sanitise(documents_from_texts(texts)))
    assert [row["clean_text"] for row in rows] == [
        "Write to [WORD] at [EMAIL]."
    ] * copies + texts[copies:]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_cooccurrence_counts_every_text_containing_term_and_entity(
    spark, broadcast_limit
):
    # Cover texts with both fewer and more distinct terms than occur near the email address.
    bodies = [
        *("the " * length for length in range(13, 17)),
        *(generate_sentence(200, seed) for seed in range(4)),
    ]
    near_pair_texts = ["Zorvath: kim@bakery.example", "kim@bakery.example (Zorvath)"]
    distant_pair_texts = [f"Zorvath, {body} kim@bakery.example" for body in bodies]
    texts = [
        *near_pair_texts,
        *distant_pair_texts,
        "the kim@bakery.example",
        *bodies * 25,
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        cleaned = [
            row["clean_text"] for row in in_order(sanitise(documents_from_texts(texts)))
        ]
    assert cleaned[:2] == ["[REMOVED]: [EMAIL]", "[EMAIL] ([REMOVED])"]
    assert cleaned[2:10] == [f"[REMOVED], {body} [EMAIL]" for body in bodies]
    assert cleaned[10:] == ["the [EMAIL]", *bodies * 25]


def test_custom_entity_types_can_be_protected(spark):
    texts = [
        "takes fexolin for moonfever",
        "moonfever yields to fexolin",
        *["takes time for it"] * 20,
    ]
    policy = SanitisationPolicy(
        protected=(*PII_ENTITY_TYPES, EntityType("illness", r"\bmoonfever\b"))
    )
    assert (
        in_order(sanitise(documents_from_texts(texts), policy))[0]["clean_text"]
        == "takes [REMOVED] for [ILLNESS]"
    )


def test_disclosure_score_is_mutual_information_over_information_content(spark):
    scores = [
        disclosure_score(lit(3), lit(12), lit(entity_count), 1000)
        for entity_count in (5, 1000)
    ]
    expected = math.log(3 * 1000 / (12 * 5)) / math.log(1000 / 5)
    assert tuple(spark.range(1).select(scores).first()) == (
        pytest.approx(expected),
        None,
    )
