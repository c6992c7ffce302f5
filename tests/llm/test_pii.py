"""Tests for PII detection and surrogates. All names, addresses, numbers and secrets are synthetic."""

import ipaddress
import re

import pytest

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.pii import assign_surrogates, pseudonymise
from tillhouse.llm.pii_detection import find_mentions
from tillhouse.llm.pii_names import (
    GIVEN_NAME_TO_GENDER,
    infer_gender_from_family_name,
    detect_script,
)
from tillhouse.llm.pii_surrogates import generate_surrogate, format_surrogate

KEY = b"made-up key"
PII_SAMPLES = [
    ("email", "", "Jo.é-7@mail.example.com"),
    ("phone", "", "+1 (017) 555-0123"),
    ("phone", "", "415.555.0123"),
    ("phone", "", "+49 30 1234 5678"),
    ("card", "", "4111 1111 1111 1111"),
    ("card", "", "378282246310005"),
    ("iban", "", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "", "078-05-1120"),
    ("ipv4", "", "192.0.2.44"),
    ("ipv6", "", "2001:db8::8a2e:370:7334"),
    ("secret", 'TOKEN = "', "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"),
    ("secret", "**api_key**:  `", "made-up-0123"),
    ("secret", "ghp_", "madeUp0123456789madeUp"),
]
NON_PII_TEXTS = [
    "Version 2.0.1 of 2024-05-17 at 10:30:15, order 4111111111111112, build 1.2.3.4.5",
    "999.1.1.1 and 3.4111111111111111 and the password: forgotten, under the Apache License",
    "Anna Anna Anna came. Robin flew @ noon.",
]


def shape(text: str) -> str:
    return re.sub(r"\d", "0", re.sub(r"[^\W\d]", "a", text))


@pytest.mark.parametrize(("kind", "lead", "spelling"), PII_SAMPLES)
def test_surrogate_is_a_different_valid_entity_with_same_format(kind, lead, spelling):
    text = f"see {lead}{spelling}. Next"
    (mention,) = find_mentions(text)
    assert (mention.kind, text[mention.start : mention.end]) == (kind, spelling)
    for attempt in range(4):
        surrogate = generate_surrogate(KEY, kind, mention.value, attempt)
        formatted = format_surrogate(kind, spelling, surrogate)
        assert [detected[2:] for detected in find_mentions(lead + formatted)] == [
            (kind, surrogate)
        ]
        assert formatted != spelling and (
            shape(formatted) == shape(spelling) or kind in ("secret", "ipv6")
        )
    assert generate_surrogate(
        b"other key", kind, mention.value, 0
    ) != generate_surrogate(KEY, kind, mention.value, 0)


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_has_no_false_positives(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    ("before", "spelling", "after"),
    [
        ("in 2024 ", "4111 1111 1111 1111", " was used"),
        ("", "4111 1111 1111 1111", " 0428"),
        ("to ", "BE68 5390 0754 7034", " BANK"),
        ("", "BE68539007547034", " 2024 12"),
        ("call ", "(415) 555 0123", " 9 to 5"),
    ],
)
def test_detects_numbers_despite_adjacent_tokens(before, spelling, after):
    (mention,) = find_mentions(before + spelling + after)
    assert (mention.start, mention.end) == (len(before), len(before + spelling))


def test_name_surrogate_is_consistent_across_titles(spark):
    people = ["Ms Zelda Quill", "Dr Zelda Quill", "Mr Tarn Vole", "Mrs Tarn Vole"]
    result = sorted(
        pseudonymise(documents(spark, list(enumerate(people))), KEY).collect()
    )
    given_names = [row.text.split()[1].lower() for row in result]
    assert given_names[0] == given_names[1] != given_names[2] == given_names[3]
    assert [GIVEN_NAME_TO_GENDER[name] for name in given_names[::2]] == [
        "female",
        "unknown",
    ]


def test_surrogates_are_consistent_across_formats_and_documents(spark, many_partitions):
    rows = [
        (1, "Anna Weber met Mr. Quill; Ms Weber and QUILL left."),
        (2, "Anna Weber"),
        (3, "Ольга Зайцева и Иван Зайцев"),
        (4, "Νίκος Λάμπρος"),
        (5, "+1 (415) 555-0123|415-555-0123|A@EXAMPLE.COM|a@example.com"),
        (6, " , ".join(prefix + spelling for _, prefix, spelling in PII_SAMPLES)),
        (7, f"{generate_text(1, 200_000)} {'a' * 100_000} 192.0.2.44"),
        *[(None, "192.0.2.44")] * 2,
        *enumerate([None, "", *NON_PII_TEXTS], start=10),
    ]
    result = pseudonymise(
        with_conflicting_columns(documents(spark, rows)), KEY
    ).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    texts = {row.doc_id: row.text for row in result}
    surrogates = {
        row.doc_id: [row.text[s.start : s.end] for s in row.surrogates]
        for row in result
    }

    anna, weber, quill, *_ = surrogates[1]
    assert (
        texts[1]
        == f"{anna} {weber} met Mr. {quill}; Ms {weber} and {quill.upper()} left."
    )
    assert (
        texts[2] == f"{anna} {weber}"
        and len({anna, weber, quill, "Anna", "Weber"}) == 5
    )
    given_names = [
        name.lower() for name in (anna, *surrogates[3][::2], surrogates[4][0])
    ]
    assert [GIVEN_NAME_TO_GENDER[name] for name in given_names] == [
        "female",
        "female",
        "male",
        "male",
    ]
    assert [infer_gender_from_family_name(name) for name in surrogates[3][1::2]] == [
        "female",
        "male",
    ]
    assert [detect_script(name) for name in given_names] == [
        detect_script(letter) for letter in "aяяω"
    ]

    long_form, short_form, upper, lower = surrogates[5]
    assert re.sub(r"\D", "", long_form) == "1" + re.sub(r"\D", "", short_form)
    assert upper == lower.upper() != "A@EXAMPLE.COM"
    assert len(surrogates[6]) == len(PII_SAMPLES) and not any(
        original in texts[6] for *_, original in PII_SAMPLES
    )
    assert texts[7] == rows[6][1].replace("192.0.2.44", texts[None])
    assert [texts[n] for n in range(10, 15)] == [None, "", *NON_PII_TEXTS]


def test_resolves_collisions_in_small_value_spaces(spark):
    entities = [("given_name:female", f"name{n}") for n in range(300)]
    entities += [
        ("ipv4", ".".join(str(n))) for n in range(1111, 4000) if "0" not in str(n)
    ]
    entities_df = spark.createDataFrame(entities, "kind string, value string")
    rows = assign_surrogates(entities_df.coalesce(2), KEY).collect()
    assert sorted((row.kind, row.value) for row in rows) == sorted(entities)
    surrogates = {row.surrogate for row in rows}
    assert len(surrogates) == len(entities) and not surrogates & {
        value for _, value in entities
    }
    assert all(
        ipaddress.ip_address(row.surrogate) for row in rows if row.kind == "ipv4"
    )


def test_replaces_pii_in_text_with_invalid_utf8(spark):
    malformed_df = spark.sql(
        "SELECT string(concat(x'ff', binary(' 192.0.2.44'))) AS text"
    )
    assert re.fullmatch(
        r"\ufffd (?!192.0.2.44)[0-9.]{10}", pseudonymise(malformed_df, KEY).first().text
    )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymise(documents(spark, []), KEY).collect() == []
