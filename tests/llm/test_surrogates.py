"""Tests for replacing PII with surrogates. All names, addresses and numbers are fictional."""

from __future__ import annotations

import re
from itertools import product

import pytest

from farehouse.llm.person_names import SCRIPTS
from farehouse.llm.surrogates import replace_personal_data, build_surrogate_table
from farehouse.sources.literals import create_dataframe
from tests.comparing import sort_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text
from tests.plans import recorded_plans

TEXTS = {
    1: "😀 Write to Jo.Doe7@mail.example.com or call +1 (274) 555-0129 from 17.5.238.115.",
    2: "jo.doe7@mail.example.com, 274-555-0129, 123-45-6789 and 4111 1111 1111 1111 but not 4111111111111112",
    3: "Anna Bergström met Mr. Zoltan Bergström. Later Anna left, and Dr. Bergström stayed.",
    4: "Ольга Петрова, Иван Сидоров, Ελένη Παπαδοπούλου, почта@пример.рф",
    5: generate_text(40_000) + " 10.0.0.1" * 3000,
    6: "Version 1.2.3.4.5 of 2024-01-05 cost 1000, says Berlin Daily.",
    7: "Pay GB82 WEST 1234 5698 7654 32 (GB82WEST12345698765432) or BE68 5390 0754 7034 EUR, not ZZ12 3456.",
    8: "My name is Thandiwe O'Dwyer; I met John F. van der Molen. Signed, THANDIWE O'DWYER",
    9: "Меня зовут Василиса. Με λένε Οδυσσέας.",
}


@pytest.fixture(scope="module")
def results(spark):
    docs = make_documents(
        spark, [*TEXTS.items(), (1, TEXTS[1]), (None, TEXTS[1]), *make_edge_case_rows()]
    )
    with recorded_plans() as plans:
        rows = replace_personal_data(docs, "a key").collect()
    assert not re.search("Python|Arrow|Pandas", plans.text())
    return rows


def get_text_and_surrogates(results, doc_id):
    row = next(row for row in results if row.doc_id == doc_id)
    return row.text, [
        (span.kind, row.text[span.start : span.end]) for span in row.surrogates
    ]


def test_replaces_values_and_preserves_formats(results):
    text, surrogates = get_text_and_surrogates(results, 1)
    pattern = r"😀 Write to [A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com or call \+1 \(\d{3}\) \d{3}-\d{4} from "
    assert re.fullmatch(pattern + r"\d\d\.\d\.[12]\d\d\.[12]\d\d\.", text)
    assert [kind for kind, _ in surrogates] == ["email", "phone", "ip"]
    assert not any(value in TEXTS[1] for _, value in surrogates)


def test_surrogates_are_consistent_across_documents_and_formats(results):
    first = dict(get_text_and_surrogates(results, 1)[1])
    second = dict(get_text_and_surrogates(results, 2)[1])
    assert first["email"].lower() == second["email"]
    assert re.findall(r"\d{3,}", first["phone"]) == second["phone"].split("-")


def test_card_surrogates_pass_luhn_check_and_non_pii_numbers_are_unchanged(results):
    text, surrogates = get_text_and_surrogates(results, 2)
    card = dict(surrogates)["card"]
    assert re.fullmatch(r"4\d{3}( \d{4}){3}", card) and card not in TEXTS[2]
    digits = [
        int(char) * (1 + index % 2)
        for index, char in enumerate(reversed(card.replace(" ", "")))
    ]
    assert sum(digit // 10 + digit % 10 for digit in digits) % 10 == 0
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", dict(surrogates)["ssn"])
    assert text.endswith("but not 4111111111111112") and len(surrogates) == 4
    assert get_text_and_surrogates(results, 6) == (TEXTS[6], [])


def test_name_surrogates_preserve_gender_and_coreference(results):
    text, surrogates = get_text_and_surrogates(results, 3)
    names = dict(surrogates)
    woman = names["female_name"]
    man = names["male_name"]
    surname = names["surname"]
    assert (
        text
        == f"{woman} {surname} met Mr. {man} {surname}. Later {woman} left, and Dr. {surname} stayed."
    )
    assert all(
        name in SCRIPTS["Latin"].names[kind].split() and name not in TEXTS[3]
        for kind, name in surrogates
    )


def test_iban_surrogates_preserve_country_format_and_checksum_validity(results):
    text, surrogates = get_text_and_surrogates(results, 7)
    spaced, compact, belgian = (value for kind, value in surrogates if kind == "iban")
    assert text == f"Pay {spaced} ({compact}) or {belgian} EUR, not ZZ12 3456."
    assert (
        re.fullmatch(r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d", spaced)
        and spaced.replace(" ", "") == compact
    )
    assert re.fullmatch(r"BE\d\d( \d{4}){3}", belgian)
    for iban in (compact, belgian.replace(" ", "")):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
        assert iban not in TEXTS[7].replace(" ", "")


def test_unlisted_names_are_detected_from_context_and_matched_in_uppercase(results):
    text, surrogates = get_text_and_surrogates(results, 8)
    assert [kind for kind, _ in surrogates] == [
        "given_name",
        "surname",
        "male_name",
        "surname",
        "given_name",
        "surname",
    ]
    given, surname, other_given, other_surname = (name for _, name in surrogates[:4])
    signature = f"{given} {surname}".upper()
    assert (
        text
        == f"My name is {given} {surname}; I met {other_given} F. van der {other_surname}. Signed, {signature}"
    )
    assert surname != other_surname and not any(
        name in TEXTS[8] for _, name in surrogates
    )
    assert [kind for kind, _ in get_text_and_surrogates(results, 9)[1]] == [
        "female_name",
        "male_name",
    ]


def test_surrogates_preserve_unicode_script(results):
    *names, (_, email) = get_text_and_surrogates(results, 4)[1]
    assert [kind for kind, _ in names[:4]] == [
        "female_name",
        "female_surname",
        "male_name",
        "surname",
    ]
    for script, (kind, name) in zip(
        ["Cyrillic"] * 4 + ["Greek"] * 2, names, strict=True
    ):
        assert name in SCRIPTS[script].names[kind].split() and name not in TEXTS[4]
    assert re.fullmatch(r"[а-я]{5}@[а-я]{6}\.рф", email)


def test_handles_long_duplicate_and_edge_case_rows(results):
    text, surrogates = get_text_and_surrogates(results, 5)
    assert text == TEXTS[5].replace("10.0.0.1", surrogates[0][1]) != TEXTS[5]
    assert (
        sum(row.text == get_text_and_surrogates(results, 1)[0] for row in results) == 3
    )
    assert sort_rows(row[:2] for row in results if not row.surrogates) == sort_rows(
        [(6, TEXTS[6]), *make_edge_case_rows()]
    )


def test_handles_empty_input(spark):
    assert replace_personal_data(make_documents(spark, []), "a key").collect() == []


def test_surrogates_are_unique_and_disjoint_from_input_when_candidates_are_exhausted(
    spark,
):
    entities = [("ip", ".".join(octets)) for octets in product("123456789", repeat=4)]
    entities += [
        ("female_name", f"Ann{a}{b}") for a, b in product("abcdefghij", repeat=2)
    ]
    rows = build_surrogate_table(
        create_dataframe(spark, entities, "kind string, entity string"), "a key"
    ).collect()
    surrogates = {row.surrogate for row in rows}
    assert len(rows) == len(surrogates) == len(entities)
    assert surrogates.isdisjoint(entity for _, entity in entities)


def test_surrogates_are_deterministic_per_key(spark):
    entities = create_dataframe(
        spark, [("email", "someone@example.com")], "kind string, entity string"
    )
    first_a, second_a, first_b = (
        build_surrogate_table(entities, key).first().surrogate
        for key in ("a", "a", "b")
    )
    assert first_a == second_a != first_b
