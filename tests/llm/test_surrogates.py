"""Tests for surrogate format, gender, script, coreference and uniqueness. All PII and secrets here are synthetic."""

import hmac
import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from skytally.llm.person_names import NAMING_CONVENTIONS
from skytally.llm.surrogate_values import hmac_sha256
from skytally.llm.surrogates import replace_entities
from skytally.operators.lookup import BROADCAST_THRESHOLD_KEY
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    with_conflicting_columns,
)
from tests.support import records, collect_tuples

CYRILLIC, GREEK, LATIN = NAMING_CONVENTIONS

SURROGATE_PATTERNS = {
    "Ada.42@mail7.example.com": r"[A-Z][a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com",
    "почта@пример.рф": r"[а-я]{5}@[а-я]{6}\.рф",
    "+1 (202) 555-0143": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}",
    "+49 30 1234 5678": r"\+49 \d\d \d{4} \d{4}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "378282246310005": r"3\d{14}",
    "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
    "123-45-6789": r"[0-6]\d\d-\d\d-\d{4}",
    "203.0.113.77": r"[12]\d\d\.\d\.[12]\d\d\.\d\d",
    "2001:db8::8a2e:7334": r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4}",
    'token = "00ff00ff12abcdef"': r'token = "\d\d[a-f]{2}\d\d[a-f]{2}\d\d[a-f]{6}"',
    "DB_PASSWORD=Made-up9": r"DB_PASSWORD=[A-Z][a-z]{3}-[a-z]{2}\d",
    "AKIA" + "MADEUP22" * 2: r"AKIA([A-Z]{6}\d\d){2}",
    "born on 1984-07-23": r"born on (19|20)\d\d-(0[1-9]|1[0-2])-(1[3-9]|2[0-8])",
    "DOB: 12/31/1975": r"DOB: (0[1-9]|1[0-2])/(1[3-9]|2[0-8])/(19|20)\d\d",
    "geboren am 3.4.1990": r"geboren am [1-9]\.[1-9]\.(19|20)\d\d",
    "221 Old Quillfeather Street": r"[1-9]\d\d (?!Old)[A-Z][a-z]+ (?!Quill)[A-Z][a-z]+ Street",
    "Federkielstraße 12a": r"(?!Federkiel)[A-Z][a-z]+straße [1-9]\d[a-z]",
    "8, rue de la Plume": r"[1-9], rue de la (?!Plume)[A-Z][a-z]+",
    "Calle del Plumero, 140": r"Calle del (?!Plumero)[A-Z][a-z]+, [1-9]\d\d",
    "Federgasse 198.51.100.24": r"Federgasse [12]\d\d\.\d\d\.[12]\d\d\.\d\d",
}


def pseudonymize_texts(spark, texts, secret="test"):
    return [
        text
        for _, text in sorted(
            collect_tuples(
                replace_entities(make_corpus_df(spark, texts), secret).select(
                    "doc_id", "text"
                )
            )
        )
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("secret", ["short", "long" * 30])
def test_hmac_sha256_matches_stdlib(spark, secret):
    digest = spark.range(1).select(hmac_sha256(secret, lit("é"))).first()[0]
    assert digest == hmac.new(secret.encode(), "é".encode(), "sha256").hexdigest()


def test_surrogates_preserve_format_pass_checksums_and_depend_on_secret(spark):
    clean_text = "Version 1.2.3.4.5 of 2019 2020 2021 2023, 999.1.1.1, at 12:30:45, a@b. The secret: patience. Anna Anna."
    clean_text += " On 1984-07-23 the stubborn 3.4.1990 issue reached Quill Street and 3 Paper Stores."
    texts = [*(f"see {value}, then stop" for value in SURROGATE_PATTERNS), clean_text]
    *pseudonymized_texts, clean_result = pseudonymize_texts(spark, texts)
    surrogates = dict(
        zip(
            SURROGATE_PATTERNS,
            (
                text.removeprefix("see ").removesuffix(", then stop")
                for text in pseudonymized_texts
            ),
        )
    )
    assert clean_result == clean_text
    for original, surrogate in surrogates.items():
        assert surrogate != original and re.fullmatch(
            SURROGATE_PATTERNS[original], surrogate
        )
    for card in (surrogates["4111 1111 1111 1111"], surrogates["378282246310005"]):
        assert (
            sum(
                sum(divmod(int(digit) << i % 2, 10))
                for i, digit in enumerate(extract_digits(card)[::-1])
            )
            % 10
            == 0
        )
    iban = surrogates["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert not set(pseudonymized_texts) & set(pseudonymize_texts(spark, texts, "other"))


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "0"])
def test_names_preserve_gender_script_and_coreference(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_THRESHOLD_KEY, broadcast_bytes)
    texts = [
        "Mary Quillfeather met John Quillfeather and Mary left with QUILLFEATHER",
        "ask Dr. Quillfeather on (202) 555-0143 or ada@example.org",
        "+1 202.555.0143 ADA@EXAMPLE.ORG",
        "Ольга Пескарёва и Иван Пескарёв και Νίκος Φτερόπουλος",
    ]
    story_tokens, request_tokens, contact_tokens, non_latin_tokens = (
        text.split() for text in pseudonymize_texts(spark, texts)
    )
    female_name, surname, _, male_name = story_tokens[:4]
    assert story_tokens == [
        female_name,
        surname,
        "met",
        male_name,
        surname,
        "and",
        female_name,
        "left",
        "with",
        surname.upper(),
    ]
    assert female_name in set(LATIN.female.split()) - {"Mary"} and male_name in set(
        LATIN.male.split()
    ) - {"John"}
    assert (
        request_tokens[:3] == ["ask", "Dr.", surname]
        and surname != "Quillfeather"
        and surname.istitle()
    )
    assert (
        extract_digits("".join(request_tokens[4:6]))
        == extract_digits(contact_tokens[1])
        and request_tokens[-1].upper() == contact_tokens[-1]
    )
    assert (
        non_latin_tokens[0] in CYRILLIC.female
        and non_latin_tokens[3] in CYRILLIC.male
        and non_latin_tokens[6] in GREEK.male
    )
    assert re.fullmatch(
        "[А-Я][а-я]+а [А-Я][а-я]+[вн] [Α-Ω][ά-ώ]+ς", " ".join(non_latin_tokens[1::3])
    )


def test_surrogates_are_unique_in_small_value_domains(spark):
    addresses = [".".join(octets) for octets in product("123456789", repeat=4)][:3000]
    full_names = [f"{name} Quillfeather" for name in LATIN.female.split()]
    address_result, *name_results = pseudonymize_texts(
        spark, [" ".join(addresses), *full_names]
    )
    surrogate_addresses = set(address_result.split())
    surrogate_names = {full_name.split()[0] for full_name in name_results}
    assert len(surrogate_addresses) == 3000 and not surrogate_addresses & set(addresses)
    assert all(
        re.fullmatch(r"\d+(\.\d+){3}", address) for address in surrogate_addresses
    )
    assert len(surrogate_names) == len(full_names) and not surrogate_names & set(
        LATIN.female.split()
    )
    assert {part for name in surrogate_names for part in name.split("-")} <= set(
        LATIN.female.split()
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT} ada@example.org",
        "ada@example.org",
        "ada@example.org",
    ]
    documents_df = make_corpus_df(
        spark, texts, doc_id=[*range(len(texts) - 2), None, None]
    )
    rows = records(
        replace_entities(
            with_conflicting_columns(documents_df, "kinds", "text_key", "n_entities"),
            "test",
        )
    )
    *edge_case_rows, long_row, email_row, duplicate_row = sorted(
        rows, key=lambda row: 99 if row["doc_id"] is None else row["doc_id"]
    )
    assert [(row["text"], row["n_entities"]) for row in edge_case_rows] == [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    assert (
        email_row == duplicate_row
        and email_row["text"] != texts[-1]
        and long_row["text"] == f"{LONG_TEXT} {email_row['text']}"
    )
    assert (
        email_row["n_entities"],
        email_row["entity_kinds"],
        email_row["kinds"],
        email_row["odd.name"],
    ) == (1, ["email"], "own", "own")


def test_handles_empty_input(spark):
    assert replace_entities(make_corpus_df(spark, []), "test").isEmpty()
