"""Column expressions that generate a surrogate with the same kind, script, gender and format as an entity."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    format_string,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from skytally.llm.columns import evaluate_once
from skytally.llm.entities import (
    CASE_INSENSITIVE_KINDS,
    GROUPED_KINDS,
    SEPARATORS,
    STREET_WORDS,
    iban_checksum,
    luhn_checksum,
)
from skytally.llm.person_names import ALPHABETS, NAMING_CONVENTIONS, NamingConvention

# From this attempt on, formats with a small value space are relaxed: given names become double names, octets may
# change length, and the range of birth years widens to a thousand years.
_STRICT_ATTEMPTS = 8

# From this attempt on, the value space is considered exhausted and the surrogate falls back to a collision-free tag.
_FORMAT_PRESERVING_ATTEMPTS = 24


def hmac_sha256(secret: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of `message`."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def generate_candidate(
    secret: str, kind: Column, identity: Column, attempt: Column
) -> Column:
    """Generate a candidate surrogate identity for one attempt. Without the secret, it reveals only the format."""

    def generate_by_kind(seed: Column, randomised: Column) -> Column:
        return (
            when(
                attempt >= _FORMAT_PRESERVING_ATTEMPTS,
                format_string("<%s:%s>", kind, left(seed, lit(24))),
            )
            .when(kind == "name", _generate_name(identity, seed, attempt))
            .when(kind == "email", _generate_email(identity, randomised))
            .when(kind == "card", _generate_card_number(identity, randomised))
            .when(kind == "iban", _generate_iban(identity, randomised))
            .when(kind == "ssn", _generate_ssn(seed))
            .when(kind == "phone", _generate_phone_number(randomised, seed))
            .when(kind == "ipv4", _generate_ipv4_address(identity, seed, attempt))
            .when(kind == "birth_date", _generate_birth_date(identity, seed, attempt))
            .when(kind == "street", _generate_street_address(identity, seed, attempt))
            .otherwise(randomised)
        )

    seed_expr = hmac_sha256(secret, concat_ws(":", kind, attempt, identity))
    return evaluate_once(
        seed_expr,
        lambda seed: evaluate_once(
            _randomise_characters(kind, identity, seed),
            lambda randomised: generate_by_kind(seed, randomised),
        ),
    )


def format_surrogate(kind: Column, value: Column, surrogate: Column) -> Column:
    """Format a surrogate identity to match the separators and letter case of a mention's `value`."""

    def restore_separator(character: Column, index: Column) -> Column:
        position = length(translate(left(value, index + 1), SEPARATORS, ""))
        return when(character.isin(*SEPARATORS), character).otherwise(
            substr(surrogate, position, lit(1))
        )

    def restore_case(character: Column, index: Column) -> Column:
        original = substr(value, index + 1, lit(1))
        return when(original != lower(original), upper(character)).otherwise(character)

    return (
        when(surrogate.startswith("<"), surrogate)
        .when(
            kind.isin(*GROUPED_KINDS),
            array_join(transform(split(value, ""), restore_separator), ""),
        )
        .when(~kind.isin(*CASE_INSENSITIVE_KINDS) | (value == lower(value)), surrogate)
        .when(value == upper(value), upper(surrogate))
        .when(
            kind == "name",
            array_join(
                transform(split(surrogate, "-"), lambda part: initcap(part)), "-"
            ),
        )
        .otherwise(array_join(transform(split(surrogate, ""), restore_case), ""))
    )


def _random_int(limit: Column | int, seed: Column, salt: Column | str) -> Column:
    return pmod(xxhash64(seed, lit(salt)), lit(limit)).cast("int")


def _random_choice(choices: Sequence[str], seed: Column, salt: Column | str) -> Column:
    return split(lit(" ".join(choices)), " ")[_random_int(len(choices), seed, salt)]


def _randomise_characters(kind: Column, identity: Column, seed: Column) -> Column:
    """Replace each letter and digit with a random one of the same class. Hexadecimal text stays hexadecimal."""

    def replace_character(
        character: Column, index: Column, is_hexadecimal: Column
    ) -> Column:
        branches = when(is_hexadecimal & character.rlike("[a-f]"), "abcdef")
        branches = branches.when(is_hexadecimal & character.rlike("[A-F]"), "ABCDEF")
        for pattern, (first, last) in ALPHABETS.items():
            branches = branches.when(
                character.rlike(pattern),
                "".join(map(chr, range(ord(first), ord(last) + 1))),
            )
        alphabet = branches.otherwise(character)
        return evaluate_once(
            alphabet,
            lambda letters: substr(
                letters, _random_int(length(letters), seed, index) + 1, lit(1)
            ),
        )

    def replace_all(is_hexadecimal: Column) -> Column:
        return transform(
            split(identity, ""),
            lambda character, index: replace_character(
                character, index, is_hexadecimal
            ),
        )

    return array_join(
        evaluate_once(
            kind.isin("secret", "ipv6") & identity.rlike(r"^[\p{XDigit}:-]+$"),
            replace_all,
        ),
        "",
    )


def _generate_email(identity: Column, randomised: Column) -> Column:
    """Generate an email address, preserving only the top-level domain."""
    return concat(
        regexp_replace(randomised, r"[^.]+$", ""), substring_index(identity, ".", -1)
    )


def _generate_card_number(identity: Column, randomised: Column) -> Column:
    """Generate a random card number with the original network digit and a valid Luhn check digit."""
    payload = concat(left(identity, lit(1)), substr(randomised, lit(3)))
    return concat(
        payload, ((10 - luhn_checksum(concat(payload, lit("0")))) % 10).cast("string")
    )


def _generate_iban(identity: Column, randomised: Column) -> Column:
    """Generate an IBAN with the original country code, valid check digits and a random BBAN."""
    country = left(identity, lit(2))
    bban = substr(randomised, lit(5))
    check_digits = 98 - iban_checksum(concat(country, lit("00"), bban))
    return format_string("%s%02d%s", country, check_digits, bban)


def _generate_ssn(seed: Column) -> Column:
    """Generate an SSN with a non-zero area, group and serial. Areas from 666 up are skipped, as some are not issued."""
    limits = {"area": 665, "group": 99, "serial": 9999}
    return format_string(
        "%03d%02d%04d",
        *(1 + _random_int(limit, seed, part) for part, limit in limits.items()),
    )


def _generate_phone_number(randomised: Column, seed: Column) -> Column:
    """Generate a phone number with a valid area code and exchange, neither of which may start with 0 or 1."""
    area_digit, exchange_digit = (
        (2 + _random_int(8, seed, part)).cast("string") for part in ("area", "exchange")
    )
    return overlay(overlay(randomised, area_digit, 1), exchange_digit, 4)


def _generate_ipv4_address(identity: Column, seed: Column, attempt: Column) -> Column:
    """Generate an IPv4 address below the multicast range. Strict attempts preserve each octet's digit count."""

    def generate_octet(original: Column, index: Column) -> Column:
        num_digits = when(attempt < _STRICT_ATTEMPTS, length(original))
        low = when(num_digits == 3, 100).when(num_digits == 2, 10).otherwise(1)
        high = (
            when(num_digits == 1, 9)
            .when(num_digits == 2, 99)
            .when(index == 0, 223)
            .otherwise(254)
        )
        return (low + _random_int(high - low + 1, seed, index)).cast("string")

    return array_join(transform(split(identity, r"\."), generate_octet), ".")


def _generate_birth_date(identity: Column, seed: Column, attempt: Column) -> Column:
    """Generate a date in the same format. Possible month fields stay below 13, so either day/month order is valid."""

    def generate_field(original: Column, index: Column) -> Column:
        num_digits = length(original)
        is_day = original.try_cast("int") > 12
        min_year = when(attempt < _STRICT_ATTEMPTS, 1930).otherwise(1000)
        low = when(num_digits == 4, min_year).when(is_day, 13).otherwise(1)
        high = (
            when(num_digits == 4, 2009)
            .when(is_day, 28)
            .when(num_digits == 2, 12)
            .otherwise(9)
        )
        replacement = lpad(
            (low + _random_int(high - low + 1, seed, index)).cast("string"),
            num_digits,
            "0",
        )
        return when(original.rlike(r"\d"), replacement).otherwise(original)

    return array_join(transform(split(identity, r"\b"), generate_field), "")


def _generate_street_address(identity: Column, seed: Column, attempt: Column) -> Column:
    """Generate a street name and house number, preserving the street type and the number's digit count."""

    def replace_token(token: Column, index: Column) -> Column:
        token_seed = concat_ws(":", seed, index)
        house_number = overlay(
            _randomise_characters(lit("street"), token, token_seed),
            (1 + _random_int(9, seed, index)).cast("string"),
            1,
        )
        is_name = token.rlike(rf"^(?!(?:{'|'.join(STREET_WORDS.values())})$)\p{{Lu}}")
        name = initcap(_generate_name(lower(token), token_seed, attempt))
        return (
            when(token.rlike(r"^\d"), house_number).when(is_name, name).otherwise(token)
        )

    return array_join(
        transform(
            split(identity, rf"(?<= )|(?=[ ,]|(?:{STREET_WORDS['de']}) )"),
            replace_token,
        ),
        "",
    )


def _generate_name(identity: Column, seed: Column, attempt: Column) -> Column:
    """Pick a given name of the same gender and script, or generate a surname with an ending of the same gender."""

    def generate_for_convention(convention: NamingConvention) -> Column:
        def pick_given_name(names: list[str]) -> Column:
            second_name = when(
                attempt >= _STRICT_ATTEMPTS, _random_choice(names, seed, "second")
            )
            is_listed = contains(
                lit(f" {' '.join(names)} "), format_string(" %s ", identity)
            )
            return when(
                is_listed,
                concat_ws("-", _random_choice(names, seed, "first"), second_name),
            )

        def generate_syllable(index: Column) -> Column:
            return concat(
                _random_choice(convention.consonants, seed, index),
                _random_choice(convention.vowels, seed, -index),
            )

        stem = array_join(
            transform(
                sequence(lit(1), (2 + attempt / 4).cast("int")), generate_syllable
            ),
            "",
        )
        ending = when(
            identity.rlike(convention.feminine_pattern),
            _random_choice(convention.feminine_endings.split(), seed, "end"),
        )
        surname = concat(
            stem,
            ending.otherwise(
                _random_choice(convention.other_endings.split(), seed, "end")
            ),
        )
        return coalesce(
            pick_given_name(convention.female.lower().split()),
            pick_given_name(convention.male.lower().split()),
            surname,
        )

    *conventions, fallback = NAMING_CONVENTIONS
    script_matches = (
        when(
            identity.rlike(rf"^\p{{Is{convention.script}}}"),
            generate_for_convention(convention),
        )
        for convention in conventions
    )
    return coalesce(*script_matches, generate_for_convention(fallback))
