"""PII and secret detection using column expressions.

A mention consists of a prefix to preserve, such as a country code or `password=`, and a value to redact. Its
identity is the value normalised for case and separators, so different formats of the same entity compare equal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sort_array,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
)

from skytally.llm.columns import evaluate_once
from skytally.llm.person_names import NAMING_CONVENTIONS, TITLES

SEPARATORS = " .-()"

# Entity kinds whose identity ignores separators, and those whose identity ignores case.
GROUPED_KINDS = ("card", "iban", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "name")

# Street types follow the name in English, precede it in French and Spanish, and are suffixed to it in German.
STREET_WORDS = {
    "en": "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Terrace|Crescent",
    "fr": "[Rr]ue|[Aa]venue|[Bb]oulevard|[Ii]mpasse|[Qq]uai",
    "es": "Calle|Avenida|Paseo|Plaza",
    "de": "straße|strasse|gasse|allee",
}

# The first lookbehind is redundant with the second, but is much faster and rejects most positions in a text.
_START_BOUNDARY = r"(?<![a-z])(?<![\p{L}\p{N}])"
_END_BOUNDARY = r"(?![\p{L}\p{N}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTETS = r"\p{XDigit}{1,4}(?::\p{XDigit}{1,4})"
_MAILBOX = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+"
_SECRET_LABEL = r"""(?=[pstaPSTA])(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?[ \t]{0,4}"""
_CAPITALISED = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_BIRTH_LABEL = r"(?=[bdgnBDGN])(?i:born(?: on)?|date of birth|birth ?date|dob|geboren am|née? le|nacid[oa] el)"
_STREET_NAME = rf"(?:(?:de la|de|del|des|du) )?{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}"

# A house number at the end of an address must not be the start of a phone number or an IP address.
_TRAILING_HOUSE_NUMBER = r"\d{1,3}[a-z]?(?![.-]\d)"


@dataclass(frozen=True)
class EntityPattern:
    """One format of an entity kind, expressed as Java regexes without capturing groups."""

    kind: str
    value: str
    prefix: str = ""


# If several patterns match at the same position, the first takes precedence.
_WORD_PATTERNS = (
    EntityPattern("email", _MAILBOX + r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"),
    # A value after a colon must contain a digit, to avoid false positives on prose such as "the secret: patience".
    EntityPattern(
        "secret",
        r"""[^\s"',;]{5,}[^\s"',;.)]""",
        _SECRET_LABEL + r"""(?:=|:(?=[ \t"']{0,5}[^\s\d]{0,64}\d))[ \t]{0,4}["']?""",
    ),
    EntityPattern("secret", r"[A-Z0-9]{16}", r"A[KS]IA"),
    EntityPattern("secret", r"[\w-]{20,}", r"gh[opsu]_|xox[abp]-|[rs]k_live_|AIza"),
    EntityPattern(
        "iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3}|[A-Z0-9]{1,3})?"
    ),
    EntityPattern(
        "ipv6",
        rf"(?=\p{{XDigit}}{{4}}:)(?:{_HEXTETS}{{7}}|{_HEXTETS}{{0,5}}::{_HEXTETS}{{0,5}})",
    ),
    EntityPattern(
        "birth_date",
        r"\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{4}",
        _BIRTH_LABEL + r"[:= \t]{1,4}",
    ),
    EntityPattern(
        "street", rf"(?:{STREET_WORDS['es']}) {_STREET_NAME},? {_TRAILING_HOUSE_NUMBER}"
    ),
    EntityPattern(
        "street",
        rf"\p{{Lu}}\p{{Ll}}{{7,36}}+(?<={STREET_WORDS['de']}) {_TRAILING_HOUSE_NUMBER}",
    ),
)
_NUMBER_PATTERNS = (
    EntityPattern("card", r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}"),
    EntityPattern("ssn", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityPattern(
        "phone", r"(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}", r"(?:\+?1[ .-]?)?"
    ),
    EntityPattern("phone", r"\d{3}[ .-]?\d{3}[ .-]?\d{4}", r"\+1[ .-]?"),
    EntityPattern(
        "phone",
        r"(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}",
        r"\+(?:7|[2-9]\d\d(?=[ .(-])|[2-9]\d)[ .-]?",
    ),
    EntityPattern("street", rf"\d{{1,5}} {_STREET_NAME} (?:{STREET_WORDS['en']})"),
    EntityPattern("street", rf"\d{{1,3}},? (?:{STREET_WORDS['fr']}) {_STREET_NAME}"),
)
ENTITY_PATTERNS = _WORD_PATTERNS + _NUMBER_PATTERNS


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches exactly the entity mentions in `text`.

    A person's name is detected by a title, or by a common given name followed by another capitalised word. Each part
    of that name is then matched throughout the text, including on its own or in uppercase.
    """
    given_names = "|".join(
        name
        for convention in NAMING_CONVENTIONS
        for name in f"{convention.female} {convention.male}".split()
    )
    titled = rf"(?:{'|'.join(TITLES)})\.? {_CAPITALISED}(?: {_CAPITALISED})?"
    untitled = rf"({given_names})(?: (?:{given_names})| \p{{Lu}}\.)? (?!\1{_END_BOUNDARY}){_CAPITALISED}"
    full_names = regexp_extract_all(
        text,
        lit(rf"(?=\p{{Lu}}){_START_BOUNDARY}(?:{titled}|{untitled}){_END_BOUNDARY}"),
        0,
    )
    name_parts = F.filter(
        array_distinct(split(array_join(full_names, " "), " ")),
        lambda part: part.rlike(f"^{_CAPITALISED}$") & ~part.isin(*TITLES),
    )
    # Sort descending so that a compound name is tried before its prefix.
    names = array_join(sort_array(name_parts, asc=False), "|")
    case_variants = evaluate_once(
        names, lambda regex: when(regex != "", concat_ws("|", regex, upper(regex)))
    )
    name_regex = concat(lit(r"(?=\p{Lu})(?:"), case_variants, lit(")"))
    static_regex = rf"{_build_alternation(_WORD_PATTERNS)}|(?=[\d+(])(?:{_build_alternation(_NUMBER_PATTERNS)})"
    return concat(
        lit(f"{_START_BOUNDARY}(?:"),
        concat_ws("|", lit(static_regex), name_regex),
        lit(f"){_END_BOUNDARY}"),
    )


def extract_mentions(df: DataFrame, key_col: str) -> DataFrame:
    """Return one row per `mention` in `text`: `key_col`, zero-based `number`, `kind`, `prefix`, `value` and `identity`.

    `kind` and `identity` are null when an IBAN, or a card number with separators, fails its checksum. This avoids
    false positives such as a list of four years. A card-length number without separators is always accepted, since
    a mistyped card number is still sensitive.
    """
    text = col("text")
    mention = col("mention")
    kind = col("kind")
    value = col("value")
    matches = posexplode(regexp_extract_all(text, build_mention_pattern(text), 0))

    def extract_kind_and_prefix(pattern: EntityPattern) -> Column:
        regex = f"^({pattern.prefix})(?:{pattern.value})$"
        return when(
            mention.rlike(regex),
            array(lit(pattern.kind), regexp_extract(mention, regex, 1)),
        )

    identity = when(kind.isin(*GROUPED_KINDS), translate(value, SEPARATORS, ""))
    identity = identity.when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(value))
    is_valid = (
        when(
            kind == "card",
            (value == col("identity")) | (luhn_checksum(col("identity")) == 0),
        )
        .when(kind == "iban", iban_checksum(col("identity")) == 1)
        .otherwise(True)
    )
    return (
        df.select(key_col, matches.alias("number", "mention"))
        .withColumn(
            "reading",
            coalesce(*map(extract_kind_and_prefix, ENTITY_PATTERNS), lit(["name", ""])),
        )
        .withColumns({"kind": col("reading")[0], "prefix": col("reading")[1]})
        .withColumn("value", substr(mention, length("prefix") + 1))
        .withColumn("identity", identity.otherwise(value))
        .withColumns(
            {"kind": when(is_valid, kind), "identity": when(is_valid, col("identity"))}
        )
        .drop("reading")
    )


def luhn_checksum(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_checksum(iban: Column) -> Column:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    return aggregate(
        split(concat(substr(iban, lit(5)), left(iban, lit(4))), ""),
        lit(0),
        update_remainder,
    )


def _build_alternation(patterns: tuple[EntityPattern, ...]) -> str:
    return "|".join(
        f"(?:{pattern.prefix})(?:{pattern.value})" if pattern.prefix else pattern.value
        for pattern in patterns
    )
