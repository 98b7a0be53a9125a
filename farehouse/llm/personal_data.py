"""Detect PII in text using SQL expressions: addresses and numbers by format, plus person names.

A name is detected when it follows a title, a known given name or a phrase such as "my name is". Its parts are then
matched throughout the same text, including in uppercase, so a later standalone surname resolves to the same entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

from farehouse.llm import person_names as names
from farehouse.llm.arrays import let, total


def _regex_alternation(*word_lists: str) -> str:
    return f"(?:{'|'.join(' '.join(word_lists).split())})"


_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NORTH_AMERICAN_PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_INTERNATIONAL_PHONE = r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
}
IBAN = "|".join(
    rf"{_regex_alternation(codes)}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES.items()
)

# All quantifiers are bounded to prevent regex stack overflows and catastrophic backtracking.
EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
NUMERIC_PATTERNS = {
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"[2-6]\d{3}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})",
    "phone": f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}",
}
PII_PATTERNS = {"email": EMAIL, "iban": IBAN, **NUMERIC_PATTERNS}

# Optional country code prefix, ignored when comparing phone numbers.
COUNTRY_CODE = r"^(?:\+\d{1,3}(?=\D)|\+\d|1(?=(?:\D*\d){10}$))"

_STRUCTURED_PII = rf"{EMAIL}|(?=[A-Z]{{2}}\d)(?:{IBAN})|(?=[\d+(])(?:{'|'.join(NUMERIC_PATTERNS.values())})"

_GIVEN_NAMES = {
    gender: _regex_alternation(
        *(script.names[gender] for script in names.SCRIPTS.values())
    )
    for gender in (names.FEMALE, names.MALE)
}
_TITLE = _regex_alternation(*names.TITLES.values())
_INTRODUCTION = f"(?iu:{'|'.join(names.INTRODUCTIONS)})"

# Initials and particles before a surname. These are not identifying, so they are left unchanged.
_NAME_CONNECTOR = rf"(?:\p{{Lu}}\. |{_regex_alternation(names.PARTICLES)} ){{0,3}}"

# Capture groups: (1) known given name, (2) additional given name, (3) last name.
_TITLE_OR_GIVEN_NAME = rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+\.? {_NAME_CONNECTOR}\p{{Lu}})(?:{_TITLE}\.?|({'|'.join(_GIVEN_NAMES.values())}))"
_PERSON = rf"(?:{_TITLE_OR_GIVEN_NAME}|{_INTRODUCTION}) (?:({_NAME}) )?{_NAME_CONNECTOR}({_NAME})"

# Context cues, by kind, that mark the next word as a given name even if it is not in the name lists.
_TITLE_CUES = {
    kind: rf"{_regex_alternation(titles)}\.?(?= {_NAME} {_NAME_CONNECTOR}{_NAME})"
    for kind, titles in names.TITLES.items()
}
_TITLE_CUES[names.UNGENDERED] += f"|{_INTRODUCTION}"


def has_mentions(text: Column) -> Column:
    """Return whether `extract_mentions` would produce any rows for the text, or false for null."""
    return coalesce(
        text.rlike(f"{_START}(?:{_STRUCTURED_PII}|{_PERSON}){_END}"), lit(False)
    )


def extract_mentions(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per PII mention, keeping the other columns.

    Each mention has its index (`place`), its `value`, the text `after` it and, for the first mention, the text `before`
    it. Mentions with the same `kind` and `entity` refer to the same thing regardless of formatting. `kind` is null for
    numbers that match the card pattern but fail the Luhn check.
    """

    def extract_all(pattern: str, group: int) -> Column:
        return regexp_extract_all("text", lit(f"{_START}{pattern}{_END}"), group)

    detected_name_parts = array_remove(
        array_distinct(concat(*(extract_all(_PERSON, group) for group in (1, 2, 3)))),
        "",
    )
    cued_names = [
        array_distinct(extract_all(f"(?:{cue}) ({_NAME})", 1)).alias(kind)
        for kind, cue in _TITLE_CUES.items()
    ]

    def build_mentions(name_parts: Column) -> Column:
        uppercase_parts = transform(name_parts, upper)
        # Sort descending so that a compound name is tried before its prefix.
        alternatives = concat_ws(
            "|",
            lit(_STRUCTURED_PII),
            sort_array(concat(name_parts, uppercase_parts), asc=False),
        )

        def build_context(pattern: Column) -> Column:
            values = regexp_extract_all("text", pattern, 0)
            gaps = split("text", pattern)
            return struct(
                values.alias("values"),
                gaps.alias("gaps"),
                name_parts.alias("written"),
                uppercase_parts.alias("capitals"),
                *cued_names,
            )

        return let(
            let(
                concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}")),
                build_context,
            ),
            lambda context: transform(
                context["values"], lambda value, i: _build_mention(value, i, context)
            ),
        )

    value, kind = col("value"), col("kind")
    entity = (
        when(kind == "email", lower(value))
        .when(kind == "phone", regexp_replace(value, rf"{COUNTRY_CODE}|\D", ""))
        .when(kind.isin("ssn", "card", "iban"), translate(value, " -", ""))
        .otherwise(col("entity"))
    )
    return (
        texts.select("*", inline(let(detected_name_parts, build_mentions)))
        .drop("text")
        .withColumn("entity", entity)
    )


def luhn_digit(digits: Column) -> Column:
    """Compute the Luhn check digit from the preceding digits of a card number."""

    def weight_digit(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (2 - i % 2)
        return when(product > 9, product - 9).otherwise(product)

    return pmod(
        -total(transform(reverse(split(digits, "")), weight_digit)).cast("int"), lit(10)
    ).cast("string")


def iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two IBAN check digits for a country code and account number."""

    def update_remainder(acc: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (acc * when(value > 9, 100).otherwise(10) + value) % 97

    chars = split(concat(account, country, lit("00")), "")
    return format_string("%02d", 98 - aggregate(chars, lit(0), update_remainder))


def _build_mention(value: Column, index: Column, context: Column) -> Column:
    uppercase_index = array_position(context["capitals"], value).cast("int") - 1
    return let(
        coalesce(get(context["written"], uppercase_index), value),
        lambda entity: struct(
            index.alias("place"),
            when(index == 0, context["gaps"][0]).otherwise("").alias("before"),
            value.alias("value"),
            get(context["gaps"], index + 1).alias("after"),
            _classify_mention(entity, context).alias("kind"),
            entity.alias("entity"),
        ),
    )


def _classify_mention(value: Column, context: Column) -> Column:
    def ends_with_any(suffixes: str) -> Column:
        return value.rlike(f"{_regex_alternation(suffixes)}$")

    digits = regexp_replace(value, r"\D", "")
    is_luhn_valid = luhn_digit(left(digits, F.length(digits) - 1)) == right(
        digits, lit(1)
    )
    kind = when(
        value.rlike(f"^(?:{PII_PATTERNS['card']})$"), when(is_luhn_valid, "card")
    )
    for name, pattern in (PII_PATTERNS | _GIVEN_NAMES).items():
        kind = kind.when(value.rlike(f"^(?:{pattern})$"), name)
    for gender in _GIVEN_NAMES:
        kind = kind.when(array_contains(context[gender], value), gender)
    inferred_gender = (
        when(ends_with_any(names.FEMALE_NAME_ENDINGS), names.FEMALE)
        .when(value.rlike(r"^[\p{IsCyrillic}\p{IsGreek}]"), names.MALE)
        .otherwise(names.UNGENDERED)
    )
    return (
        kind.when(array_contains(context[names.UNGENDERED], value), inferred_gender)
        .when(ends_with_any(names.FEMALE_SURNAME_ENDINGS), names.FEMALE_SURNAME)
        .otherwise(names.SURNAME)
    )
