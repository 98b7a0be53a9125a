"""Replace personal data with synthetic values of the same kind, gender, script and format, using SQL expressions.

Each entity's surrogate is derived from a keyed hash. A candidate that collides with a real entity in the corpus or an
assigned surrogate is rejected and regenerated. Distinct entities therefore stay distinct, all mentions of an entity
get the same surrogate, and a guessed original cannot be verified without the key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import count, product
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    greatest,
    initcap,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from farehouse.functions.constants import collection_literal
from farehouse.llm import person_names as names
from farehouse.llm.arrays import let
from farehouse.llm.personal_data import (
    COUNTRY_CODE,
    has_mentions,
    iban_check_digits,
    luhn_digit,
    extract_mentions,
)
from farehouse.operators.sizing import join_summary
from farehouse.scratch import eager_checkpoint, materialized

# Number of candidates generated per entity in each round after its first collision.
MAX_REDRAWS = 8

# The rounds from which names are synthesized instead of picked from a list, and other values grow by one character
# per round. They are reached only when a format is nearly exhausted, and guarantee that every entity gets a surrogate.
FIRST_SYNTHESIS_ATTEMPT = 2
FIRST_EXPANSION_ATTEMPT = 3


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Return `doc_id`, the pseudonymized `text` and `surrogates`, an array of (`kind`, `start`, `end`), for each row.

    Spans are zero-based, end-exclusive code point offsets. Texts without personal data, including null and empty
    ones, are returned unchanged and are not shuffled. Duplicate rows are preserved, and ids are passed through. Output
    is deterministic for a given corpus and key. The key appears in query plans, so treat event logs as equally
    sensitive. Long texts are not truncated, other columns are dropped, and empty input returns no rows.
    """
    texts = docs.select("doc_id", "text")
    pii_docs = texts.filter(has_mentions(texts["text"])).withColumn(
        "row", monotonically_increasing_id()
    )
    segments = materialized(extract_mentions(pii_docs))
    mentions = segments.filter("kind IS NOT NULL")
    lookup = build_surrogate_table(
        mentions.groupBy("kind", "entity").agg(F.count("*").alias("mentions")),
        secret_key,
    )
    replaced = (
        join_summary(mentions, lookup, ["kind", "entity"], "mentions")
        .withColumn(
            "value", _match_original_format(col("surrogate"), col("value"), col("kind"))
        )
        .unionByName(segments.filter("kind IS NULL"), allowMissingColumns=True)
    )

    segment = concat("before", "value", "after")
    end = F.sum(F.length(segment)).over(
        Window.partitionBy("row").orderBy("place")
    ) - F.length("after")
    span = struct("kind", (col("end") - F.length("value")).alias("start"), "end")
    rewritten = (
        replaced.withColumn("end", end)
        .groupBy("row", "doc_id")
        .agg(
            sort_array(
                collect_list(struct("place", segment.alias("text"), span.alias("span")))
            ).alias("pieces")
        )
        .selectExpr(
            "doc_id",
            "concat_ws('', pieces.text) AS text",
            "filter(pieces.span, s -> s.kind IS NOT NULL) AS surrogates",
        )
    )
    return rewritten.unionByName(
        texts.filter(~has_mentions(texts["text"])).withColumn("surrogates", array())
    )


def build_surrogate_table(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign each distinct (`kind`, `entity`) a unique `surrogate` that does not match any real entity."""
    entities = pending = eager_checkpoint(entities)
    reserved = entities.selectExpr("entity AS surrogate")
    message = concat_ws("\n", lit(secret_key), "turn", "attempt", "kind", "entity")
    seed = sha2(concat(lit(secret_key), sha2(message, 256)), 256)
    surrogate = _generate_surrogate().alias("surrogate")
    assignments = []
    for round_num in count():
        attempts = pending.selectExpr(
            "*",
            f"{round_num} AS turn",
            f"explode(sequence(1, {MAX_REDRAWS if round_num else 1})) AS attempt",
        )
        candidates = attempts.withColumn("seed", seed).select(
            surrogate, struct("attempt", *entities.columns).alias("claim")
        )
        accepted = (
            candidates.groupBy("surrogate")
            .agg(F.min("claim").alias("claim"))
            .join(reserved, "surrogate", "left_anti")
        )
        by_entity = accepted.select("claim.*", "surrogate").groupBy(*entities.columns)
        assignments.append(
            eager_checkpoint(
                by_entity.agg(min_by("surrogate", "attempt").alias("surrogate"))
            )
        )
        reserved = reserved.union(assignments[-1].select("surrogate"))
        pending = eager_checkpoint(
            pending.join(assignments[-1], ["kind", "entity"], "left_anti")
        )
        if not pending.count():
            return reduce(DataFrame.union, assignments)


def _generate_surrogate() -> Column:
    """Generate a surrogate from the `kind`, `entity` and `seed` columns, relaxing the format as `turn` increases."""
    kind = col("kind")
    entity = col("entity")
    round_num = col("turn")
    expansion = greatest(lit(0), round_num - FIRST_EXPANSION_ATTEMPT + 1)
    card = concat(
        left(entity, lit(1)), _generate_digits(F.length(entity) - 2 + expansion)
    )
    # A leading zero is a trunk prefix. Area and exchange codes never start with 0 or 1, nor SSN area numbers with 9.
    phone_prefix = when(entity.startswith("0"), "0").otherwise(
        _seeded_choice(digits[2:], lit(-1))
    )
    phone = overlay(
        concat(phone_prefix, _generate_digits(F.length(entity) - 1 + expansion)),
        _seeded_choice(digits[2:], lit(-2)),
        4,
    )
    return (
        when(
            kind == "email",
            _generate_email(concat(repeat(lit("0"), expansion), entity)),
        )
        .when(kind == "ip", _generate_ip(entity, expansion))
        .when(kind == "phone", phone)
        .when(
            kind == "ssn",
            concat(
                _seeded_choice(digits[1:9], lit(-1)), _generate_digits(8 + expansion)
            ),
        )
        .when(
            kind == "card", let(card, lambda number: concat(number, luhn_digit(number)))
        )
        .when(
            kind == "iban", _generate_iban(concat(entity, repeat(lit("0"), expansion)))
        )
        .otherwise(_generate_name(entity, kind, round_num))
    )


def _seeded_int(upper_bound: Column | int, salt: Column) -> Column:
    return pmod(xxhash64("seed", salt), lit(upper_bound)).cast("int")


def _seeded_choice(choices: Sequence[str], salt: Column) -> Column:
    return get(
        collection_literal(list(choices), "array<string>"),
        _seeded_int(len(choices), salt),
    )


def _generate_string(
    length: Column, generate_token: Callable[[Column], Column]
) -> Column:
    return array_join(transform(sequence(lit(1), length), generate_token), "")


def _generate_digits(length: Column) -> Column:
    return _generate_string(length, lambda pos: _seeded_choice(digits, pos))


def _generate_email(address: Column) -> Column:
    """Replace an email address's letters and digits, preserving script, punctuation and top-level domain."""

    def replace_char(char: Column, pos: Column) -> Column:
        replacement = when(char.rlike(r"\p{N}"), _seeded_choice(digits, pos))
        for script, letters in names.LETTERS.items():
            replacement = replacement.when(
                char.rlike(rf"\p{{Is{script}}}"), _seeded_choice(letters, pos)
            )
        return replacement.when(
            char.rlike(r"\p{L}"), _seeded_choice(names.LATIN_LETTERS, pos)
        ).otherwise(char)

    chars = split(regexp_replace(address, r"[^.]+$", ""), "")
    return concat(
        array_join(transform(chars, replace_char), ""),
        substring_index(address, ".", -1),
    )


def _generate_ip(address: Column, expansion: Column) -> Column:
    """Generate an IP address with the same octet lengths. Expansion first relaxes the lengths, then adds a port."""

    def replace_octet(octet: Column, pos: Column) -> Column:
        length = F.length(octet)
        same_length = when(length == 1, 1 + _seeded_int(9, pos)).when(
            length == 2, 10 + _seeded_int(90, pos)
        )
        return when(expansion > 0, 1 + _seeded_int(223, pos)).otherwise(
            same_length.otherwise(100 + _seeded_int(124, pos))
        )

    octets = array_join(
        transform(split(address, r"\."), replace_octet).cast("array<string>"), "."
    )
    return concat_ws(":", octets, when(expansion > 1, _generate_digits(expansion)))


def _generate_iban(iban: Column) -> Column:
    """Generate an IBAN with the same country code, the same letter and digit positions, and valid check digits."""

    def replace_char(char: Column, pos: Column) -> Column:
        return when(char <= "9", _seeded_choice(digits, pos)).otherwise(
            _seeded_choice(ascii_uppercase, pos)
        )

    country = left(iban, lit(2))
    account = array_join(transform(split(substr(iban, lit(5)), ""), replace_char), "")
    return let(
        account, lambda bban: concat(country, iban_check_digits(country, bban), bban)
    )


def _generate_name(name: Column, kind: Column, round_num: Column) -> Column:
    """Generate a name of the same kind and script, falling back to Latin for unsupported scripts."""

    def choose_word(word_lists: dict[str, str]) -> Column:
        by_kind = collection_literal(
            {name_kind: words.split() for name_kind, words in word_lists.items()},
            "map<string, array<string>>",
        )
        words = coalesce(by_kind[kind], by_kind[names.SURNAME])
        return get(words, _seeded_int(size(words), lit(0)))

    by_script = {}
    for script_name, script in names.SCRIPTS.items():
        syllables = [
            consonant + vowel
            for consonant, vowel in product(script.consonants, script.vowels)
        ]
        synthetic = concat(
            initcap(_generate_string(round_num, partial(_seeded_choice, syllables))),
            choose_word(script.endings),
        )
        by_script[script_name] = when(
            round_num < FIRST_SYNTHESIS_ATTEMPT, choose_word(script.names)
        ).otherwise(synthetic)
    return coalesce(
        *(
            when(name.rlike(rf"^\p{{Is{script_name}}}"), by_script[script_name])
            for script_name in by_script
        ),
        by_script["Latin"],
    )


def _match_original_format(surrogate: Column, original: Column, kind: Column) -> Column:
    """Format a surrogate with the original mention's capitalization, or with its country code and separators."""
    chars = split(surrogate, "")
    cased = zip_with(
        chars,
        split(original, ""),
        lambda new, old: when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new),
    )
    country_code = when(
        kind == "phone", regexp_extract(original, COUNTRY_CODE, 0)
    ).otherwise("")
    separators = split(substr(original, F.length(country_code) + 1), r"[\dA-Z]")
    delimited = zip_with(
        separators, chars, lambda separator, digit: concat_ws("", separator, digit)
    )
    return (
        when(kind == "email", array_join(cased, ""))
        .when(
            kind.isin("phone", "ssn", "card", "iban"),
            concat(country_code, array_join(delimited, "")),
        )
        .when(original == upper(original), upper(surrogate))
        .otherwise(surrogate)
    )
