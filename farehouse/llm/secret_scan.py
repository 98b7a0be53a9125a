"""Secret detection using regex patterns and a model that distinguishes random strings from identifiers.

The model scores a string by the log-likelihood ratio of two first-order character Markov models, one per class.
Training and scanning use only SQL expressions, and scanning needs no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    initcap,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from farehouse.functions.constants import collection_literal
from farehouse.llm.arrays import let, find_matches_with_offsets, prefix_scan, total


@dataclass(frozen=True)
class SecretPattern:
    """A regex that captures a secret of at least `min_length` characters in `group`, which must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
MODEL_KIND = "random"

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Maximal runs of ALPHABET characters. Numeric-only runs are excluded: random and serial numbers are indistinguishable.
CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9+/_-])(?![0-9+/_-]*+(?![A-Za-z]))[A-Za-z0-9+/_-]{16,}"
)

# A lowercase, capitalized or uppercase word with fewer than seven consecutive consonants.
PLAIN_WORD_PATTERN = r"^(?!.*(?i:[^aeiouy]{7}))(?:[A-Z]?[a-z]+|[A-Z]+)$"

# Character sets of common key formats.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Words commonly used in identifiers and paths.
IDENTIFIER_WORDS = """
    abstract access account adapter address api application array async auth backup base64 batch block buffer build
    byte cache callback check class client column com config connection context controller copy count create current
    data debug default delete docs download element error event exception execute export factory field file filter
    format from function get global group handler header height html http id image impl index input instance item job
    json key layout length library list load local lock log manager map max message method min model module name
    network new node number object of offset option org output page parse path pool position process project
    property proxy query queue read request response result retry row schema search server service session set
    sha256 size socket source sql src start state status stream string struct system table task test text thread
    time timeout to type update url user utf8 util v1 v2 validate value version view width window
    with worker write xml 2024
""".split()

# A candidate is a secret if its likelihood ratio is at least e^10 overall and e^0.4 per character.
MIN_LOG_RATIO = 10.0
MIN_LOG_RATIO_PER_CHARACTER = 0.4

# Cap on each origin's total transition weight, relative to a smoothing pseudocount of one per character pair.
ORIGIN_WEIGHT = 100_000

# One state per character, plus the start state.
NUM_STATES = len(ALPHABET) + 1


@dataclass(frozen=True)
class MarkovRatio:
    """Per-transition log-likelihood ratios of random strings versus ordinary strings."""

    log_ratios: list[float]

    def score(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a string. Positive scores suggest a random string."""
        lookup = collection_literal(self.log_ratios, "array<double>")
        return total(
            transform(_transitions(value), lambda transition: get(lookup, transition))
        )


def train_markov_ratio(samples: DataFrame) -> MarkovRatio:
    """Fit both Markov models on all samples (`value`, `is_secret`, `origin`), ignoring rows with nulls.

    Each origin's weight is capped within a label, so a large prose corpus cannot dominate the identifiers.
    Only character pair counts are collected to the driver, for each of the few origins.
    """
    valid_samples = samples.select("value", "is_secret", "origin").dropna()
    transitions = valid_samples.withColumn("move", explode(_transitions(col("value"))))
    counts_by_origin: dict[tuple[bool, str], dict[int, int]] = {}
    for is_secret, origin, transition, count in sorted(
        transitions.groupBy("is_secret", "origin", "move").count().collect()
    ):
        counts_by_origin.setdefault((is_secret, origin), {})[transition] = count

    weights = {label: [1.0] * NUM_STATES**2 for label in (True, False)}
    for (is_secret, _), counts in counts_by_origin.items():
        scale = min(1.0, ORIGIN_WEIGHT / sum(counts.values()))
        for transition, count in counts.items():
            weights[is_secret][transition] += count * scale
    secret_log_probs = _log_probabilities(weights[True])
    ordinary_log_probs = _log_probabilities(weights[False])
    return MarkovRatio(
        [
            log_p - log_q
            for log_p, log_q in zip(secret_log_probs, ordinary_log_probs, strict=True)
        ]
    )


def generate_synthetic_samples(
    spark: SparkSession, samples_per_class: int = 4_000
) -> DataFrame:
    """Generate labelled samples without a corpus: keys in common alphabets and identifiers in common naming styles."""

    def hash_choice(choices: Column, *salt: Column) -> Column:
        return get(choices, pmod(xxhash64("id", *salt), size(choices)).cast("int"))

    alphabet = hash_choice(
        collection_literal(
            [list(chars) for chars in KEY_ALPHABETS], "array<array<string>>"
        )
    )
    key = array_join(
        transform(sequence(lit(1), lit(32)), lambda pos: hash_choice(alphabet, pos)), ""
    )
    phrase = concat_ws(
        " ",
        *(
            hash_choice(collection_literal(IDENTIFIER_WORDS, "array<string>"), lit(pos))
            for pos in range(4)
        ),
    )
    pascal_case = translate(initcap(phrase), " ", "")
    styles = array(
        *(translate(phrase, " ", separator) for separator in ("_", "-", "/")),
        upper(translate(phrase, " ", "_")),
        translate(initcap(phrase), " ", "_"),
        pascal_case,
        overlay(pascal_case, substring(phrase, 1, 1), 1),
    )
    ids = spark.range(samples_per_class, numPartitions=1)
    samples = ids.select(
        stack(lit(2), key, lit(True), hash_choice(styles), lit(False)).alias(
            "value", "is_secret"
        )
    )
    return samples.withColumn("origin", lit("generated"))


def extract_corpus_samples(docs: DataFrame) -> DataFrame:
    """Extract the distinct candidates that can be labelled by rule: known key formats and plain words."""
    values = docs.select(
        explode(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)).alias("value")
    ).distinct()
    is_key = col("value").rlike(
        "|".join(f"^{rule.pattern}$" for rule in SECRET_PATTERNS if not rule.group)
    )
    labelled = values.filter(is_key | col("value").rlike(PLAIN_WORD_PATTERN))
    return labelled.select(
        "value", is_key.alias("is_secret"), lit("corpus").alias("origin")
    )


def find_secrets(docs: DataFrame, model: MarkovRatio) -> DataFrame:
    """Return `doc_id` and `secrets`, an array of (`kind`, `start`, `end`, `log_ratio`), for each row.

    Spans are zero-based, end-exclusive code point offsets, sorted by start and then by `SECRET_PATTERNS` order.
    Patterns are matched independently, so spans may overlap. The model adds candidates not covered by any pattern.
    Null or empty text has no secrets, and ids are passed through. Long texts are not truncated, duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """

    def scan_text(text: Column) -> Column:
        pattern_spans = [
            _find_pattern_spans(text, rule, rank)
            for rank, rule in enumerate(SECRET_PATTERNS)
        ]
        spans = let(
            sort_array(concat(*pattern_spans, _find_random_string_spans(text, model))),
            _drop_covered_spans,
        )
        return transform(
            spans,
            lambda span: struct(
                *(span[field].alias(field) for field in ("kind", "start", "end")),
                model.score(span["value"]).alias("log_ratio"),
            ),
        )

    return docs.select("doc_id", scan_text(coalesce("text", lit(""))).alias("secrets"))


def _build_span(value: Column, end: Column, kind: str, rank: int) -> Column:
    start = (end - length(value)).alias("start")
    return struct(
        start,
        lit(rank).alias("rank"),
        end.alias("end"),
        lit(kind).alias("kind"),
        value.alias("value"),
    )


def _find_pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    spans = transform(
        find_matches_with_offsets(text, rule.pattern),
        lambda match: _build_span(
            regexp_extract(match["value"], rule.pattern, rule.group),
            match["end"],
            rule.kind,
            rank,
        ),
    )
    return F.filter(spans, lambda span: span["end"] - span["start"] >= rule.min_length)


def _find_random_string_spans(text: Column, model: MarkovRatio) -> Column:
    def looks_random(value: Column) -> Column:
        return model.score(value) >= greatest(
            lit(MIN_LOG_RATIO), length(value) * MIN_LOG_RATIO_PER_CHARACTER
        )

    matches = F.filter(
        find_matches_with_offsets(text, CANDIDATE_PATTERN),
        lambda match: looks_random(match["value"]),
    )
    spans = transform(
        matches,
        lambda match: _build_span(
            match["value"], match["end"], MODEL_KIND, len(SECRET_PATTERNS)
        ),
    )
    # Most texts contain long words but no secrets, so skip the second pass that computes offsets for those texts.
    return when(
        exists(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), looks_random), spans
    ).otherwise(array())


def _drop_covered_spans(spans: Column) -> Column:
    """Drop model-detected spans contained in an earlier span. `spans` must be sorted."""
    return let(
        prefix_scan(spans["end"], greatest),
        lambda max_ends: F.filter(
            spans,
            lambda span, i: (span["kind"] != MODEL_KIND)
            | (i == 0)
            | (get(max_ends, i - 1) < span["end"]),
        ),
    )


def _transitions(value: Column) -> Column:
    """Encode a string as state transition indices. Characters outside the alphabet reset to the start state."""
    state_lookup = collection_literal(
        [ALPHABET.find(chr(code)) + 1 for code in range(128)], "array<int>"
    )
    states = transform(
        split(value, ""),
        lambda char: coalesce(get(state_lookup, F.ascii(char)), lit(0)),
    )
    return let(
        states,
        lambda path: transform(
            path,
            lambda state, i: coalesce(get(path, i - 1), lit(0)) * NUM_STATES + state,
        ),
    )


def _log_probabilities(weights: list[float]) -> list[float]:
    row_totals = [
        sum(weights[state * NUM_STATES : (state + 1) * NUM_STATES])
        for state in range(NUM_STATES)
    ]
    return [
        math.log(weight / row_totals[transition // NUM_STATES])
        for transition, weight in enumerate(weights)
    ]
