"""Detects personal data (PII) by matching known formats, then bootstrapping from the contexts they occur in.

Addresses and numbers in a known format are the seeds. The words around a seed form context patterns such as
`call me _`. Patterns and the distinct values they match form a bipartite graph, which is scored iteratively: a pattern
is trusted if most of its values are of one kind, and a value is accepted if a trusted pattern matches it.
Accepted values then support further patterns. Only built-in Spark functions, joins and aggregations are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import let, with_column_once
from skyledger.llm.corpus import (
    quoted_columns,
    unique_column_name,
    sanitize_text,
    replace_text_column,
)
from skyledger.llm.spans import find_matches, join_spans, replace_spans
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import materialize, materialize_with_metrics


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return F.get(
            F.lit([*range(10), 0, 2, 4, 6, 8, 1, 3, 5, 7, 9]),
            digit.cast("int") + position % 2 * 10,
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.length(_extract_digits(value)).between(16, 19) & passes_luhn


class SeedFormat(NamedTuple):
    """A seed format: its regex, a required character used as a prefilter, and a validator for matches."""

    pattern: str
    sign: str | None
    is_valid: Callable[[Column], Column]


# Characters are listed explicitly: Java regex uses a lookup table for single characters but tests ranges sequentially.
_MAILBOX_CHARACTER = f"[{ascii_letters}{digits}._%+-]"

# Lookbehinds and possessive quantifiers don't affect the matches. They keep time linear and stack depth constant on long runs.
FORMATS = {
    "email": SeedFormat(
        rf"(?:\G|(?<!{_MAILBOX_CHARACTER})){_MAILBOX_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
    ),
    "ip": SeedFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", None, _is_ipv4_address
    ),
    "card": SeedFormat(r"[0-9](?:[ -]?[0-9]){15,}+", None, _is_card_number),
    "phone": SeedFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}

# Candidate identifiers: groups of digits, or a token containing a digit, `@` or `_`.
_GROUPED_DIGITS_PATTERN = r"[+(]?[0-9]++(?:\)?[ ./-]?\(?[0-9]++)*+(?![\p{L}@_])"
_TOKEN_PATTERN = rf"(?=[\p{{L}}.+-]*+[{digits}@_])[\p{{L}}{digits}@_]++(?:[.+-][\p{{L}}{digits}@_]++)*+"
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}{digits}@_.+-])(?:{_GROUPED_DIGITS_PATTERN}|{_TOKEN_PATTERN})"
)
_CANDIDATE_LENGTHS = (6, 100)

# A candidate formatted like a card number or IP address has already failed validation, so it counts against a pattern.
_CARD_OR_IP_PATTERN = r"^(?:[0-9](?:[ -]?[0-9]){15,18}|[0-9]+(?:\.[0-9]+){3})$"
_NOT_PERSONAL = "none"

_CONTEXT_CHARACTERS = 60


@dataclass(frozen=True)
class BootstrapConfig:
    """Limits and thresholds for bootstrapping context patterns."""

    # Maximum number of iterations, which bounds the chain of patterns between a seed and a discovered value.
    passes: int = 3
    # Minimum confidence for a pattern to be trusted.
    min_confidence: float = 0.7
    # Minimum number of distinct values of one kind that a trusted pattern must match.
    min_support: int = 4
    # How much a value of unknown kind counts against a pattern. A value of a different kind has weight 1.
    unknown_weight: float = 0.25


def _context_patterns(span: Column) -> Column:
    """Build context patterns from the one or two words on either side of a span."""

    def extract_words(side: str) -> Column:
        return F.regexp_extract_all(F.lower(span[side]), F.lit(r"\p{L}+"), 0)

    def build_patterns(context: Column) -> Column:
        left1, left2 = (
            F.try_element_at(context[0], F.lit(position)) for position in (-1, -2)
        )
        right1 = F.get(context[1], 0)
        right2 = F.get(context[1], 1)
        space = F.lit(" ")
        return F.array(
            F.concat(left1, F.lit(" _")),
            F.concat(left2, space, left1, F.lit(" _")),
            F.concat(left1, F.lit(" _ "), right1),
            F.concat(F.lit("_ "), right1, space, right2),
        )

    return F.filter(
        let(F.array(extract_words("before"), extract_words("after")), build_patterns),
        lambda pattern: pattern.isNotNull(),
    )


def _build_mention(span: Column, kind: Column) -> Column:
    """Build a mention from a span and its context patterns. The value is stored only as a hash, in `instance`."""
    instance = F.xxhash64(F.lower(span.value)).alias("instance")
    bounds = span.start.alias("start"), span.end.alias("end")
    return F.struct(
        *bounds, kind.alias("kind"), instance, _context_patterns(span).alias("patterns")
    )


def _extract_mentions(docs: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """Extract each `row` with its `seeds` and the `candidates` in the remaining text, in one scan."""
    rows = docs.select(
        F.struct(*quoted_columns(keep)).alias("row"), sanitize_text(text).alias("text")
    )
    body = F.col("text")
    has_digit = F.col("has_digit")

    def find_valid_matches(kind: str, seed_format: SeedFormat) -> Column:
        prefilter = body.contains(seed_format.sign) if seed_format.sign else has_digit
        matches = find_matches(
            body, seed_format.pattern, kind, prefilter, _CONTEXT_CHARACTERS
        )
        return F.filter(matches, lambda span: seed_format.is_valid(span.value))

    seeds = F.concat(
        *[
            find_valid_matches(kind, seed_format)
            for kind, seed_format in FORMATS.items()
        ]
    )
    rows = with_column_once(rows, "has_digit", body.rlike("[0-9]"))
    rows = with_column_once(
        rows, "seeds", F.transform(seeds, lambda span: _build_mention(span, span.kind))
    )
    masked_text = replace_spans(
        body, F.col("seeds"), lambda span: F.repeat(F.lit("#"), span.end - span.start)
    )
    prefilter = has_digit | body.contains("@") | body.contains("_")
    matches = find_matches(
        F.col("rest"), _CANDIDATE_PATTERN, "", prefilter, _CONTEXT_CHARACTERS
    )
    candidates = F.transform(
        F.filter(
            matches, lambda span: F.length(span.value).between(*_CANDIDATE_LENGTHS)
        ),
        lambda span: _build_mention(
            span, F.when(span.value.rlike(_CARD_OR_IP_PATTERN), _NOT_PERSONAL)
        ),
    )
    return with_column_once(rows, "rest", masked_text).select(
        "row", "seeds", candidates.alias("candidates")
    )


def _trusted_patterns(edges: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return the `kind` and `confidence` of each trusted `pattern`, aggregated from its instances in `edges`."""
    by_kind = edges.groupBy("pattern", "kind").agg(
        F.count("*").alias("support"), F.sum("confidence").alias("votes")
    )
    weight = F.col("support") * F.when(
        F.isnull("kind"), settings.unknown_weight
    ).otherwise(1.0)
    best = F.max(
        F.when(F.col("kind") != _NOT_PERSONAL, F.struct("votes", "support", "kind"))
    )
    # Adding 1 to the denominator penalizes low support. Rounding makes the result independent of summation order.
    scored = by_kind.groupBy("pattern").agg(
        best.alias("best"), (F.sum(weight) + 1).alias("total")
    )
    scored = scored.filter(F.col("best.support") >= settings.min_support)
    scored = scored.select(
        "pattern",
        "best.kind",
        F.round(F.col("best.votes") / F.col("total"), 6).alias("confidence"),
    )
    return scored.filter(F.col("confidence") >= settings.min_confidence)


def _discover_instances(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return each non-seed `instance` accepted by bootstrapping, with its `found_kind` and `found_confidence`."""
    spans = mentions.select(F.inline(F.concat("seeds", "candidates")))
    # Deduplicate edges so that copies of a passage add no extra evidence.
    edges = materialize(
        spans.select(
            F.explode("patterns").alias("pattern"), "instance", "kind"
        ).distinct()
    )
    labeled_edges = edges.filter("kind IS NOT NULL").withColumn(
        "confidence", F.lit(1.0)
    )
    unlabeled_edges = edges.filter("kind IS NULL").drop("kind")
    discovered = labeled_edges.drop("pattern").limit(0)
    previous_total = 0.0
    for _ in range(settings.passes):
        scored = labeled_edges.unionByName(
            join_lookup(
                unlabeled_edges, discovered, ["instance"], "left", spread_by="pattern"
            )
        )
        matched = join_lookup(
            unlabeled_edges,
            materialize(_trusted_patterns(scored, settings)),
            ["pattern"],
            spread_by="instance",
        )
        best = matched.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        discovered, (total_confidence,) = materialize_with_metrics(
            best.select("instance", "best.*"), F.round(F.sum("confidence"), 3)
        )
        if (total_confidence or 0.0) == previous_total:
            break
        previous_total = total_confidence
    return discovered.selectExpr(
        "instance", "kind AS found_kind", "confidence AS found_confidence"
    )


def _with_spans(
    docs: DataFrame,
    output_col: str,
    text: str,
    keep: Sequence[str],
    settings: BootstrapConfig,
) -> DataFrame:
    mentions = materialize(_extract_mentions(docs, text, keep))
    classified = join_spans(
        mentions, "candidates", _discover_instances(mentions, settings), "instance"
    )

    def build_span(
        span: Column, kind: Column, confidence: Column, is_seed: bool
    ) -> Column:
        bounds = span.start.alias("start"), span.end.alias("end")
        return F.struct(
            *bounds,
            kind.alias("kind"),
            F.lit(is_seed).alias("is_seed"),
            confidence.alias("confidence"),
        )

    spans = F.concat(
        F.transform(
            "seeds", lambda span: build_span(span, span.kind, F.lit(1.0), True)
        ),
        F.transform(
            "candidates",
            lambda span: build_span(
                span, span.found_kind, span.found_confidence, False
            ),
        ),
    )
    return classified.select("row.*", F.sort_array(spans).alias(output_col))


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the `keep` columns and `personal_data`, an array of spans with `kind`, `is_seed` and `confidence`.

    Seeds are the leftmost non-overlapping matches of each of the `FORMATS` that pass validation. Seeds of different
    kinds may overlap, but discovered spans never overlap another span. Every occurrence of a discovered value is
    reported, and ties between kinds go to the last alphabetically. Null and empty texts have no spans.
    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input gives empty output.
    """
    return _with_spans(
        docs,
        "personal_data",
        text,
        [name for name in keep if name != "personal_data"],
        settings,
    )


def redact_personal_data(
    docs: DataFrame, text: str = "text", settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return all rows, replacing each span from `find_personal_data` with a marker for its kind, such as `[EMAIL]`."""
    spans_col = unique_column_name(docs, "_spans")
    redacted = replace_spans(
        F.col(text),
        F.col(spans_col),
        lambda span: F.format_string("[%s]", F.upper(span.kind)),
    )
    return replace_text_column(
        _with_spans(docs, spans_col, text, docs.columns, settings), text, redacted
    ).drop(spans_col)
