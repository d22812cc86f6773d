"""Detects secrets in a corpus and separates copied examples from likely live credentials by prevalence.

Each candidate value is hashed, and the distinct repositories and owners per hash are counted across the
corpus. A value shared by many owners comes from documentation or a template. A random-looking value with
few owners is probably a real key. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import let, with_column_once
from skyledger.llm.corpus import (
    quoted_columns,
    unique_column_name,
    sanitize_text,
    replace_text_column,
)
from skyledger.llm.spans import (
    find_matches,
    join_spans,
    replace_spans,
    select_span_fields,
)
from skyledger.plans.scratch import materialize

_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)

# Characters are listed explicitly: Java regex uses a lookup table for single characters but tests ranges sequentially.
_KEY_CHARACTERS = f"{ascii_letters}{digits}+/_-"
_KEY_CHARACTER = f"[{_KEY_CHARACTERS}]"

# Maps each kind of secret to its regex and the minimum length of the matched value.
FORMATS = {
    "assign": (_ASSIGNMENT_PATTERN + "[A-Za-z0-9+/_.=-]+", 8),
    "access": ("AKIA[A-Z0-9]+", 16),
    "hex": ("[0-9a-f]{32,}", 32),
}

# A long token with a digit, an uppercase letter and a lowercase letter. Only reported if classified as live.
OPAQUE = "opaque"
_OPAQUE_LENGTH = 20
_OPAQUE_PATTERN = (
    f"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{{_OPAQUE_LENGTH}}})"
    + "".join(
        f"(?={_KEY_CHARACTER}*{char_class})"
        for char_class in ("[0-9]", "[A-Z]", "[a-z]")
    )
    + f"{_KEY_CHARACTER}++=?=?"
)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

# The redaction marker for each verdict.
MARKERS = {LIVE: "[SECRET]", EXAMPLE: "[EXAMPLE]", PLACEHOLDER: "[PLACEHOLDER]"}

# Keywords that indicate a placeholder value.
_PLACEHOLDER_WORDS = "(?i)example|sample|dummy|change_?me|placeholder|your[_-]|xxxx"
_MIN_DISTINCT_CHARACTERS = 5

# Random keys switch between uppercase, lowercase and digits about every other character; identifiers and paths don't.
_MAX_MEAN_RUN = 3.0


@dataclass(frozen=True)
class OwnershipConfig:
    """The repository and owner columns, and the thresholds for classifying a value as an example."""

    # The column that holds a document's repository.
    repository: str = "source"
    # The column that holds its owner. If unset, the owner is the repository name up to the first slash.
    owner: str | None = None
    min_example_owners: int = 3
    min_example_repositories: int = 5


def _secret_prefilters(text: Column) -> tuple[Column, Column]:
    """Return two cheap predicates: whether the text may contain an assignment, and any other kind of candidate."""
    # Matching whole runs skips a word in one step, whereas a counted quantifier would retry at every character.
    short_run = f"{_KEY_CHARACTER}{{0,{_OPAQUE_LENGTH - 1}}}+[^{_KEY_CHARACTERS}]"
    long_run = rf"\A(?:{short_run})*+{_KEY_CHARACTER}{{{_OPAQUE_LENGTH}}}"
    has_assignment = (text.contains("=") | text.contains(":")) & text.rlike(
        _ASSIGNMENT_PATTERN
    )
    return has_assignment, text.contains("AKIA") | text.rlike(long_run)


def _build_candidate(span: Column) -> Column:
    """Build a candidate with its value's offset, hash and `looks_real` flag. The value omits any assignment prefix."""

    def build_struct(value: Column) -> Column:
        has_enough_distinct = (
            F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        looks_random = F.length(value) <= _MAX_MEAN_RUN * F.regexp_count(
            value, F.lit("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
        )
        return F.struct(
            span.start.alias("start"),
            span.end.alias("end"),
            span.kind.alias("kind"),
            (span.end - F.length(value)).alias("value_start"),
            F.sha2(value, 256).alias("value_sha256"),
            (
                has_enough_distinct
                & ~value.rlike(_PLACEHOLDER_WORDS)
                & ((span.kind != OPAQUE) | looks_random)
            ).alias("looks_real"),
        )

    assigned_value = F.regexp_replace(span.value, rf"\A{_ASSIGNMENT_PATTERN}", "")
    return let(
        F.when(span.kind == "assign", assigned_value).otherwise(span.value),
        build_struct,
    )


def _extract_candidates(
    docs: DataFrame, text: str, keep: Sequence[str], ownership: OwnershipConfig
) -> DataFrame:
    """Extract `row`, `repository`, `owner` and `candidates` in one scan. Candidates store hashes, never raw values."""
    repository = F.col(ownership.repository).cast("string")
    rows = docs.select(
        F.struct(*quoted_columns(keep)).alias("row"),
        repository.alias("repository"),
        (
            F.col(ownership.owner)
            if ownership.owner
            else F.substring_index(repository, "/", 1)
        ).alias("owner"),
        sanitize_text(text).alias("text"),
    )
    has_assignment, has_token = _secret_prefilters(F.col("text"))
    formats = {**FORMATS, OPAQUE: (_OPAQUE_PATTERN, _OPAQUE_LENGTH)}
    matches = [
        find_matches(
            F.col("text"),
            pattern,
            kind,
            has_assignment if kind == "assign" else F.col("has_token"),
        )
        for kind, (pattern, _) in formats.items()
    ]
    min_lengths = F.create_map(
        *[
            F.lit(entry)
            for kind, (_, length) in formats.items()
            for entry in (kind, length)
        ]
    )
    candidates = F.filter(
        F.transform(F.concat(*matches), _build_candidate),
        lambda span: span.end - span.value_start >= min_lengths[span.kind],
    )
    rows = with_column_once(rows, "has_token", has_token)
    return rows.select("row", "repository", "owner", candidates.alias("candidates"))


def _classify_candidates(
    candidates: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Compute `n_repositories`, `n_owners` and `verdict` for each `value_sha256`.

    Counts are aggregated one level at a time to avoid skew from a large source or a very common value.
    """
    looks_real = F.max("looks_real").alias("looks_real")
    occurrences = candidates.select("repository", "owner", F.inline("candidates"))
    by_repository = occurrences.groupBy("value_sha256", "owner", "repository").agg(
        looks_real
    )
    by_owner = by_repository.groupBy("value_sha256", "owner").agg(
        F.count("*").alias("repositories"), looks_real
    )
    by_value = by_owner.groupBy("value_sha256").agg(
        F.sum("repositories").alias("n_repositories"),
        F.count("*").alias("n_owners"),
        looks_real,
    )
    has_many_owners = F.col("n_owners") >= ownership.min_example_owners
    is_example = has_many_owners & (
        F.col("n_repositories") >= ownership.min_example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("looks_real"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    return by_value.withColumn("verdict", verdict).drop("looks_real")


def _with_secrets(
    docs: DataFrame,
    output_col: str,
    text: str,
    keep: Sequence[str],
    ownership: OwnershipConfig,
) -> DataFrame:
    candidates = materialize(_extract_candidates(docs, text, keep, ownership))
    verdicts = materialize(_classify_candidates(candidates, ownership))
    classified = join_spans(
        candidates.select("row", "candidates"), "candidates", verdicts, "value_sha256"
    )
    secrets = F.filter(
        "candidates", lambda span: (span.kind != OPAQUE) | (span.verdict == LIVE)
    )
    fields = (
        "kind",
        "value_start",
        "value_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    return classified.select(
        "row.*", select_span_fields(secrets, *fields).alias(output_col)
    )


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    ownership: OwnershipConfig = OwnershipConfig(),
) -> DataFrame:
    """Return the `keep` columns and a `secrets` array for each row, ordered by position in the text.

    A secret is a span with `kind`, `value_start`, `value_sha256`, `n_repositories`, `n_owners` and a `verdict`:
    `example`, `live` or `placeholder`. For each of the `FORMATS`, all leftmost non-overlapping matches that meet the
    minimum value length are reported. `opaque` tokens are reported only if live. Spans of different kinds may overlap.

    Null repositories count as one, as do null owners, and duplicate rows affect neither count. Null and empty texts
    have no secrets. There is one output row per input row, so empty input gives empty output. Other columns are ignored.
    """
    return _with_secrets(
        docs, "secrets", text, [name for name in keep if name != "secrets"], ownership
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    verdicts: Sequence[str] = tuple(MARKERS),
    ownership: OwnershipConfig = OwnershipConfig(),
) -> DataFrame:
    """Return all rows, replacing each secret value whose verdict is in `verdicts` with its marker.

    Examples are also redacted by default, with their own marker, because a widely copied key may still be a real leak.
    Only documents that may contain a secret are materialized and joined; the rest pass through unchanged.
    """
    secrets_col, (has_assignment, has_token) = unique_column_name(
        docs, "_secrets"
    ), _secret_prefilters(sanitize_text(text))
    candidate_docs = _with_secrets(
        docs.filter(has_assignment | has_token),
        secrets_col,
        text,
        docs.columns,
        ownership,
    )
    to_redact = F.filter(secrets_col, lambda span: span.verdict.isin(*verdicts))
    value_spans = F.transform(
        to_redact, lambda span: span.withField("start", span.value_start)
    )
    markers = F.create_map(
        *[F.lit(entry) for pair in MARKERS.items() for entry in pair]
    )
    redacted = replace_text_column(
        candidate_docs,
        text,
        replace_spans(F.col(text), value_spans, lambda span: markers[span.verdict]),
    )
    return docs.filter(~(has_assignment | has_token)).union(redacted.drop(secrets_col))
