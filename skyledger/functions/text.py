"""Column expressions for string cleaning and identifier generation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.rules import DEFAULT_TRANSPONDER_CODE, MAX_PUBLISHED_CALLSIGN_LENGTH

# Unicode whitespace and the separators U+001C to U+001F. By default, Spark's `trim` removes only spaces.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_callsign(callsign: Column) -> Column:
    """Trim a call sign. An empty string becomes null, while a whitespace-only string becomes empty."""
    return F.when(callsign != "", strip_whitespace(callsign))


def callsign_or_null(callsign: Column) -> Column:
    """Trim a call sign, returning null if it is blank. Equivalent to applying `clean_callsign` twice."""
    return F.nullif(strip_whitespace(callsign), F.lit(""))


def canonical_callsign(callsign: Column) -> Column:
    """Normalize a call sign by removing spaces and uppercasing ASCII letters. An empty result becomes null."""
    return F.nullif(
        F.translate(callsign, f"{ascii_lowercase} ", ascii_uppercase), F.lit("")
    )


def valid_callsign_or_null(callsign: Column) -> Column:
    """Return the canonical form of a reported call sign, or null if it is blank or too long."""
    canonical = canonical_callsign(strip_whitespace(callsign))
    return F.when(F.length(canonical) <= MAX_PUBLISHED_CALLSIGN_LENGTH, canonical)


def sender_key(code: Column, callsign: Column) -> Column:
    """Build an aircraft key from the transponder code, appending the call sign for the shared factory default."""
    return F.when(
        code == DEFAULT_TRANSPONDER_CODE,
        F.concat_ws(" ", code, valid_callsign_or_null(callsign)),
    ).otherwise(code)


def name_based_uuid(*cols: Column) -> Column:
    """Generate a deterministic version 3 UUID from the columns, so task retries and reruns produce the same ID."""
    digest = F.md5(F.concat_ws("/", *cols))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
