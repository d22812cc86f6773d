"""JSON parsing that accepts exactly one well-formed value.

Spark's parsers stop after the first value and ignore trailing content, so two concatenated messages
would be accepted as one. To detect this, the input is wrapped in an array whose second element is a
sentinel containing the input's hash. The sentinel is the second and last element only if the input is
exactly one complete value, so validation and field extraction happen in a single pass.

A variant cannot hold an object with duplicate keys, although JSON allows them. Where duplicates are possible,
each key gets a unique numeric prefix before parsing, which `json_field` and `with_json_fields` strip.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from skyledger.functions.columns import with_column_once
from skyledger.functions.numbers import is_finite

_SENTINEL_FIELD = "_seal"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_KEY_PREFIX_PATTERN = r"\A\x00[0-9]+:"


def _add_key_prefixes(text: Column) -> Column:
    def prefix_if_key(token: Column, index: Column) -> Column:
        prefixed = F.concat(
            F.lit(r'"\u0000'),
            index.cast("string"),
            F.lit(":"),
            F.substr(token, F.lit(2)),
        )
        return F.when(token.startswith('"') & token.endswith(":"), prefixed).otherwise(
            token
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf'(?s){_STRING_PATTERN}\s*+:?|[^"]++|".*'), 0
    )
    return F.array_join(F.transform(tokens, prefix_if_key), "")


def _unprefixed_entries(fields: Column) -> Column:
    """Return a map's entries as `name`, `value` structs, with any numeric key prefixes removed."""

    def strip_prefix(entry: Column) -> Column:
        return F.struct(
            F.regexp_replace(entry["key"], _KEY_PREFIX_PATTERN, "").alias("name"),
            entry["value"].alias("value"),
        )

    return F.transform(F.map_entries(fields), strip_prefix)


def last_field_value(fields: Column, name: str) -> Column:
    """Return the value of the last field called `name` in an array produced by `with_json_fields`."""
    return F.try_element_at(
        F.filter(fields, lambda field: field["name"] == name), F.lit(-1)
    )["value"]


def _with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: Column,
    parse_array: Callable[[Column], Column],
    get_sentinel: Callable[[Column], Column],
    postprocess: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Add a column with the parsed value, or null unless the wrapper array's second and last element has the hash."""
    wrapped = F.concat(
        F.lit("["),
        F.col("_text"),
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        F.col("_hash").cast("string"),
        F.lit("}]"),
    )
    parsed_df = df.withColumn("_text", text).withColumn("_hash", F.xxhash64("_text"))
    parsed_df = parsed_df.withColumn("_list", parse_array(wrapped))
    is_valid = (F.array_size("_list") == 2) & (
        get_sentinel(F.get("_list", 1)) == F.col("_hash")
    )
    return with_column_once(
        parsed_df, output_col, F.when(is_valid, postprocess(F.get("_list", 0)))
    ).drop("_text", "_hash", "_list")


def with_json_record(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse `text` into a struct column, which is null unless `text` is exactly one JSON object.

    Unquoted NaN, Infinity and -Infinity parse as numbers. A type mismatch in a numeric field nulls only that field.
    """
    options = _STRICT_JSON_OPTIONS | {"allowNonNumericNumbers": "true"}
    array_schema = ArrayType(
        StructType([*schema.fields, StructField(_SENTINEL_FIELD, LongType())])
    )

    def nullify_quoted_non_finite(record: Column) -> Column:
        """Null out quoted NaN and Infinity values, which `allowNonNumericNumbers` also converts to doubles."""
        fields = {field: record[field] for field in schema.names}
        for field in (field.name for field in schema if field.dataType == DoubleType()):
            is_quoted = F.col("_text").rlike(rf'"{field}"\s*:\s*"')
            fields[field] = F.when(
                record[field].isNull() | is_finite(record[field]) | ~is_quoted,
                record[field],
            )
        return F.when(
            record.isNotNull(),
            F.struct(*[value.alias(field) for field, value in fields.items()]),
        )

    return _with_parsed_json(
        df,
        output_col,
        text,
        lambda wrapped: F.from_json(wrapped, array_schema, options),
        lambda sentinel: sentinel[_SENTINEL_FIELD],
        nullify_quoted_non_finite,
    )


def with_json_fields(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add an array column of `name` and variant `value` structs, null unless `text` is exactly one JSON object."""
    parsed_df = _with_parsed_json(
        df,
        output_col,
        F.when(
            F.substr(text, F.lit(2)).contains("{"), _add_key_prefixes(text)
        ).otherwise(text),
        lambda wrapped: F.from_json(
            wrapped, "array<map<string, variant>>", _STRICT_JSON_OPTIONS
        ),
        lambda sentinel: sentinel[_SENTINEL_FIELD].try_cast("bigint"),
    )
    return parsed_df.withColumn(output_col, _unprefixed_entries(F.col(output_col)))


def with_json_value(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add a variant column, null unless `text` is exactly one JSON value. Read object fields with `json_field`."""
    return _with_parsed_json(
        df,
        output_col,
        text,
        lambda wrapped: json_elements(
            F.coalesce(*map(F.try_parse_json, (wrapped, _add_key_prefixes(wrapped))))
        ),
        lambda sentinel: json_field(sentinel, _SENTINEL_FIELD).try_cast("bigint"),
    )


def json_field(value: Column, name: str) -> Column:
    """Extract a field from a variant object, using the last of any duplicate keys. Null if absent or not an object."""
    prefixed_match = last_field_value(
        _unprefixed_entries(value.try_cast("map<string, variant>")), name
    )
    return F.coalesce(F.try_variant_get(value, f"$.{name}", "variant"), prefixed_match)


def shorten_json_numbers(text: Column) -> Column:
    """Truncate digits in JSON numbers, preserving their notation, so `json_type` recognizes oversized integers."""
    shortened = F.regexp_replace(
        text, f"({_STRING_PATTERN})|([0-9][0-9])[0-9]++", "$1$2"
    )
    return F.when(text.rlike("[0-9]{19}"), shortened).otherwise(text)


def json_elements(value: Column) -> Column:
    """Return the elements of a variant, or null if it is not an array."""
    return value.try_cast("array<variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, integer, number, boolean, null, array or object.

    An integer has no fraction or exponent and fits in 64 bits.
    """
    sql_to_json_type = {
        "STRI": "string",
        "BIGI": "integer",
        "DECI": "number",
        "DOUB": "number",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_map = F.create_map(
        *[F.lit(item) for pair in sql_to_json_type.items() for item in pair]
    )
    return type_map[F.substring(F.schema_of_variant(value), 1, 4)]


def json_integer(value: Column) -> Column:
    """Cast a variant to long if it is a JSON integer; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; otherwise return null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
