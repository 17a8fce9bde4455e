"""Parse JSON payloads into typed columns, in a single pass and entirely within the JVM."""

from __future__ import annotations

import re
import secrets
from collections.abc import Mapping, Sequence
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import values
from keelwatch.operators.frames import select_without_pushdown
from keelwatch.schema.feeds import Field, FieldType

# Distinguishes the wrapper JSON from the record inside it. Random, so that senders cannot forge it.
SENTINEL = f"m{secrets.token_hex(8)}"

_STRICT_JSON = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""
# Text forms of zero, false and empty containers. Sent as JSON strings, they count as non-empty.
_EMPTY_VALUES = "('0', '0.0', '-0.0', 'false', '[]', '{}')"
# The fast path scans a record once per field, so with more fields the JSON parser is just as fast.
_PLAIN_FIELDS = 3
# Records up to this size cannot exceed the parser's length limits for numbers and keys.
_MAX_PLAIN_RECORD_BYTES = 1000
# ASCII that needs no escaping and cannot end a value. Enumerated for speed, like `values.DIGIT`.
_PLAIN_CHARS_PATTERN = (
    rf"[{ascii_letters}{digits} !#$%&\x27()*+\-./:;<=>?@\[\]^_`{{|~]*+"
)
_READERS = {
    FieldType.NUMBER: values.parse_number_sql,
    FieldType.DATE: values.parse_date_sql,
    FieldType.TIME: values.parse_timestamp_sql,
}


def presence_column_name(field_name: str) -> str:
    """Return the name of the column that flags whether a field had a value, parseable or not."""
    return f"{field_name}_sent"


def read_fields(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace `payload` with one typed column per field. No rows are dropped.

    Each field uses the first of its aliases (`spellings`) that is present and not JSON null. If
    that value cannot be parsed the field is null; later aliases are not tried. Each field also gets
    a `<field>_sent` presence column, and `malformed` flags records that are not JSON objects.
    """
    replaced_cols = {"payload", *[field.name for field in fields]}
    envelope_cols = [name for name in raw_df.columns if name not in replaced_cols]
    # Aliases may differ only by case, but column names are case-insensitive, so number the columns.
    aliases = dict.fromkeys(alias for field in fields for alias in field.spellings)
    alias_cols = {alias: f"_spelling_{index}" for index, alias in enumerate(aliases)}
    text_df = _extract_raw_fields(raw_df, fields, alias_cols).selectExpr(
        *envelope_cols,
        "payload",
        "malformed",
        *alias_cols.values(),
        *[f"_cut_{field.name}" for field in fields],
        *[f"{_text(field, alias_cols)} AS {field.name}" for field in fields],
    )
    return select_without_pushdown(
        text_df,
        *envelope_cols,
        "malformed",
        *[
            f"{_typed_field_expr(field, alias_cols)} AS {field.name}"
            for field in fields
        ],
        *[
            f"{field.name} IS NOT NULL AS {presence_column_name(field.name)}"
            for field in fields
        ],
    )


def with_parsed_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse arbitrary JSON from `json_col` into a VARIANT column, to be read with `document_as`.

    Spark stops after the first JSON value and ignores trailing content. The text is therefore
    wrapped in an array ending in a sentinel, which is only reached after one complete value.
    """
    wrapped = F.concat(F.lit("["), json_col, F.lit(f',"{SENTINEL}"]'))
    return df.withColumn("_document", F.try_parse_json(wrapped))


def document_as(sql_type: str) -> Column:
    """Cast the parsed document to `sql_type`, giving null for invalid JSON or a type mismatch."""
    is_complete = F.try_variant_get("_document", "$[1]", "string") == SENTINEL
    return F.when(is_complete, F.try_variant_get("_document", "$[0]", sql_type))


def json_type(value: Column) -> Column:
    """Return a VARIANT's JSON type: `string`, `number`, `boolean`, `null`, `array` or `object`."""
    # The first four letters of the SQL type identify the JSON type; all other types are numeric.
    types = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = F.map_from_arrays(F.lit(list(types)), F.lit(list(types.values())))
    return F.coalesce(
        type_by_prefix[F.substring(F.schema_of_variant(value), 1, 4)], F.lit("number")
    )


def _extract_raw_fields(
    raw_df: DataFrame, fields: Sequence[Field], alias_cols: Mapping[str, str]
) -> DataFrame:
    """Add `malformed` and the raw text values: per field for plain records, otherwise per alias.

    Spark initializes its JSON parser for every record, which is slower than extracting a few fields
    with string functions, so plain records take that fast path. For the rest, parsing known keys
    into a struct is about twice as fast as using VARIANT. The wrapper detects trailing content, as
    in `with_parsed_document`.
    """
    struct_fields = ", ".join(f"`{alias}`: STRING" for alias in (*alias_cols, SENTINEL))
    schema = f"{SENTINEL} ARRAY<STRUCT<{struct_fields}>>, corrupt STRING"
    wrapped = f"""concat('{{"{SENTINEL}":[', payload, ',{{"{SENTINEL}":""}}]}}')"""
    elements = f"_json.{SENTINEL}"
    is_object = f"_json.corrupt IS NULL AND get({elements}, 0) IS NOT NULL AND get({elements}, 1).{SENTINEL} = ''"
    columns = ", ".join([*alias_cols.values(), "_mark"])
    parsed_df = raw_df.selectExpr("*", f"{_is_plain(fields)} AS _is_plain").selectExpr(
        "*",
        f"IF(_is_plain, NULL, from_json({wrapped}, '{schema}', {_STRICT_JSON})) AS _json",
        *[f"{_cut(field)} AS _cut_{field.name}" for field in fields],
    )
    return parsed_df.selectExpr(
        "*",
        f"(_is_plain OR {is_object}) IS NOT TRUE AS malformed",
        f"inline_outer(IF({is_object}, slice({elements}, 1, 1), NULL)) AS ({columns})",
    )


def _is_plain(fields: Sequence[Field]) -> str:
    """Build a SQL predicate for *plain* records, where string splitting is equivalent to parsing.

    A plain record is a valid, flat object whose values the parser would return verbatim, and in
    which commas, quotes and closing braces are only delimiters. It may have any keys in any order.
    """
    if len(fields) > _PLAIN_FIELDS:
        return "false"
    string_re = (
        rf'"{_PLAIN_CHARS_PATTERN}(?:"|(?:[\x7F-\x{{D7FF}}]{_PLAIN_CHARS_PATTERN})++")'
    )
    member_re = f'"{_PLAIN_CHARS_PATTERN}": ?(?:{string_re}|-?(?!0){values.DIGIT}++|0|true|false|null)'
    # The parser reformats decimals, so allow them only under keys that are not read as non-numbers.
    non_numeric_keys = [
        re.escape(s)
        for f in fields
        if f.kind is not FieldType.NUMBER
        for s in f.spellings
    ]
    key_re = f"""(?!"(?:{'|'.join(non_numeric_keys)})")"{_PLAIN_CHARS_PATTERN}":"""
    decimal_re = rf"{key_re} ?-?(?>0|{values.DIGIT}++)\.{values.DIGIT}++"
    record_re = rf'^\{{(?:(?:{member_re}|{decimal_re})(?:, ?(?=")|\}}\z))++(?<=\}})'
    return f"octet_length(payload) <= {_MAX_PLAIN_RECORD_BYTES} AND payload RLIKE r'{record_re}'"


def _cut(field: Field) -> str:
    """Build SQL to extract a field's raw value from a plain record. The last duplicate key wins."""

    def build_when_clause(alias: str) -> str:
        key = f"""'"{alias}":'"""
        after_key = f"substring_index(payload, {key}, -1)"
        is_null = (
            f"contains(payload, 'null') AND startswith(ltrim({after_key}), 'null')"
        )
        return f"WHEN contains(payload, {key}) AND NOT ({is_null}) THEN {after_key}"

    after_key = f"IF(_is_plain, CASE {' '.join(map(build_when_clause, field.spellings))} END, NULL)"
    return f"ltrim(substring_index(substring_index({after_key}, ',', 1), '}}', 1))"


def _text(field: Field, alias_cols: Mapping[str, str]) -> str:
    parsed_cols = ", ".join(map(alias_cols.get, field.spellings))
    return f"""coalesce(replace(_cut_{field.name}, '"'), {parsed_cols})"""


def _typed_field_expr(field: Field, alias_cols: Mapping[str, str]) -> str:
    if field.kind is FieldType.TEXT:
        return field.name
    if field.kind is FieldType.ID:
        return f"IF({_is_non_empty(field, alias_cols)}, {field.name}, NULL)"
    if field.kind is FieldType.FLAG:
        return f"{_is_non_empty(field, alias_cols)} IS TRUE"
    return _READERS[field.kind](field.name)


def _is_non_empty(field: Field, alias_cols: Mapping[str, str]) -> str:
    """Build a SQL predicate that rejects empty strings, zero, false and empty containers.

    As text, the number `0` (not a valid ID) is indistinguishable from the ID `"0"`. The few
    ambiguous records are reparsed as VARIANT, which preserves the JSON type. Fast-path values need
    no reparsing because they still have their quotes.
    """
    path_cases = " ".join(
        f"WHEN {alias_cols[s]} IS NOT NULL THEN '$.{s}'" for s in field.spellings
    )
    value = f"variant_get(try_parse_json(payload), CASE {path_cases} END)"
    is_quoted = f"""startswith(_cut_{field.name}, '"')"""
    is_json_string = f"coalesce({is_quoted}, schema_of_variant({value}) = 'STRING')"
    return f"IF({field.name} IN {_EMPTY_VALUES}, {is_json_string}, {field.name} <> '')"
