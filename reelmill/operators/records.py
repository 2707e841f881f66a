"""Parsers for JSON and CSV records stored in a string column."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from reelmill.functions.rows import evaluate_once
from reelmill.schemas import UNDECLARED
from reelmill.sources.files import CSV_QUOTING

# Markers inserted into a record before parsing. They are random so that producers cannot forge them.
_STRING_MARK, _NUMBER_MARK, _END_MARK = (
    f"{kind}{secrets.token_hex(6)}{kind}" for kind in "snz"
)

# Matches a double- or single-quoted string; groups 1 and 3 capture the opening quote, 2 and 4 the rest.
_JSON_STRING = r"""(")((?:[^"\\]++|\\.)*+")|(')((?:[^'\\]++|\\.)*+')"""
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Group 6 captures the next number outside a string, and group 1 everything before it.
_NEXT_NUMBER = (
    rf"""\G((?:[^"'0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?=\s*+[,}}\]])"""
)
# Matches up to any position where a value may start. Skipping between separators is much cheaper than trying a match
# at every character. Java runs the atomic `(?>...*)` as a tight loop, but not the equivalent `*+`.
_BEFORE_VALUE = r"\A(?>(?>[^:,\[]*)[:,\[])+?\s*+"
# Matches values that need type markers to parse correctly: a number that Spark would reformat, or a string that could
# be mistaken for a boolean or an array.
_AMBIGUOUS_VALUE = (
    _BEFORE_VALUE
    + r"""(?:-0|-?[0-9]++[.eE]|["'](?:\[|(?:true|false)["']|[truefals]{0,4}+\\u))"""
)

# Maps the first character of a marked value to its JSON type. Anything else is a number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}

# A CSV field may begin with quoted text, and runs from there to the next comma, LF or CRLF.
_CSV_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'


def parse_json(
    df: DataFrame, json_col: str, schema: StructType, include_undeclared: bool = False
) -> DataFrame:
    """Parse the JSON object in a string or binary column, adding its fields and the corrupt-record flag `broken`.

    Single-quoted strings are allowed. Anything other than exactly one complete UTF-8 object is corrupt, and all its
    fields are null. String fields accept any value as JSON text and preserve number formatting. A type mismatch in a
    boolean or array field yields null without flagging the record. For duplicate keys, the last value is used.
    With `include_undeclared`, the `UNDECLARED` map column holds the JSON text of fields not in the schema, if any.
    """
    needs_markers = F.col(json_col).cast("string").rlike(_AMBIGUOUS_VALUE)
    fields = {
        field.name: _extract_field(F.lit(field.name), field.dataType)
        for field in schema
    }
    if include_undeclared:
        json_keys = F.json_object_keys(F.col(json_col).cast("string"))
        needs_markers |= ~F.array_size(
            F.array_except(json_keys, F.lit(schema.names))
        ).eqNullSafe(0)
        extra_keys = F.array_except("_names", F.lit(schema.names))
        entries = F.transform(
            extra_keys,
            lambda name: F.struct(name, _json_text(_lookup_by_name("_marked", name))),
        )
        fields[UNDECLARED] = F.when(F.size(extra_keys) > 0, F.map_from_entries(entries))
    parsed = _with_json_fields(df, json_col, needs_markers)
    return parsed.withColumns({**fields, "broken": F.col("_broken")}).drop(
        "_names", "_values", "_marked", "_broken"
    )


def json_field_types(df: DataFrame, json_col: str) -> DataFrame:
    """Return one row per top-level field of each valid JSON object, adding its `field_name` and `json_type`.

    No schema is needed. For duplicate keys, the last value is used.
    """
    fields = _with_json_fields(df, json_col, F.lit(True)).withColumn(
        "field_name", F.explode(F.array_distinct("_names"))
    )
    json_type = _json_type(_lookup_by_name("_marked", F.col("field_name")))
    return fields.select(*df.columns, "field_name", json_type.alias("json_type"))


def json_numbers(json_text: Column) -> Column:
    """Extract the numbers at any depth of a JSON value as doubles, ignoring those inside strings."""
    numbers = F.regexp_extract_all(
        F.regexp_replace(json_text, _JSON_STRING, ""), F.lit(_JSON_NUMBER), 0
    )
    return numbers.cast("array<double>")


def parse_csv_files(
    files: DataFrame, content_col: str, schema: StructType
) -> DataFrame:
    """Explode `content_col`, which holds an entire CSV file with a header, into one row per record.

    Adds the fields of `schema`, `record_text` and `field_count`. Empty lines are skipped, empty and missing
    fields are null, and extra fields are dropped.
    """
    other_cols = [name for name in files.columns if name != content_col]
    lines = F.array_remove(
        F.regexp_extract_all(content_col, F.lit(f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"), 0),
        "",
    )
    records = files.select(
        *other_cols, F.posexplode(lines).alias("_index", "record_text")
    ).filter(F.col("_index") > 0)
    fields = F.from_csv("record_text", F.lit(schema.simpleString()), CSV_QUOTING)
    field_count = F.regexp_count(
        F.concat(F.lit(","), "record_text"), F.lit(f",{_CSV_FIELD}")
    )
    return records.select(
        *other_cols,
        F.inline(F.array(fields)),
        "record_text",
        field_count.alias("field_count"),
    )


def _with_json_fields(df: DataFrame, json_col: str, needs_markers: Column) -> DataFrame:
    """Add the object's field `_names` and `_values` in reverse order; null if `_broken` (not exactly one object).

    Where `needs_markers` is true, strings get a marker to distinguish `"true"` from `true`, and numbers are quoted and
    marked to preserve their formatting; `_marked` holds the values with these markers. `from_json` ignores anything
    after the first value, so the record is wrapped in an array whose second element must be an end sentinel.
    """
    text = F.try_validate_utf8(F.col(json_col).cast("string"))
    marked_text = F.regexp_replace(text, _JSON_STRING, f"$1$3{_STRING_MARK}$2$4")
    text = F.when(
        needs_markers,
        F.regexp_replace(marked_text, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$6"'),
    ).otherwise(text)
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_END_MARK}":['), text, F.lit(f',{{"{_END_MARK}":null}}]}}')
        ),
        f"{_END_MARK} array<map<string, string>>, error string",
        {
            "allowSingleQuotes": "true",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "error",
        },
    )
    elements = F.col("_envelope")[_END_MARK]
    is_valid = F.col("_envelope")["error"].isNull() & F.map_contains_key(
        F.get(elements, 1), _END_MARK
    )
    record = F.when(is_valid, F.get(elements, 0))
    reversed_fields = F.reverse(F.map_keys(record)).alias("_names"), F.reverse(
        F.map_values(record)
    ).alias("_marked")
    is_corrupt = record.isNull().alias("_broken")
    parsed = df.withColumn("_envelope", evaluate_once(envelope)).select(
        *df.columns, *reversed_fields, is_corrupt
    )

    def strip_array_markers(array_col: str) -> Column:
        has_markers = F.get("_names", 0).startswith(_STRING_MARK)
        return F.when(
            has_markers, F.transform(array_col, _strip_type_markers)
        ).otherwise(F.col(array_col))

    return parsed.withColumns(
        {
            "_names": strip_array_markers("_names"),
            "_values": strip_array_markers("_marked"),
        }
    )


def _lookup_by_name(values_col: str, field_name: Column) -> Column:
    return F.get(values_col, F.array_position("_names", field_name).cast("int") - 1)


def _extract_field(field_name: Column, data_type: DataType) -> Column:
    marked = _lookup_by_name("_marked", field_name)
    if isinstance(data_type, BooleanType):
        return F.when(marked.isin("true", "false"), marked == "true")
    if isinstance(data_type, ArrayType):
        return F.transform(
            F.from_json(F.when(marked.startswith("["), marked), data_type),
            _strip_type_markers,
        )
    return _lookup_by_name("_values", field_name)


def _strip_type_markers(text: Column) -> Column:
    return F.replace(
        F.regexp_replace(text, f'"?{_NUMBER_MARK}({_JSON_NUMBER})"?', "$1"),
        F.lit(_STRING_MARK),
    )


def _json_text(value: Column) -> Column:
    quoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
    return _strip_type_markers(
        F.when(value.startswith(_STRING_MARK), quoted).otherwise(value)
    )


def _json_type(marked_value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(value) for pair in _JSON_TYPES.items() for value in pair)
    )
    type_name = F.coalesce(type_map[F.substring(marked_value, 1, 1)], F.lit("number"))
    return F.when(marked_value.isNull(), "null").otherwise(type_name)
