"""Functions for parsing and updating JSON documents stored as strings or variants.

All parsers apply the same rules: the input must be exactly one JSON value with no trailing content, and the last
value is kept when an object has duplicate keys.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from chatterlake.functions.columns import let

_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Spark's parsers stop after the first value. To detect trailing content, append this sentinel and check it comes next.
_END_SENTINEL = "end of the text"


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys in the session of `df`; the parsers below otherwise treat them as invalid JSON.

    Spark only exposes this as a session config. It is not restored because it is read lazily, at execution time.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_value(text: Column | str, result_type: str = "variant") -> Column:
    """Parse `text` as `result_type`, returning null unless it is exactly one JSON value."""
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return let(
        wrapped,
        lambda values: F.when(
            F.try_variant_get(values, "$[1]", "string") == _END_SENTINEL,
            F.try_variant_get(values, "$[0]", result_type),
        ),
    )


def parse_object(text: Column | str) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one JSON object."""
    return F.when(F.regexp_like(text, F.lit(r"^\s*\{")), parse_value(text))


def parse_array(text: Column | str) -> Column:
    """Parse `text` as an array of variants, returning null unless it is exactly one JSON array."""
    return F.when(
        F.regexp_like(text, F.lit(r"^\s*\[")), parse_value(text, "array<variant>")
    )


def parse_paths(text: Column | str, paths: Iterable[str]) -> Column:
    """Parse the dotted `paths` into a nested struct of strings; null if `text` is not exactly one JSON object.

    About twice as fast as building a variant, because the parser skips all other fields. On a schema mismatch,
    such as a string where an object is expected, the paths that are present are still returned.
    """

    def extract_if_valid(parsed: Column) -> Column:
        matches_schema = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (parsed["end"] == _END_SENTINEL)
            & (F.size(parsed["values"]) == 1)
        )
        return F.when(
            matches_schema | parse_object(text).isNotNull(), F.get(parsed["values"], 0)
        )

    schema = (
        StructType()
        .add("values", ArrayType(_build_string_schema(paths)))
        .add("end", "string")
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit(f'],"end":"{_END_SENTINEL}"}}')
    )
    return let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_if_valid)


def _build_string_schema(paths: Iterable[str]) -> StructType:
    children: dict[str, list[str]] = {}
    for path in sorted(set(paths)):
        name, _, subpath = path.partition(".")
        children.setdefault(name, []).append(subpath)
    schema = StructType()
    for name, subpaths in children.items():
        schema.add(
            name, StringType() if subpaths == [""] else _build_string_schema(subpaths)
        )
    return schema


def text_at(document: Column | str, path: str) -> Column:
    """Return the value at a dotted path of a variant as a string; null if it is missing or a JSON null."""
    return F.try_variant_get(document, f"$.{path}", "string")


def value_at(document: Column | str, path: str) -> Column:
    """Return the variant at a dotted path; null only if the path is missing."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    type_names = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    type_map = F.create_map(
        *[F.lit(part) for pair in type_names.items() for part in pair]
    )
    return F.coalesce(
        F.try_element_at(
            type_map, F.substring_index(F.schema_of_variant(value), "<", 1)
        ),
        F.lit("number"),
    )


def to_json_text(value: Column | str) -> Column:
    """Serialize a variant to JSON. SQL null becomes `null`, as parsed arrays represent JSON nulls that way."""
    return F.coalesce(F.to_json(value), F.lit("null"))


def set_json_field(document: Column, name: Column, value: Column) -> Column:
    """Serialize a variant object to JSON with field `name` set to the variant `value` and other fields unchanged."""
    other_fields = F.map_filter(
        document.try_cast("map<string,variant>"), lambda key, _: key != name
    )
    return F.coalesce(
        F.to_json(F.map_concat(other_fields, F.create_map(name, value))),
        to_json_text(document),
    )
