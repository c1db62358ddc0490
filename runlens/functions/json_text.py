"""Strict, case-sensitive extraction of values from JSON text.

A *scalar* is a JSON string, number or boolean, read as text. A *container* is an object or
an array. Nothing is extracted from text that isn't exactly one valid JSON value.

``from_json`` with string fields is Spark's fastest way to parse a payload, about three times
as fast as building a variant, but it has three limitations that this module works around:

- It accepts trailing garbage. The text is therefore parsed inside a wrapper, where it must be
  immediately followed by a random sentinel that the input cannot predict.
- It handles syntax errors and type mismatches the same way, continuing after both. When it reports
  either, the syntax is validated separately.
- It returns the same text for a container and for a string that encodes one. Only the few ambiguous
  values are parsed again, using types that distinguish the two.
"""

import re
import secrets
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.evaluation import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps Spark type names to JSON types. All other Spark types correspond to JSON numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

_OPENING, _MARKER = (f"m{secrets.token_hex(8)}" for _ in range(2))

_PARSED_COLUMN = "_parsed"
_CONTAINER_KEYS_COLUMN = "_container_keys"


def _parse_with_marker(text: Column) -> Column:
    """Parse ``[<text>, <marker>]`` as an array of strings, returning null on a syntax error."""
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_json(text: Column) -> Column:
    return F.slice(_parse_with_marker(text), 2, 2).eqNullSafe(F.lit([_MARKER]))


def with_parsed_json(
    df: DataFrame, name: str, text: Column, value_type: str
) -> DataFrame:
    """Add a column with the text parsed as ``value_type``. Invalid JSON and values of the wrong type become null."""
    wrapped_json = F.concat(
        F.lit(f'{{"value":{{"{_OPENING}":'), text, F.lit(f',"{_MARKER}":null}}}}')
    )
    schema = f"value map<string, {value_type}>, error string"
    parsed_df = df.withColumn(
        name,
        F.from_json(
            wrapped_json,
            schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
        ),
    )
    wrapper = F.col(name)["value"]
    error = F.col(name)["error"]
    is_valid = (F.map_keys(wrapper) == F.lit([_OPENING, _MARKER])) & (
        F.isnull(error) | _is_valid_json(text)
    )
    return parsed_df.withColumn(name, F.when(is_valid, wrapper[_OPENING]))


def _starts_with_bracket(text: Column) -> Column:
    return text.rlike(r"\A\s*[\[{]")


def is_object(text: Column) -> Column:
    """Check whether the text is a valid JSON object. The result is never null."""
    return text.rlike(r"\A\s*\{") & _is_valid_json(text)


def container_or_null(text: Column) -> Column:
    """Return the text if it is a valid JSON object or array, otherwise null."""
    return F.when(_starts_with_bracket(text) & _is_valid_json(text), text)


def unquote(text: Column) -> Column:
    """Decode one level of JSON string encoding if the text starts with a quote, otherwise return it unchanged."""
    decoded = F.when(_is_valid_json(text), F.get(_parse_with_marker(text), 0))
    return F.when(F.ltrim(text).startswith('"'), decoded).otherwise(text)


def object_entries(document: Column) -> Column:
    """Return the top-level ``key`` and variant ``value`` pairs of a valid document, or null if it isn't an object."""
    return F.map_entries(
        F.from_json(document, "map<string, variant>", _STRICT_JSON_OPTIONS)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.when(value.isNull(), "null").otherwise(
        F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))
    )


def is_scalar(value: Column) -> Column:
    """Check whether a variant is a string, number or boolean."""
    return ~F.schema_of_variant(value).rlike("^(OBJECT|ARRAY|VOID)")


def _is_string_at(document: Column, path: str) -> Column:
    """Check whether the value at a path is a JSON string.

    Only that value is parsed as a variant, since a duplicate key in any other object would fail the parse.
    """
    keys = path.split(".")
    schema = reduce(
        lambda inner, key: f"struct<`{key}`: {inner}>", reversed(keys), "variant"
    )
    value = reduce(
        lambda outer, key: outer[key],
        keys,
        F.from_json(document, schema, _STRICT_JSON_OPTIONS),
    )
    return F.schema_of_variant(value).eqNullSafe("STRING")


def extract_text(document: Column, path: str) -> Column:
    """Extract the value at a path in a valid document as text, regardless of its type."""
    return F.get_json_object(document, f"$.{path}")


def extract_first_scalar(document: Column, *paths: str) -> Column:
    """Extract the first scalar found at the given paths in a valid document."""
    text_by_path = {path: extract_text(document, path) for path in paths}
    return F.coalesce(
        *(
            F.when(~_starts_with_bracket(text) | _is_string_at(document, path), text)
            for path, text in text_by_path.items()
        )
    )


def extract_string(document: Column, path: str) -> Column:
    """Extract the JSON string at a path in a valid document, or null if the value has another type."""
    text = extract_text(document, path)
    return F.when(text.isNotNull() & _is_string_at(document, path), text)


class JsonExtractor:
    """Extracts any number of values from a JSON object column with a single parse.

    Build expressions with the accessors and pass them to ``extract``. Only the requested values
    are decoded; the rest of the document is skipped.
    """

    def __init__(self, column: str):
        self._document = F.col(column)
        self._keys: dict[str, dict] = {}
        self._scalar_fields: dict[str, str] = {}

    def text(self, path: str) -> Column:
        """Return the value at a dotted path as text, regardless of its type."""
        return F.expr(self._field(path))

    def scalar(self, *keys: str) -> Column:
        """Return the first scalar found under the given top-level keys."""
        fields = {key: self._field(key) for key in keys}
        self._scalar_fields.update(fields)
        candidates = (
            f"if(array_contains({_CONTAINER_KEYS_COLUMN}, '{key}'), NULL, {field})"
            for key, field in fields.items()
        )
        return F.expr(f"coalesce({', '.join(candidates)})")

    def container(self, path: str) -> Column:
        """Return the value at a dotted path if it is an object or array."""
        text = self.text(path)
        is_string = self._may_open_with(path, '"') & _is_string_at(self._document, path)
        return F.when(F.isnotnull(text) & _starts_with_bracket(text) & ~is_string, text)

    def quoted_container(self, path: str) -> Column:
        """Return the decoded value at a dotted path if it is a string that encodes a valid object or array."""
        text = self.text(path)
        is_string = ~self._may_open_with(path, r"[\[{]") | _is_string_at(
            self._document, path
        )
        return F.when(F.isnotnull(text) & is_string, container_or_null(text))

    def extract(
        self,
        df: DataFrame,
        columns: Mapping[str, Column],
        lazy_columns: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add or replace columns using expressions built from the accessors.

        ``columns`` are evaluated exactly once per row, which suits values used in filters.
        ``lazy_columns`` are left to the optimizer, which prunes them if they are unused.
        """
        if not columns and not lazy_columns:
            return df
        parsed_df = (
            with_parsed_json(
                df,
                _PARSED_COLUMN,
                self._document,
                _build_struct_ddl(self._keys, by_position=False),
            )
            # Rename fields by position, because Spark resolves `status` and `Status` to the same field.
            .withColumn(
                _PARSED_COLUMN,
                F.col(_PARSED_COLUMN).cast(
                    _build_struct_ddl(self._keys, by_position=True)
                ),
            )
            .withColumn(_CONTAINER_KEYS_COLUMN, self._container_keys())
            .withColumns(dict(columns))
        )
        extracted_df = with_pushdown_barrier(parsed_df, [*columns, _PARSED_COLUMN])
        return extracted_df.withColumns(dict(lazy_columns or {})).drop(
            _PARSED_COLUMN, _CONTAINER_KEYS_COLUMN
        )

    def _field(self, path: str) -> str:
        keys, field = self._keys, _PARSED_COLUMN
        for key in path.split("."):
            nested = keys.setdefault(key, {})
            field += f"._{list(keys).index(key)}"
            keys = nested
        return field

    def _container_keys(self) -> Column:
        """Return the top-level keys that hold containers, only for rows where a requested scalar looks like one."""
        bracket_checks = [
            f"startswith({field}, '{bracket}')"
            for field in self._scalar_fields.values()
            for bracket in "{["
        ]
        if not bracket_checks:
            return F.lit(None)
        # Variant parsing is faster, but fails if any object in the document has a duplicate key.
        variant_keys = F.filter(
            object_entries(self._document), lambda entry: ~is_scalar(entry["value"])
        )["key"]
        fallback_keys = F.concat(
            self._keys_holding(f"struct<{_MARKER}: boolean>"),
            self._keys_holding("array<string>"),
        )
        return F.when(
            F.expr(" OR ".join(bracket_checks)), F.coalesce(variant_keys, fallback_keys)
        )

    def _keys_holding(self, data_type: str) -> Column:
        """Return the requested scalar keys whose values parse as ``data_type``.

        The other values parse as null and are omitted by ``to_json``.
        """
        schema = ", ".join(f"`{key}` {data_type}" for key in self._scalar_fields)
        return F.json_object_keys(
            F.to_json(
                F.from_json(self._document, schema, _STRICT_JSON_OPTIONS),
                {"ignoreNullFields": "true"},
            )
        )

    def _may_open_with(self, path: str, prefix_pattern: str) -> Column:
        """Check whether the value at a path might start with ``prefix_pattern``.

        This regex prefilter avoids a second parse for almost every row. Documents with Unicode-escaped
        ASCII characters always match, since an escape sequence could encode any key.
        """
        key = re.escape(path.rpartition(".")[2])
        return self._document.rlike(
            rf'"{key}"\s*:\s*{prefix_pattern}'
        ) | self._document.rlike(r"\\u00[2-7]")


def _build_struct_ddl(keys: Mapping[str, Mapping], by_position: bool) -> str:
    fields = []
    for position, (key, nested) in enumerate(keys.items()):
        name = f"_{position}" if by_position else key
        fields.append(
            f"`{name}`: {_build_struct_ddl(nested, by_position) if nested else 'string'}"
        )
    return f"struct<{', '.join(fields)}>"
