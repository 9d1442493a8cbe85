"""Strict JSON parsing built on ``from_json``.

On its own, ``from_json`` is too permissive for an audit trail. It ignores trailing content after the first
value, can't allow a bare ``NaN`` without allowing ``Infinity``, and doesn't distinguish an object from a string
containing the same JSON. It also reformats numbers, and rejects very long keys and very deep nesting. These
expressions work around those limitations: anything the parser would alter or reject is wrapped in strings
tagged with a sentinel, then unwrapped after parsing.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    map_entries,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from ringledger.functions.parsing import NUMBER_PATTERN
from ringledger.functions.reuse import evaluate_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_WHITESPACE = " \t\r\n"

# The parser limits keys to 50,000 UTF-16 code units, and the limit isn't configurable.
_MAX_PLAIN_KEY_LENGTH = 25_000

# The parser reads any nesting depth, but can only serialize values up to 1,000 levels deep.
_MAX_PLAIN_VALUE_DEPTH = 900

# Sentinels are randomly generated per process so that senders can't inject them into the input.
_MARK, _QUOTE_MARK, _BACKSLASH_MARK = (secrets.token_hex(8) for _ in range(3))


def _wrap_numbers(text: Column) -> Column:
    """Wrap numbers in sentinel-tagged strings, except short integers, which the parser preserves as is."""
    skip_pattern = (
        rf'(?:[^"0-9-]++|{_STRING_PATTERN}|(?:-?[1-9][0-9]{{0,17}}+|0)(?![.eE0-9]))*+'
    )
    return regexp_replace(
        text, rf"\G({skip_pattern})({NUMBER_PATTERN})(?=\s*+[,\]}}])", f'$1"{_MARK}$2"'
    )


def _wrap_long_keys(text: Column) -> Column:
    """Split each member with a long key into two sentinel-keyed members holding its key and its value."""
    skip_pattern = rf'(?:[^"]++|{_STRING_PATTERN}(?!\s*+:)|"(?:[^"\\]|\\.){{0,{_MAX_PLAIN_KEY_LENGTH}}}+")*+'
    return regexp_replace(
        text,
        rf"\G({skip_pattern})({_STRING_PATTERN})",
        f'$1"key{_MARK}":$2,"value{_MARK}"',
    )


def _deep_value_bounds(text: Column) -> Column:
    """Return 0, followed by the start and end offsets of each value nested beyond ``_MAX_PLAIN_VALUE_DEPTH``."""

    def track_depth(state: Column, segment: Column) -> Column:
        is_opening = right(segment, lit(1)).isin("[", "{").cast("int")
        depth = state["depth"] + 2 * is_opening - 1
        offset = state["offset"] + length(segment)
        crosses_limit = depth - is_opening == _MAX_PLAIN_VALUE_DEPTH
        bounds = when(
            crosses_limit, array_append(state["bounds"], offset - is_opening)
        ).otherwise(state["bounds"])
        return struct(
            depth.alias("depth"), offset.alias("offset"), bounds.alias("bounds")
        )

    segments = regexp_extract_all(
        text, lit(rf'\G(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\[\]{{}}]'), 0
    )
    return aggregate(
        segments,
        expr("struct(0 AS depth, 0 AS offset, array(0) AS bounds)"),
        track_depth,
    )["bounds"]


def _wrap_deep_values(text: Column) -> Column:
    """Wrap arrays and objects beyond the depth limit in sentinel-tagged strings, without validating their content."""

    def wrap_value(value: Column) -> Column:
        compact = regexp_replace(value, rf"({_STRING_PATTERN})|\s++", "$1")
        escaped = replace(
            replace(compact, lit('"'), lit(_QUOTE_MARK)),
            lit("\\"),
            lit(_BACKSLASH_MARK),
        )
        return concat(lit(f'"{_MARK}'), escaped, lit('"'))

    def rebuild_text(bounds: Column) -> Column:
        ends = array_append(F.slice(bounds, 2, size(bounds)), length(text))
        parts = zip_with(
            bounds, ends, lambda start, end: substr(text, start + 1, end - start)
        )
        return array_join(
            transform(
                parts,
                lambda part, i: when(i % 2 == 0, part).otherwise(wrap_value(part)),
            ),
            "",
        )

    return evaluate_once(_deep_value_bounds(text), rebuild_text)


def restore_original_text(field_text: Column) -> Column:
    """Unwrap a field from :func:`field_texts`, restoring its numbers and keys as they appeared in the input."""
    wrapper_pattern = (
        rf'\A{_MARK}|"{_MARK}([^"]*+)"|"key{_MARK}":({_STRING_PATTERN}),"value{_MARK}"'
    )
    with_quotes = replace(
        regexp_replace(field_text, wrapper_pattern, "$1$2"), lit(_QUOTE_MARK), lit('"')
    )
    unwrapped = replace(with_quotes, lit(_BACKSLASH_MARK), lit("\\"))
    return when(field_text.contains(_MARK), unwrapped).otherwise(field_text)


def _parse_array(array_text: Column) -> Column:
    return from_json(array_text, "array<string>", _OPTIONS)


def _parse_object(object_text: Column) -> Column:
    return from_json(object_text, "map<string,string>", _OPTIONS)


def json_skeleton(text: Column) -> Column:
    """Empty every JSON string and replace NaN with 0, so each value's type can be inferred from its text."""
    return replace(regexp_replace(text, _STRING_PATTERN, '""'), lit("NaN"), lit("0"))


def _is_well_formed(text: Column) -> Column:
    """Check that the text has no bare Infinity and the parser can skip over all of it, which works at any depth."""
    envelope = concat(lit('{"":'), _wrap_long_keys(text), lit(f',"end{_MARK}":true}}'))
    return from_json(envelope, f"end{_MARK} boolean", _OPTIONS)[
        f"end{_MARK}"
    ] & ~json_skeleton(text).contains("I")


def _compact_json_value(text: Column, opening_bracket: str) -> Column:
    """Return compact JSON if the text is exactly one value starting with ``opening_bracket``, otherwise null.

    The text is parsed as the first element of a two-element array. The second is the text's own hash, which
    it can't contain, so the array parses intact only if the text isn't truncated and has no trailing content.
    """
    end_sentinel = xxhash64(text).cast("string")

    def get_value_if_complete(pair: Column) -> Column:
        is_complete = (size(pair) == 2) & (get(pair, 1) == end_sentinel)
        # Compacting quotes a bare Infinity. The expensive skeleton is only needed to distinguish it from a string.
        has_infinity = get(pair, 0).contains('Infinity"') & json_skeleton(
            text
        ).contains("I")
        return when(is_complete & ~has_infinity, get(pair, 0))

    def compact(wrapped: Column) -> Column:
        return evaluate_once(
            _parse_array(concat(lit("["), wrapped, lit(","), end_sentinel, lit("]"))),
            get_value_if_complete,
        )

    # Only scan for long keys and deeply nested values when the first parse rejects well-formed text.
    is_too_large = (octet_length(text) > 2 * _MAX_PLAIN_VALUE_DEPTH) & _is_well_formed(
        text
    )
    fallback = when(
        is_too_large, compact(_wrap_long_keys(_wrap_numbers(_wrap_deep_values(text))))
    )
    value = coalesce(compact(_wrap_numbers(text)), fallback)
    return when(btrim(text, lit(_WHITESPACE)).startswith(opening_bracket), value)


def compact_json_object(text: Column) -> Column:
    """Return compact JSON if the text is exactly one complete object, otherwise null."""
    return _compact_json_value(text, "{")


def _extract_objects(compact_array: Column) -> Column:
    """Return the JSON text of each object in the array, with null for non-object elements.

    An element's type can be inferred from its text, unless the array has strings that start with a brace.
    """
    elements = _parse_array(compact_array)
    skeletons = when(
        compact_array.contains('"{'), _parse_array(json_skeleton(compact_array))
    ).otherwise(array())
    return zip_with(
        elements,
        skeletons,
        lambda text, skeleton: when(coalesce(skeleton, text).startswith("{"), text),
    )


def array_objects(text: Column) -> Column:
    """Split exactly one complete JSON array into each object's text, with null in place of non-object elements."""
    return evaluate_once(_compact_json_value(text, "["), _extract_objects)


def _parse_with_depth_fallback(
    parse: Callable[[Column], Column], skeleton: Column
) -> Column:
    return coalesce(parse(skeleton), parse(_wrap_deep_values(skeleton)))


def element_skeletons(text: Column) -> Column:
    """Return the :func:`json_skeleton` of each element of a JSON array."""
    return _parse_with_depth_fallback(_parse_array, json_skeleton(text))


def field_texts(object_text: Column, schema: StructType) -> Column:
    """Parse an object into a struct holding the value of each string field and the JSON text of other fields.

    Keys are matched exactly and at the top level only. Duplicate keys resolve to the last value.
    Each field must still be passed through :func:`restore_original_text`.
    """
    return from_json(object_text, schema, _OPTIONS)


def array_field_texts(text: Column, schema: StructType) -> Column:
    """Return the :func:`field_texts` struct for each element of :func:`array_objects`."""

    def parse(compact_array: Column) -> Column:
        # Parsing all elements at once is about three times as fast, but fails unless all are objects.
        per_element = transform(
            _extract_objects(compact_array),
            lambda element: field_texts(element, schema),
        )
        return coalesce(
            from_json(compact_array, ArrayType(schema), _OPTIONS), per_element
        )

    return evaluate_once(_compact_json_value(text, "["), parse)


def member_keys(object_text: Column) -> Column:
    """Return an object's original top-level keys, including duplicates."""
    members = F.filter(
        map_entries(_parse_object(object_text)), lambda m: m["key"] != f"value{_MARK}"
    )
    return transform(
        members,
        lambda m: when(m["key"] == f"key{_MARK}", m["value"]).otherwise(m["key"]),
    )


def member_types(object_skeleton: Column) -> Column:
    """Return the JSON type of each top-level value in an object's skeleton, in the order its keys appear."""

    def infer_json_type(value: Column) -> Column:
        return (
            when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    return transform(
        map_values(_parse_with_depth_fallback(_parse_object, object_skeleton)),
        infer_json_type,
    )
