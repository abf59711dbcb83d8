"""Spark SQL expressions for parsing the API's JSON response envelope, ``{"error": ..., "data": [records]}``.

A response body is a valid envelope if it is a single well-formed JSON object whose ``data`` is an array.
Its records are the objects in that array, in order.
"""

from playlog.schemas import string_schema

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'damaged')"
)
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_INTEGER = r"(?:0|-?[1-9]\d*+)(?![.eE\d])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*:)"
_NEXT_FLOAT_PATTERN = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|{_INTEGER})*+)({_NUMBER})'
_FLOAT_PREFILTER_PATTERN = r"[:,\[]\s*+(?:-?\d++[.eE]|-0)"


def _quote_float_literals(body: str) -> str:
    """Quote numeric literals that Spark would otherwise reformat, such as 1.50 and 1e3."""
    quoted = f"""regexp_replace({body}, r'{_NEXT_FLOAT_PATTERN}', '$1"$2"')"""
    return f"if({body} RLIKE r'{_FLOAT_PREFILTER_PATTERN}', {quoted}, {body})"


def _parse_data_array(body: str, element_type: str, key: str = "data") -> str:
    """Parse the data array, returning null if the envelope is invalid or an element has the wrong type.

    Spark's parser stops after the first JSON value and returns partial results for truncated input. To detect
    both cases, the body is parsed inside an array, between two sentinels. These hold the body's own hash, so it
    cannot forge them, and both are parsed at the expected positions only if it is exactly one well-formed value.
    """
    sentinel = """'{"seal":', xxhash64(json), '}'"""
    wrapped = (
        f"""concat('{{"values":[', {sentinel}, ',', json, ',', {sentinel}, ']}}')"""
    )
    schema = f"values ARRAY<STRUCT<{key} ARRAY<{element_type}>, seal STRING>>, damaged STRING"
    hashes_ok = "get(doc.values, 0).seal = get(doc.values, 2).seal AND get(doc.values, 0).seal = string(xxhash64(json))"
    is_valid = f"doc.damaged IS NULL AND size(doc.values) = 3 AND {hashes_ok}"
    parsed_once = f"array(from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS}))"
    data_array = f"transform({parsed_once}, doc -> CASE WHEN {is_valid} THEN doc.values[1].{key} END)[0]"
    return f"transform(array({body}), json -> {data_array})[0]"


def _parse_tagged_elements(body: str) -> str:
    """Parse the data array's elements as strings, prefixing every JSON string and field name with an 's' tag.

    Parsed as strings, the JSON string "1" and the number 1 are indistinguishable. With the tag, the first
    character of a value identifies its JSON type.
    """
    return _parse_data_array(
        f"""regexp_replace({body}, r'{_JSON_STRING}', '"s$1"')""", "STRING", key="sdata"
    )


def records(body: str, fields: list[str]) -> str:
    """Parse the records into an array of structs of string ``fields``, or null if the envelope is invalid.

    Missing fields are null, and JSON numbers and booleans keep their original text. The body is parsed only
    once, unless it is malformed or its array contains non-object elements.
    """
    record_type = f"STRUCT<{string_schema(fields)}>"
    body = _quote_float_literals(body) if fields else body
    per_element_fallback = (
        f"zip_with({_parse_data_array(body, 'STRING')}, {_parse_tagged_elements(body)}, "
        f"(element, tagged) -> CASE WHEN startswith(tagged, '{{') THEN from_json(element, '{record_type}') END)"
    )
    return f"array_compact(coalesce({_parse_data_array(body, record_type)}, {per_element_fallback}))"


def parse_tagged_records(body: str) -> str:
    """Return the records as tagged JSON strings, for use with ``parse_object_entries`` when the schema is unknown."""
    return f"filter({_parse_tagged_elements(_quote_float_literals(body))}, element -> startswith(element, '{{'))"


def parse_object_entries(tagged_object: str) -> str:
    """Parse an object into (name, value) entries with values still tagged, keeping the last entry for each name."""
    entries = f"map_entries(from_json({tagged_object}, 'MAP<STRING, STRING>'))"
    return deduplicate_entries(
        f"transform({entries}, e -> struct(substr(e.key, 2) AS name, e.value AS value))"
    )


def deduplicate_entries(entries: str) -> str:
    is_last = "NOT array_contains(slice(pairs.name, i + 2, size(pairs)), one.name)"
    deduplicated = f"if(size(array_distinct(pairs.name)) = size(pairs), pairs, filter(pairs, (one, i) -> {is_last}))"
    return f"transform(array({entries}), pairs -> {deduplicated})[0]"


def untag_value(tagged: str) -> str:
    """Return the text of a tagged string, number or boolean, or null for an array."""
    return f"CASE left({tagged}, 1) WHEN 's' THEN substr({tagged}, 2) WHEN '[' THEN NULL ELSE {tagged} END"


def field_types(body: str) -> str:
    """Return an array of (field_name, json_type), one per entry that ``parse_object_entries`` finds in each record."""
    objects = (
        f"filter({_parse_tagged_elements(body)}, element -> startswith(element, '{{'))"
    )
    json_type = """
        CASE coalesce(left(entry.value, 1), 'n')
            WHEN 's' THEN 'string' WHEN 'n' THEN 'null' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    type_info = f"struct(entry.name AS field_name, {json_type} AS json_type)"
    return f"flatten(transform({objects}, object -> transform({parse_object_entries('object')}, entry -> {type_info})))"
