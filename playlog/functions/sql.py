"""DuckDB equivalents of the Spark parsing expressions.

Each package has a ``sql`` module with reference SQL for its queries, written without regard for scalability.
The tests run those statements in DuckDB and compare the results with Spark's. The Spark jobs never use them.
"""


def number(text: str, kind: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}, ' ') AS {kind}) END"


def date(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '(?s) *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?')
        AND trim({text}, ' ') NOT LIKE '0000%' THEN try_cast(left(trim({text}, ' '), 10) AS DATE) END"""


def time(text: str) -> str:
    pattern = " *[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] *"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND trim({text}, ' ') NOT LIKE '0000%'
        THEN try_cast(trim({text}, ' ') AS TIMESTAMP) END"""


def flag(text: str) -> str:
    normalised = f"lower(trim({text}, ' '))"
    return f"""CASE WHEN {normalised} IN ('1', 'true', 't', 'yes', 'y') THEN true
        WHEN {normalised} IN ('0', 'false', 'f', 'no', 'n') THEN false END"""


def seconds(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[0-9]{{1,3}}:[0-5][0-9] *')
        THEN try_cast(split_part({text}, ':', 1) AS INT) * 60 + try_cast(split_part({text}, ':', 2) AS INT) END"""


def to_utc_timestamp(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def fields(record: str, names: list[str]) -> str:
    return ", ".join(
        f"""json_extract_string({record}, '$.{name}') AS "{name}\"""" for name in names
    )


RECORDS = """CASE WHEN http_status = 200 AND json_valid(body) THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
    THEN list_filter(json_extract(body, '$.data[*]'), lambda item: json_type(item) = 'OBJECT') END END"""
