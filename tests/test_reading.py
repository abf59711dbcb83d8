"""Tests for text and JSON parsing. All malformed values are synthetic."""

import json
import random
import re
from datetime import date

import pytest

from playlog.functions.envelope import field_types, records
from playlog.functions.text import as_date, as_flag, as_id, as_int, as_seconds, as_time
from playlog.session import create_literal_df
from tests.support import session_settings


def parse_texts(spark, reader, texts):
    df = create_literal_df(
        spark, [[text] for text in texts], "text STRING"
    ).repartition(1)
    return dict(df.selectExpr("text", reader("text")).collect())


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (
            as_id,
            {
                "7": 7,
                "007": 7,
                " +7 ": 7,
                "-7": -7,
                "0": 0,
                str(2**63 - 1): 2**63 - 1,
                str(-(2**63)): -(2**63),
            },
        ),
        (
            as_id,
            dict.fromkeys(
                [
                    None,
                    "",
                    " ",
                    "7.0",
                    "1e3",
                    "7\t",
                    "\n7",
                    "7\n",
                    "٧",
                    "7L",
                    "--7",
                    str(2**63),
                ]
            ),
        ),
        (as_int, {str(2**31 - 1): 2**31 - 1, str(2**31): None}),
        (
            as_date,
            dict.fromkeys(
                ["2024-02-29", " 2024-02-29 ", "2024-02-29T1", "2024-02-29 23:59"],
                date(2024, 2, 29),
            ),
        ),
        (
            as_date,
            dict.fromkeys(
                [
                    "2023-02-29",
                    "1993-00-00",
                    "0000-01-01",
                    "1993",
                    "1993-1-1",
                    "1993-01-1 ",
                    "",
                ]
            ),
        ),
        (
            as_flag,
            {
                "1": True,
                " TRUE ": True,
                "t": True,
                "Yes": True,
                "y": True,
                "0": False,
                "F": False,
                "no": False,
            },
        ),
        (as_flag, dict.fromkeys([None, "", "2", "on", "01", "true\t"])),
        (
            as_seconds,
            {
                "0:00": 0,
                " 12:34 ": 754,
                "999:59": 59_999,
                "1000:00": None,
                "1:60": None,
                "1:5": None,
            },
        ),
    ],
)
def test_parses_values_as_documented(spark, reader, expected):
    assert parse_texts(spark, reader, expected) == expected


def generate_mutations(originals, count=4_000):
    rng = random.Random(3)
    for _ in range(count):
        characters = list(rng.choice(originals))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                [*"0019 -+T.\t\n\x7f\x00é", ""]
            )
        yield "".join(characters)


def test_id_fast_path_matches_reference_parser(spark):
    texts = {*generate_mutations(["7", "10", "999", "9" * 18, "1" + "0" * 18])}
    expected = {
        t: (
            int(t)
            if re.fullmatch(" *[+-]?[0-9]+ *", t) and abs(int(t)) < 2**63
            else None
        )
        for t in texts
    }
    assert parse_texts(spark, as_id, texts) == expected


def test_date_fast_path_matches_reference_parser(spark):
    def parse_date_reference(text):
        match = re.fullmatch(r"(?s) *([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?", text)
        try:
            return match and date.fromisoformat(match[1])
        except ValueError:
            return None

    texts = {*generate_mutations(["2020-01-01", "1999-12-31", "2011-11-11 10:00"])}
    assert parse_texts(spark, as_date, texts) == {
        text: parse_date_reference(text) for text in texts
    }


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(spark):
    expected = {
        "1970-01-01 01:00:00": 3_600,
        "1970-01-01 24:00:00": None,
        "1970-01-01": None,
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert (
            parse_texts(spark, lambda text: f"unix_seconds({as_time(text)})", expected)
            == expected
        )


def test_records_extracts_objects_from_valid_envelope(spark):
    expected = {
        '{"data":[]}': [],
        ' {"error":true,\n"data":[{"a":"x"},{"a":7},{"a":true},{"a":null},{"A":"x"}]} ': [
            "x",
            "7",
            "true",
            None,
            None,
        ],
        r'{"data":[{"a":"é\"😀"},{"a":"1","a":"2"}]}': ['é"😀', "2"],
        r'{"data":[1,null,"{\"a\":\"text\"}",[{"a":"nested"}],{"a":"x"}]}': ["x"],
    }
    assert (
        parse_texts(spark, lambda body: records(body, ["a"]) + ".a", expected)
        == expected
    )


def test_records_preserves_number_formatting(spark):
    numbers = ["1.50", "1e3", "12345678.5", "-0", "-0.0E+2", "7", "9" * 30]
    expected = {
        f'{{"v":2.0,"data":[{{"b":[1.0,"\\""],"a": {number}}}]}}': [number]
        for number in numbers
    }
    expected |= {
        '{"data":[1.5,{"a":"x: 1.50, \\"2.50\\""},{"a":2.50}]}': [
            'x: 1.50, "2.50"',
            "2.50",
        ]
    }
    expected |= {
        '{"data":[' + '{"a":1},' * 20_000 + '{"a":0.10}]}': ["1"] * 20_000 + ["0.10"]
    }
    assert (
        parse_texts(spark, lambda body: records(body, ["a"]) + ".a", expected)
        == expected
    )


def test_records_returns_null_for_malformed_envelope(spark):
    valid = json.dumps({"data": [{"a": "x]}"}], "error": False})
    bodies = [valid[:end] for end in range(len(valid))] + [
        valid + suffix for suffix in ("}", "]", " x", "," + valid)
    ]
    bodies += [
        None,
        "<html>",
        f"[{valid}]",
        "{'data':[]}",
        '{"data":[{"a":NaN}]}',
        '{"data":[{},]}',
    ]
    bodies += [
        '{"data":null}',
        '{"data":{}}',
        '{"data":"[]"}',
        '{"DATA":[]}',
        '{"data":[{"b":"\t"}]}',
    ]
    bodies += [
        valid + suffix
        for suffix in ('],"x":[1', f'],"values":[{{}},{valid}', ',{"seal":1}]}')
    ]
    bodies += [
        '{"data":[{"a":1.5,2.5:1}]}',
        '{"data":[{"a":01.5}]}',
        '{"data":[{"a":1.}]}',
        '{"data":[{"a":1.5.2}]}',
    ]
    assert parse_texts(
        spark, lambda body: records(body, ["a"]), bodies
    ) == dict.fromkeys(bodies)


def test_field_types_distinguishes_strings_from_other_json_types(spark):
    long_text = json.dumps('\\"' * 20_000)
    body = f'{{"data":[5,{{"a":"1","b":-1.5,"c":"true","d":false,"e":null,"f":{{}},"g":[],"":{long_text},"a":1}}]}}'
    actual = sorted(map(tuple, parse_texts(spark, field_types, [body])[body]))
    expected_types = [
        "string",
        "number",
        "number",
        "string",
        "boolean",
        "null",
        "object",
        "array",
    ]
    assert actual == list(zip(["", *"abcdefg"], expected_types))
