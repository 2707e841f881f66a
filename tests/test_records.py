"""Tests for parsing JSON and CSV records from text columns. The malformed records are synthetic."""

import csv
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.ingest.intake import parse_lines
from reelmill.ingest.messages import encode, parse_messages
from reelmill.operators.records import json_field_types, parse_csv_files, parse_json
from reelmill.schemas import CRITIC_REVIEWS
from reelmill.sources.files import read_lines
from tests.building import make_df, table
from tests.comparing import assert_same_rows, get_physical_plan

VALID_JSON_CASES = {
    b'{"text": "x", "flag": true, "list": ["a", null, 1]}': (
        "x",
        True,
        ["a", None, "1"],
    ),
    b" {'text': 'it\\'s \"so\"', 'list': []}\r\n": ('it\'s "so"', None, []),
    b'{"text": 7, "flag": "true", "list": "[\\"a\\"]"}': ("7", None, None),
    b'{"text": {"a": [1]}, "flag": 1, "list": {"a": 1}}': ('{"a":[1]}', None, None),
    b'{"text": "first", "flag": true, "text": "last", "flag": null}': (
        "last",
        None,
        None,
    ),
    b'{"Text": "x", "error": "x", "items": [], "read_to_end": false}': (
        None,
        None,
        None,
    ),
    b'{"t\\u0065xt": "\\ud83c\\udfac"}': ("\U0001f3ac", None, None),
    b"{}": (None, None, None),
    b'{"flag": "tr\\u0075e"}': (None, None, None),
    b"{'list': '\\u005b]', 'flag': true}": (None, True, None),
    b'{"text": 7.50, "list": [1e1, -0, {"a": 0.10}]}': (
        "7.50",
        None,
        ["1e1", "-0", '{"a":0.10}'],
    ),
    b"{'x': 'a: 1.0,', 'text': 1e999 , 'flag': false}": ("1e999", False, None),
    b'{"text": 0.12345678901234567890123}': ("0.12345678901234567890123", None, None),
    b'{"text": [1.50, "2.50", {"k": true}]}': ('[1.50,"2.50",{"k":true}]', None, None),
    b'{"text": "x: 1.50,", "flag": {"a": 1, "a": 2}}': ("x: 1.50,", None, None),
}
MALFORMED_JSON_CASES = [
    *(
        b'{"text":"m"}],"x":[1',
        b'{"text":"m"}],"read_to_end":true} junk',
        b'{"text":"a"}],"items":[{"text":"b"}',
    ),
    *(
        b'{"text":"m"},{}],"x":[1',
        b'{"text": 01.5}',
        b'{"text": 1.}',
        b'{"text": 1.5 2}',
        b"{1.5: 2.5}",
    ),
    *(None, b"", b" ", b"junk", b"null", b"7", b'"text"', b'[{"text": "x"}]'),
    *(
        b'{"text": "x"',
        b'{"text": "x',
        b'"text": "x"}',
        b'{"text": "x",}',
        b"{text: 1}",
        b'{"text": NaN}',
    ),
    *(
        b'{"text": "x"} junk',
        b'{"text": "x"}{}',
        b'{"text": "x"},{}',
        b'{"text": "x"}]}',
        b'{"text": "x"}}',
    ),
    *(
        b"{'text': 'no\\xa0break'}",
        b"{'other': '\\U0001f3ac', 'text': 'x'}",
        b'{"text": "\xff"}',
        b'{"text": "a\tb"}',
    ),
]
SPECIAL_CHARACTER_TEXT = st.text(
    st.sampled_from("a ,\"'\\\r\n\t#\x00\xa0\u2028é\U0001f3ac"), max_size=6
)


def parse_payloads(spark, payloads):
    df = make_df(spark, "payload binary", [(payload,) for payload in payloads])
    return parse_json(
        df,
        "payload",
        StructType.fromDDL("text string, flag boolean, list array<string>"),
    )


def parse_csv_records(spark, *texts):
    files_df = make_df(spark, "id int, text string", enumerate(texts))
    return parse_csv_files(
        files_df, "text", StructType.fromDDL("a string, b string")
    ).drop("record_text")


def test_parses_fields_from_valid_json(spark):
    assert_same_rows(
        parse_payloads(spark, VALID_JSON_CASES),
        [(payload, *fields, False) for payload, fields in VALID_JSON_CASES.items()],
    )


def test_string_only_schema_parses_same_as_mixed_type_schema(spark):
    df = make_df(
        spark, "payload binary", zip([*VALID_JSON_CASES, *MALFORMED_JSON_CASES])
    )
    expected = [
        (payload, fields[0], False) for payload, fields in VALID_JSON_CASES.items()
    ]
    expected += [(payload, None, True) for payload in MALFORMED_JSON_CASES]
    assert_same_rows(
        parse_json(df, "payload", StructType.fromDDL("text string")), expected
    )


def test_payload_is_malformed_unless_single_valid_json_object(spark):
    assert_same_rows(
        parse_payloads(spark, MALFORMED_JSON_CASES),
        [(payload, None, None, None, True) for payload in MALFORMED_JSON_CASES],
    )


def test_filters_do_not_reparse_json(spark):
    filtered_df = parse_payloads(spark, VALID_JSON_CASES).filter(
        (F.col("text") == "x") & F.col("flag")
    )
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("from_json(StructField")
        == 1
    )


def test_filtering_malformed_records_does_not_rebuild_field_names(spark):
    assert "reverse(" not in get_physical_plan(
        parse_payloads(spark, VALID_JSON_CASES)
        .filter(~F.col("broken"))
        .select("payload")
    )


def test_line_parsing_uses_anchored_regexes_and_prefix_check(spark, tmp_path):
    (tmp_path / "lines.json").write_text("{}\n")
    plan = get_physical_plan(
        parse_lines(read_lines(spark, str(tmp_path)), StructType.fromDDL("text string"))
    )
    assert set(re.findall(r"RLIKE\(\w+#\d+, (..)", plan)) == {r"\A"}
    assert re.search(r"StartsWith\(value#\d+, \{\) OR", plan)


def test_preserves_value_format_and_type_after_many_delimiters(spark):
    padding = "a, [b]: \U0001f3ac" * 50_000
    texts = [
        f'{{"other": "{padding}",\n{field}}}'
        for field in ('"text":\n7.50', '"flag": "true"', '"flag": true')
    ]
    parsed_df = parse_payloads(spark, [text.encode() for text in texts]).select(
        "text", "flag", "broken"
    )
    assert_same_rows(
        parsed_df, [("7.50", None, False), (None, None, False), (None, True, False)]
    )


def test_only_null_and_blank_lines_are_skipped(spark):
    malformed_by_line = {
        "{}": False,
        " \t{}": False,
        "{": True,
        " x": True,
        "\xa0": True,
    }
    lines_df = make_df(
        spark,
        "line_text string",
        zip([None, "", " \t\r", *malformed_by_line, *malformed_by_line]),
    )
    assert_same_rows(
        parse_lines(lines_df, StructType()), [*malformed_by_line.items()] * 2
    )


def test_infers_json_field_types_without_schema(spark):
    texts = [
        '{"a": 1, "A": "1", "a": null, "b": {"c": 1.5, "c": 2}, "d": [], "e": false, "": -1e3}',
        """{'it\\'s': '', "say \\"so\\"": '["x"]'}""",
        "{}",
        '{"z": 1',
    ]
    types_df = json_field_types(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    ).drop("text")
    expected_types = {
        "a": "null",
        "A": "string",
        "b": "object",
        "d": "array",
        "e": "boolean",
        "": "number",
    }
    assert_same_rows(
        types_df, [*expected_types.items(), ("it's", "string"), ('say "so"', "string")]
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(SPECIAL_CHARACTER_TEXT, min_size=1, max_size=3),
        min_size=30,
        max_size=60,
    )
)
def test_csv_records_round_trip(spark, records):
    csv.writer(buffer := io.StringIO()).writerows([["a", "b"], *records])
    expected = [
        (0, *(field or None for field in [*record, ""][:2]), len(record))
        for record in records
    ]
    assert_same_rows(parse_csv_records(spark, buffer.getvalue()), expected)


def test_csv_line_endings_and_blank_lines(spark):
    parsed_df = parse_csv_records(spark, "\na,b\n\n1,x\ry\r\n\r\n2,3", "a,b\r\n", "")
    assert_same_rows(parsed_df, [(0, "1", "x\ry", 2), (0, "2", "3", 2)])


def test_unclosed_quote_does_not_affect_other_files(spark):
    parsed_df = parse_csv_records(spark, 'a,b\n"open,1\n2,3\n', "a,b\n4,5\n")
    assert_same_rows(parsed_df.filter("id = 1"), [(1, "4", "5", 2)])


def test_long_csv_fields_are_not_truncated(spark):
    field = 'a "b",\n' * 50_000
    assert_same_rows(
        parse_csv_records(spark, 'a,b\n1,"' + field.replace('"', '""') + '"'),
        [(0, "1", field, 2)],
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.none() | SPECIAL_CHARACTER_TEXT] * len(CRITIC_REVIEWS)),
        min_size=5,
        max_size=20,
    )
)
def test_review_messages_round_trip(spark, reviews):
    reviews_df = table(
        spark,
        "critic_reviews",
        [dict(zip(CRITIC_REVIEWS.names, review)) for review in reviews],
    )
    expected = [(*(field or "" for field in review), False) for review in reviews]
    assert_same_rows(parse_messages(encode(reviews_df)).drop("payload"), expected)
