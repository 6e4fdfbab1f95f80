from datetime import datetime

from tests.tables import frame, values
from tidemark.sources.json_lines import parse_lines
from tidemark.sources.schemas import LANDED_LINES

# Synthetic test lines, many of them deliberately corrupted.
EXPECTED_STATUS_BY_LINE = {
    "{}": "loaded",
    ' \t{"user_event": null, "extra": {"items": [1, {"_seal": "1"}]}}\r\n': "loaded",
    '{"user_event": "a", "user_event": "b", "corrupt": "x"}': "loaded",
    '{"user_event": "' + "🎲" * 25 + '"}': "loaded",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "42": "malformed",
    '"{}"': "malformed",
    "[{}]": "malformed",
    '{"user_event": "cut': "malformed",
    '{"user_event": "a",}': "malformed",
    "{'user_event': 'a'}": "malformed",
    '{"extra": NaN}': "malformed",
    '{"extra": "\\x"}': "malformed",
    '{"extra": [': "malformed",
    "{} trailing": "malformed",
    "{}{}": "malformed",
    "{},{}": "malformed",
    "{}}": "malformed",
    '{},{"_seal":"0"}]}': "malformed",
    '{"datetime_iso8601": ""}': "bad_time",
    '{"datetime_iso8601": "2022-02-29 00:00:00"}': "bad_time",
    '{"datetime_iso8601": "2022-01-01 24:00:00"}': "bad_time",
    '{"datetime_iso8601": "2022-01-01 23:59:60"}': "bad_time",
    '{"datetime_iso8601": "0000-01-01 00:00:00"}': "bad_time",
    '{"datetime_iso8601": "2022-01-01T00:00:00Z"}': "bad_time",
    '{"datetime_iso8601": "2022-01-01T00:00:00."}': "bad_time",
    '{"datetime_iso8601": "2022-01-01T00:00:00\\n"}': "bad_time",
    '{"datetime_iso8601": "2022-01-01T00:00:00.1234567891"}': "bad_time",
    '{"datetime_iso8601": "2022-1-1 0:00:00"}': "bad_time",
    '{"datetime_iso8601": 20220101, "user_event": "' + "e" * 26 + '"}': "bad_time",
    '{"user_event": "' + " " * 26 + '"}': "too_long",
    '{"ip_address": "' + "9" * 101 + '"}': "too_long",
}


def parse_raw_lines(spark, lines):
    return parse_lines(
        frame(spark, LANDED_LINES, [{"raw_line": line} for line in lines])
    )


def test_assigns_first_matching_status_to_each_line(spark):
    assert (
        dict(
            values(
                parse_raw_lines(spark, EXPECTED_STATUS_BY_LINE),
                "raw_line",
                "line_status",
            )
        )
        == EXPECTED_STATUS_BY_LINE
    )


def test_fields_are_unescaped_untrimmed_and_truncated_to_microseconds(spark):
    line = (
        '{"ip_address": " a ", "user_login": "\\u00df\\ud83c\\udfb2\\"", "USER_EVENT": "other",'
        f' "trace": "{"x" * 50_000}", "datetime_iso8601": "2022-03-13T02:30:00.999999999"}}'
    )
    payload_columns = ("datetime_iso8601", "user_event", "user_login", "ip_address")
    assert values(parse_raw_lines(spark, [line]), *payload_columns) == [
        (datetime(2022, 3, 13, 2, 30, 0, 999_999), None, 'ß🎲"', " a ")
    ]
