"""Parse raw JSON lines into the log schema."""

from pyspark.sql import DataFrame

from tidemark.functions.keys import fingerprint
from tidemark.sources.schemas import LANDED_LINES, LOG, PAYLOAD

_EVENT_TIME = "datetime_iso8601"
# Date and time separated by T or a space, with up to nine fractional digits. Rejects year 0000.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,9})?\z"
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'corrupt')"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Return every raw line with its parsed payload and a ``line_status``.

    The status is the first match among 'malformed', 'bad_time', 'too_long' and 'loaded'.
    """
    payload_fields = ", ".join(f"{name}: string" for name in PAYLOAD.names)
    # Spark's JSON parser ignores trailing content after the first value. To detect it, wrap the
    # line in a two-element array and require the second element to be a sentinel holding the
    # line's own hash.
    sentinel = f"string({fingerprint('raw_line')})"
    wrapped_json = (
        f"""concat('{{"items":[', raw_line, ',{{"_seal":"', {sentinel}, '"}}]}}')"""
    )
    json_schema = (
        f"items array<struct<{payload_fields}, _seal: string>>, corrupt string"
    )
    parsed_df = lines_df.selectExpr(
        "*",
        f"from_json({wrapped_json}, '{json_schema}', {_STRICT_JSON_OPTIONS}) AS json",
    )

    is_object = rf"""json.corrupt IS NULL AND raw_line RLIKE r'\A\s*\{{'
                     AND size(json.items) = 2 AND get(json.items, 1)._seal = {sentinel}"""
    raw_time = f"get(json.items, 0).{_EVENT_TIME}"
    typed_df = parsed_df.selectExpr(
        *LANDED_LINES.names,
        f"{is_object} AS is_object",
        f"{raw_time} IS NOT NULL AS has_time",
        f"if({raw_time} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({raw_time} AS timestamp_ntz), NULL)"
        f" AS {_EVENT_TIME}",
        *(
            f"get(json.items, 0).{name} AS {name}"
            for name in PAYLOAD.names
            if name != _EVENT_TIME
        ),
    )
    status_expr = f"""CASE WHEN is_object IS NOT TRUE THEN 'malformed'
                      WHEN has_time AND {_EVENT_TIME} IS NULL THEN 'bad_time'
                      WHEN {LOG.violated()} THEN 'too_long'
                      ELSE 'loaded' END"""
    return typed_df.selectExpr(
        *LANDED_LINES.names, *PAYLOAD.names, f"{status_expr} AS line_status"
    )
