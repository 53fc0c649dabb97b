"""Reference DuckDB SQL for parsing a snapshot's raw CSV lines, used to compute expected results in tests."""

from __future__ import annotations

_EVENT_FIELD_PATTERN = r'("(?:[^"\r\n]|"")*"|[^",\r\n]*)'
_CATALOG_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?: UTC|Z|([+-])(0\d|1[0-5])(?::([0-5]\d))?)?)?"
)
_UUID_DIGITS_PATTERN = "[0-9a-fA-F]{4}(-?[0-9a-fA-F]{4}){7}"


def _fields(table: str, field_pattern: str, num_fields: int) -> str:
    """Build a subquery that adds ``well_formed`` and the unquoted fields ``t1``, ``t2``, etc. to each line."""
    line_pattern = "^" + ",".join([field_pattern] * num_fields) + "$"
    raw_fields = ", ".join(
        f"regexp_extract(line_text, '{line_pattern}', {n}) AS r{n}"
        for n in range(1, num_fields + 1)
    )
    unquoted_fields = ", ".join(
        f"""CASE WHEN r{n} LIKE '"%' THEN replace(r{n}[2:-2], '""', '"') ELSE nullif(r{n}, '') END AS t{n}"""
        for n in range(1, num_fields + 1)
    )
    split_query = f"(SELECT *, {raw_fields} FROM {table})"
    return f"(SELECT *, regexp_matches(line_text, '{line_pattern}') AS well_formed, {unquoted_fields} FROM {split_query})"


def _parse_timestamp_sql(column: str) -> str:
    date_part, time_part, sign, hours, minutes = (
        f"regexp_extract({column}, '^{_TIMESTAMP_PATTERN}$', {n})" for n in range(1, 6)
    )
    offset_us = f"if({sign} = '-', -1, 1) * (('0' || {hours})::BIGINT * 60 + ('0' || {minutes})::BIGINT) * 60000000"
    local_timestamp = f"try_cast(trim({date_part} || ' ' || {time_part}) AS TIMESTAMP)"
    return f"CASE WHEN {date_part} >= '0001' THEN make_timestamptz(epoch_us({local_timestamp}) - {offset_us}) END"


def _parse_integer_sql(column: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({column}) AS {data_type}) END"


def _parse_price_sql(column: str) -> str:
    is_numeric = f"regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')"
    price = f"try_cast(trim({column}) AS DECIMAL(18, 2))"
    return f"(CASE WHEN {is_numeric} AND abs({price}) < 1000000 THEN {price} END)::DECIMAL(8, 2)"


def _parse_uuid_sql(column: str) -> str:
    digits = f"lower(regexp_replace({column}, '[{{}}-]', '', 'g'))"
    return rf"""CASE WHEN regexp_full_match({column}, '{_UUID_DIGITS_PATTERN}|\{{{_UUID_DIGITS_PATTERN}\}}')
        THEN regexp_replace({digits}, '(.{{8}})(....)(....)(....)', '\1-\2-\3-\4-') END"""


PARSED_LINES = f"""(
    SELECT *, len(faults) = 0 AS is_valid
    FROM (
        SELECT *, list_filter([
            if(NOT well_formed, {{'field': 'layout', 'raw_value': line_text}}, NULL),
            if(t1 IS NOT NULL AND event_time IS NULL, {{'field': 'event_time', 'raw_value': t1}}, NULL),
            if(t3 IS NOT NULL AND product_id IS NULL, {{'field': 'product_id', 'raw_value': t3}}, NULL),
            if(t4 IS NOT NULL AND price IS NULL, {{'field': 'price', 'raw_value': t4}}, NULL),
            if(t5 IS NOT NULL AND user_id IS NULL, {{'field': 'user_id', 'raw_value': t5}}, NULL),
            if(t6 IS NOT NULL AND user_session IS NULL, {{'field': 'user_session', 'raw_value': t6}}, NULL)
        ], lambda fault: fault IS NOT NULL) AS faults
        FROM (
            SELECT *,
                   {_parse_timestamp_sql("t1")} AS event_time,
                   t2 AS event_type,
                   {_parse_integer_sql("t3", "INT")} AS product_id,
                   {_parse_price_sql("t4")} AS price,
                   {_parse_integer_sql("t5", "BIGINT")} AS user_id,
                   {_parse_uuid_sql("t6")} AS user_session
            FROM {_fields("event_lines", _EVENT_FIELD_PATTERN, 6)}
        )
    )
)"""

PARSED_CATALOG = f"""(
    SELECT row_number() OVER (ORDER BY seq) AS seq,
           {_parse_integer_sql("t1", "INT")} AS product_id,
           {_parse_integer_sql("t2", "BIGINT")} AS category_id,
           t3 AS category_code,
           t4 AS brand
    FROM {_fields("catalog_lines", _CATALOG_FIELD_PATTERN, 4)}
)"""


def build_catalog_faults_sql(table: str) -> str:
    return f"""(
        SELECT seq, unnest(list_filter([
            if(NOT well_formed, {{'field': 'layout', 'raw_value': line_text}}, NULL),
            if({_parse_integer_sql("t1", "INT")} IS NULL, {{'field': 'product_id', 'raw_value': t1}}, NULL),
            if({_parse_integer_sql("t2", "BIGINT")} IS NULL, {{'field': 'category_id', 'raw_value': t2}}, NULL)
        ], lambda fault: fault.raw_value IS NOT NULL), recursive := true)
        FROM {_fields(table, _CATALOG_FIELD_PATTERN, 4)}
    )"""


LOADABLE_FILE_PREDICATE = "regexp_full_match(file_name, '[A-Za-z][A-Za-z0-9_]*[.]csv')"
MONTHLY_FILE_PREDICATE = rf"({LOADABLE_FILE_PREDICATE} AND lower(file_name) LIKE 'data\_202_\____.csv' ESCAPE '\')"
FILE_STEM = "lower(file_name[:-5])"
