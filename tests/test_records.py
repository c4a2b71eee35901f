"""Check CSV line parsing against a character-by-character reference parser.

All input lines, including the malformed ones, are synthetic.
"""

from itertools import product

from tests.compare import assert_rows
from tests.datasets import EVENT_HEADER, event, make_df, make_line_rows
from tillhouse.schemas import LINE_SCHEMA
from tillhouse.sources.layouts import FACT_LAYOUT
from tillhouse.sources.records import (
    invalid_records,
    parse_lines,
    split_lines,
    select_valid_records,
)


def reference_parse_line(line):
    """Return the fields of a CSV line, or None if its quoting is malformed."""
    fields, state = [None], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields, state = [*fields, None], "start"
        elif char == '"' and state != "bare":
            fields[-1], state = "" if state == "start" else fields[-1] + char, "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = (fields[-1] or "") + char, "bare"
    return None if state == "quoted" else fields


def test_split_lines_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a\\,"', repeat=length)
    ]
    expected = [
        (
            (line, True, *fields)
            if len(fields := reference_parse_line(line) or []) == 2
            else (line, False, None, None)
        )
        for line in lines
    ]
    df = make_df(spark, [(line,) for line in lines], "line_text string")
    assert_rows(split_lines(df, ["left", "right"]), expected)


def test_records_are_parsed_or_rejected_with_first_validation_error(spark):
    lines = [
        'an "unreadable header',
        '2022-10-01 10:00:00 UTC,"",+1,1.499,,NULL',
        "",
        EVENT_HEADER,
        ",view,x,y,1,s",
        ',"' + '""' * 100_000 + '",,,,',
    ]
    parsed = parse_lines(
        make_df(spark, make_line_rows("drop", "a.csv", lines), LINE_SCHEMA), FACT_LAYOUT
    )
    expected_event = event(kind="", price="1.50", user=None, session="NULL")
    assert_rows(
        select_valid_records(parsed, FACT_LAYOUT),
        [("drop", "a.csv", 2, *expected_event)],
    )
    reasons = {3: "malformed", 4: "event_time", 5: "product_id", 6: "event_type"}
    expected = [
        ("drop", "a.csv", line_no, lines[line_no - 1], reason)
        for line_no, reason in reasons.items()
    ]
    assert_rows(invalid_records(parsed), expected)
