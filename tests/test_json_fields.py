"""Test JSON field extraction against hand-picked cases and Python's parser. All documents are synthetic."""

import json
import re
from random import Random

import pytest

from tests.compare import collect_rows
from tests.logs import at, make_event, frame, make_tool_completion
from turnledger import Telemetry
from turnledger.dashboards import diagnostics
from turnledger.dashboards.selections import Selections
from turnledger.functions.json_fields import ALLOW_DUPLICATE_KEYS_CONF, with_fields
from turnledger.maintenance import ingest, validation
from turnledger.sources import schemas


def read(spark, column, field, documents):
    return [
        value
        for _, value in collect_rows(
            with_fields(frame(spark, zip(documents), {column: "string"}), field)
        )
    ]


def test_scalar_fields_are_decoded_and_non_scalars_are_null(spark):
    cases = {
        r'"a\n\u00e9\/"': "a\né/",
        '""': "",
        "7": "7",
        "true": "true",
        '"{not an object"': "{not an object",
        '"[1]"': "[1]",
        "null": None,
        "{}": None,
        '["a"]': None,
    }
    assert read(
        spark, "content", "tool_name", [f'{{"tool": {node}}}' for node in cases]
    ) == list(cases.values())


def test_integer_fields_accept_only_plain_integers_in_int64_range(spark):
    cases = {
        "12": 12,
        '"12"': 12,
        '"-007"': -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        [
            str(2**63),
            "12.0",
            "1e3",
            '"+1"',
            '" 1"',
            r'"1\n"',
            '""',
            '"١٢"',
            "true",
            "[1]",
        ]
    )
    documents = [f'{{"total_ms": {node}}}' for node in cases]
    assert read(spark, "latency_ms", "total_ms", documents) == list(cases.values())


def test_json_text_is_canonicalized(spark):
    documents = [
        '{"args":{"a":"é","b":[1,null]}}',
        r'{ "args": { "b": [1, null], "a": "\u00e9" } }',
    ]
    assert (
        read(spark, "content", "input_args", documents)
        == ['{"a":"é","b":[1,null]}'] * 2
    )


def test_json_text_preserves_large_numbers_and_sorts_keys_by_code_point(spark):
    big_int = "1234567890" * 4
    cases = {
        f'[{big_int}, -{big_int} ,"{big_int},", " {big_int}]", 1e400, 2]': f'[{big_int},-{big_int},"{big_int},"," {big_int}]",1e400,2]',
        big_int: big_int,
        '{"😀": 1, "Ａ": 2, "a": 3}': '{"a":3,"Ａ":2,"😀":1}',
        r'{"\ud83d\ude00": 1, "\uFF21": "\\uFF21"}': r'{"Ａ":"\\uFF21","😀":1}',
        '["\ud7ff#1", "\\ud7ff#1"]': '["\ud7ff#1","\ud7ff#1"]',
        f'["{"x" * 10**6}", {"1, " * 10**5}{big_int}]': f'["{"x" * 10**6}",{"1," * 10**5}{big_int}]',
        f"0{big_int}": None,
        f"{{{big_int}: 1}}": None,
    }
    assert read(
        spark, "content", "input_args", [f'{{"args": {node}}}' for node in cases]
    ) == list(cases.values())
    multi_field_df = frame(
        spark, [('{"tool": "Ａ", "args": 1}',)], {"content": "string"}
    )
    assert collect_rows(
        with_fields(multi_field_df, "tool_name", "input_args").drop("content")
    ) == [("Ａ", "1")]


def test_large_and_deeply_nested_payloads_are_not_truncated(spark):
    payloads = [f'"{"x" * 21_000_000}"', "[" * 1_100 + "]" * 1_100]
    documents_df = frame(
        spark,
        [(f'{{"args": {payload}, "tool": "a"}}',) for payload in payloads],
        {"content": "string"},
    )
    parsed_df = with_fields(documents_df, "tool_name", "input_args").selectExpr(
        "tool_name", "length(input_args)"
    )
    assert collect_rows(parsed_df) == [("a", len(payload)) for payload in payloads]


def test_fallbacks_skip_missing_null_and_container_values(spark):
    documents = [
        '{"response": {"text": "a"}, "text": "b"}',
        '{"response": "a", "text": "b"}',
        '{"response": {"text": ["a"]}, "text": "b"}',
        '{"response": null, "text": "b"}',
        '{"response": "", "text": "b"}',
    ]
    assert read(spark, "content", "answer_text", documents) == ["a", "a", "b", "b", ""]
    assert read(spark, "content", "input_args", ['{"args": null, "input": "x"}']) == [
        '"x"'
    ]


def test_keys_match_exactly_after_unescaping(spark):
    documents = [
        r'{"\u0074ool": "a"}',
        '{"Tool": "a"}',
        '{"x": {"tool": "a"}}',
        '[{"tool": "a"}]',
    ]
    assert read(spark, "content", "tool_name", documents) == ["a", None, None, None]


@pytest.mark.parametrize(
    "ending",
    ["", ', "x": tru}', "} x", "}}", "}]", "}, {}", ', "x": NaN}', ", 'x': 1}", ",}"],
)
def test_syntax_error_after_field_returns_null(spark, ending):
    assert read(spark, "content", "tool_name", ['{"tool": "a"' + ending]) == [None]


@pytest.mark.parametrize(
    ("ending", "input_args"),
    [
        (', "args": {"k": 1, "k": 2}}', '{"k":2}'),
        (', "args": 1, "~": "x", "args": {"~": true}}', '{"~":true}'),
        ('}],"x":[1', None),
        ('},{"~":true}]}', None),
        (r'}],"\u007e":[{"tool":"a"}', None),
    ],
)
def test_json_validity_is_consistent_across_jobs_in_unconfigured_session(
    spark, ending, input_args
):
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
    document = '{"timestamp": "2025-03-31T00:00:00Z", "tool": "a"' + ending
    is_valid = input_args is not None
    telemetry = Telemetry(
        frame(
            session,
            [
                make_event(0, "TOOL_STARTING", content=document),
                make_tool_completion(1, "a"),
            ],
        )
    )
    assert (
        collect_rows(telemetry.tool_usage.select("input_args"))
        == [(input_args,)] * is_valid
    )
    assert (
        diagnostics.tool_pair_totals(
            telemetry, Selections.single(session, at(9))
        ).count()
        == is_valid
    )
    assert validation.find_invalid_rows(telemetry.events).isEmpty() == is_valid
    parsed_line = ingest.parse_lines(
        frame(session, [(1, "export", document)], schemas.EVENT_LINES)
    ).first()
    assert parsed_line.outcome == ("accepted" if is_valid else "not_object")


def test_type_mismatch_nulls_only_affected_fields(spark):
    documents = [
        f'{{"usage_metadata": {invalid_value}, "model_version": "m"}}'
        for invalid_value in ('"n/a"', '""', "[{}]", "3")
    ]
    parsed_df = with_fields(
        frame(spark, zip(documents), {"attributes": "string"}), "model", "total_tokens"
    )
    assert collect_rows(parsed_df.drop("attributes")) == [("m", None)] * 4


def test_fuzzed_documents_match_python_json_parser(spark):
    rng = Random(5)
    valid_json = '{"model_version": "m", "other": [{"a": "b"}, 1], "usage_metadata": {"total_token_count": 42}}'

    def make_fuzzed_document():
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(['"', "\\", "\t", "", *"{}[],: x7-"])
            text = text[:position] + replacement + text[position + rng.randint(0, 2) :]
        return text

    def parse_expected_fields(text):
        try:
            document = json.loads(text)
        except ValueError:
            return None, None
        members = document if isinstance(document, dict) else {}
        model = members.get("model_version")
        usage = members.get("usage_metadata")
        token_count = (
            str(usage.get("total_token_count")) if isinstance(usage, dict) else ""
        )
        model_name = str(model) if isinstance(model, str | int) else None
        return model_name, (
            int(token_count) if re.fullmatch(r"-?\d+", token_count) else None
        )

    documents_df = frame(
        spark,
        [(make_fuzzed_document(),) for _ in range(30_000)],
        {"attributes": "string"},
    )
    for text, *fields in collect_rows(
        with_fields(documents_df.repartition(8), "model", "total_tokens")
    ):
        assert tuple(fields) == parse_expected_fields(text), text
