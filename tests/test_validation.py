"""Tests for strict validation and JSON serialization, using Python's ``json`` module as the reference."""

import json
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from tests.awkward import EDGE_CASE_PAYLOADS, EDGE_CASE_TEXTS
from tests.helpers import (
    ABSENT,
    FIELDS,
    envelope,
    expected_verdict,
    make_df,
    payload,
    get_formatted_plan,
    records,
    values,
    write_parquet,
)
from tidegate import schemas
from tidegate.contract import EVENT_CONTRACT, Field
from tidegate.functions.json_text import json_string
from tidegate.operators.defects import with_defect_flags
from tidegate.operators.payloads import split_or_parse
from tidegate.operators.repair import recover_events
from tidegate.operators.routing import findings, route, staging_rows
from tidegate.operators.validation import validate
from tidegate.reports.payloads import count_key_sets, build_key_timeline

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=4,
)
RECORDS = st.builds(
    lambda declared, extra: declared | extra,
    st.fixed_dictionaries(
        {
            "id": st.integers(),
            "event_type": st.text(),
            "event_ts": st.text(),
            "message": st.text(),
        }
    ),
    st.dictionaries(
        st.sampled_from(FIELDS) | st.text(max_size=4), JSON_VALUES, max_size=2
    ),
)


def assert_agrees_with_python(spark, payloads):
    for row in records(validate(make_df(spark, map(envelope, payloads)))):
        record, errors = expected_verdict(row["data"])
        assert [
            (error["type"], "".join(error["loc"])) for error in row["errors"]
        ] == errors, row["data"]
        assert row["valid"] is (not errors)
        assert sorted(row["extra_keys"]) == (
            [] if errors else sorted(set(record) - set(FIELDS))
        )
        if not errors:
            assert row["event"] == {name: record[name] for name in FIELDS}


def test_edge_cases(spark):
    assert_agrees_with_python(spark, EDGE_CASE_PAYLOADS)


def test_randomly_corrupted_payloads(spark):
    # Synthetic payloads, deliberately corrupted.
    rng = random.Random(1)

    def corrupt(text):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ -.e01\n\x00\u00e9'])
                + text[pos + rng.randint(0, 2) :]
            )
        return text

    originals = [
        payload(12),
        payload(12, user_id=3),
        payload(12, tags=[1, {"a": None}]),
    ]
    assert_agrees_with_python(
        spark, [corrupt(rng.choice(originals)) for _ in range(6000)]
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(RECORDS, min_size=8, max_size=20), st.booleans())
def test_arbitrary_records(spark, samples, ascii_only):
    assert_agrees_with_python(
        spark, [json.dumps(record, ensure_ascii=ascii_only) for record in samples]
    )


def test_fast_path_and_full_parse_match_python(spark):
    # Synthetic members that contain JSON delimiters, duplicate a key or sit at the limits of the fast path.
    keys = [
        '"id"',
        '"message"',
        '"x"',
        '"x"',
        '""',
        '", "',
        '": "',
        '"}"',
        '"id "',
        '"\u00e9"',
        '"\\u0069d"',
    ]
    strings = [
        '""',
        '", "',
        '": "',
        '"}"',
        '"{"',
        '"a, "',
        '"\x7f"',
        '"\U0001f30a"',
        '"\t"',
        '"\\""',
        '"\\\\"',
    ]
    non_strings = [
        "0",
        "-0",
        "01",
        "-",
        "1.0",
        "9" * 18,
        "9" * 19,
        "-" + "9" * 18,
        "true",
        "True",
        "null",
        "[]",
        "{}",
    ]
    rng = random.Random(5)

    def make_random_payload():
        members = [f'"id": {rng.choice(non_strings) if rng.random() < 0.3 else 12}']
        members += [f'"{name}": {rng.choice(strings)}' for name in FIELDS[1:]]
        members += [
            f"{rng.choice(keys)}: {rng.choice(strings + non_strings)}"
            for _ in range(rng.randrange(4))
        ]
        return "{" + ", ".join(members) + "}"

    payloads = [make_random_payload() for _ in range(12_000)]
    fast_path_df = split_or_parse(
        make_df(spark, map(envelope, payloads)), EVENT_CONTRACT
    ).filter("pieces IS NOT NULL")
    assert 1000 < fast_path_df.count() < 7000
    assert_agrees_with_python(spark, payloads)


def test_contract_with_trailing_integer_field(spark):
    contract = (Field("name", "string"), Field("size", "integer"))
    payloads = [
        '{"name": "a", "size": -12}',
        '{"name": "a", "size": -12, "more": 3}',
        '{"size":-12,"name":"a"}',
    ]
    rows = records(validate(make_df(spark, map(envelope, payloads)), contract))
    assert [row["event"] for row in rows] == [{"name": "a", "size": -12}] * 3
    assert [row["extra_keys"] for row in rows] == [[], ["more"], []]


def test_adversarial_payloads_do_not_fail_jobs(spark):
    # Synthetic payloads designed to overflow the stack and to produce key collisions after decoding.
    nested = '{"a": ' * 900 + "1" + "}" * 900
    deep = [
        payload(message=None).replace("null", nested),
        payload(more=None, event_ts=ABSENT).replace("null", nested),
    ]
    colliding = payload(event_ts=ABSENT, **{"\ud800": None, "\ud801": None})
    assert_agrees_with_python(spark, deep)

    raw_df = make_df(spark, map(envelope, [*deep, colliding]))
    assert ("message", "object") in values(
        build_key_timeline(raw_df), "key_name", "json_type"
    )
    assert values(count_key_sets(raw_df), "row_count") == [1, 1, 1]
    assert (
        values(recover_events(raw_df.withColumn("job_run_id", lit("w"))), "repairs")
        == [["event_ts"]] * 2
    )


def test_null_payload_is_a_parse_error(spark):
    (row,) = records(validate(make_df(spark, [envelope("") | {"data": None}])))
    assert (row["valid"], [error["type"] for error in row["errors"]]) == (
        False,
        ["json_parse_error"],
    )


def test_optional_and_nullable_fields(spark):
    contract = (
        Field("message", "string", nullable=True),
        Field("a.b", "integer", required=False),
    )
    payloads = [
        payload(message=None),
        payload(**{"a.b": 1}),
        payload(message=ABSENT),
        payload(**{"a.b": None}),
    ]
    rows = records(validate(make_df(spark, map(envelope, payloads)), contract))
    assert [row["valid"] for row in rows] == [True, True, False, False]
    assert [row["event"] for row in rows[:2]] == [
        {"message": None, "a.b": None},
        {"message": "tide", "a.b": 1},
    ]


def test_filters_are_pushed_down_without_reparsing(spark, tmp_path):
    write_parquet(tmp_path / "raw.parquet", [envelope(payload())])
    raw_df = spark.read.schema(schemas.ENVELOPE).parquet(str(tmp_path))
    plan = get_formatted_plan(
        staging_rows(route(raw_df)).filter("id > 3 AND batch_id = 'a'")
    )
    # Once for ordinary rows, and once in the fallback for rows that the parser rejects.
    assert plan.count("parseJson") == plan.count("RLIKE") == 2
    assert "EqualTo(batch_id,a)" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_generated_code_stays_under_jit_size_limit(spark, tmp_path, capsys):
    write_parquet(tmp_path / "raw.parquet", [envelope(payload())])
    routed_df = route(spark.read.schema(schemas.ENVELOPE).parquet(str(tmp_path)))
    for df in (findings(routed_df), staging_rows(routed_df)):
        df.explain("codegen")
        pre_fallback_size, post_fallback_size = re.findall(
            r"maxMethodCodeSize:(\d+)", capsys.readouterr().out
        )
        assert int(pre_fallback_size) < 8000 and int(post_fallback_size) < 8000


def test_json_string_matches_json_dumps(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices('\\u"AF0[]\x01\x7f\u00ca\U0001f30a', k=8))
        for _ in range(2000)
    ]
    texts = [*EDGE_CASE_TEXTS, *map(chr, range(0x200)), *random_texts, None]
    df = make_df(
        spark, [{"text": text} for text in texts], schemas.schema(text=schemas.TEXT)
    )
    assert [
        encoded for (encoded,) in df.select(json_string(col("text"))).collect()
    ] == list(map(json.dumps, texts))


def test_payload_size_does_not_affect_validation(spark):
    # Synthetic payloads just beyond each limit of Spark's parser.
    digits = "1" * 1001
    nested = '[{"a": ' * 5000 + "1" + "}]" * 5000
    long_key = "k" * 50_001
    cases = [
        (payload(more=None).replace("null", digits), [], ["more"]),
        (payload(more=None).replace("null", nested), [], ["more"]),
        (payload(**{long_key: 1}), [], [long_key]),
        (payload(message="é" + "m" * 20_000_001), [], []),
        (payload(None).replace("null", digits), ["int_type"], []),
        (payload(message=None).replace("null", nested), ["string_type"], []),
        (
            payload(more=None).replace("null", nested[:-1] + "}"),
            ["json_parse_error"],
            [],
        ),
        (payload(more=None).replace("null", digits) + " x", ["json_parse_error"], []),
        (nested, ["model_type"], []),
        (digits, ["model_type"], []),
    ]
    payloads = [
        text for spaced, _, _ in cases for text in (spaced, spaced.replace('": ', '":'))
    ]
    validated_df = validate(make_df(spark, map(envelope, payloads)))
    actual = validated_df.select(
        "errors.type", "extra_keys", length("event.message")
    ).collect()
    assert [row[:2] for row in actual] == [case[1:] for case in cases for _ in range(2)]
    assert [row[2] for row in actual[4:8]] == [4, 4, 20_000_002, 20_000_002]


def test_oversized_payloads_are_validated_strictly(spark):
    # Synthetic payloads, deliberately corrupted, with a number that Spark's parser rejects.
    rng = random.Random(3)

    def corrupt(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ -.e01\n\x00'])
                + text[pos + rng.randint(0, 2) :]
            )
        return text.replace("#", "7" * 1001)

    suffixes = [
        '"a": [1, {"b": [], "id": {}}, [true, -0.5e+3]], "\\u0069d": -5',
        '"": {"]": null}',
        '"id": "\\""',
    ]
    texts = [
        corrupt(f'{payload(12)[:-1]}, "big": #, {rng.choice(suffixes)}}}')
        for _ in range(3000)
    ]
    assert_agrees_with_python(
        spark, texts + [corrupt('[#, {"a": [{}], "b": 2}, [[]]]') for _ in range(1500)]
    )


def test_defect_flags_do_not_depend_on_json_formatting(spark):
    valid_record = {
        "id": 7,
        "event_type": "event_one",
        "event_ts": "noon",
        "message": "user_id",
    }
    cases = [
        ({}, 7, set()),
        ({"note": "user_id", "type": "other"}, 7, set()),
        ({"user_id": None}, 7, {"extra_user_id"}),
        (
            {"id": "7", "message": None, "user_id": 3},
            None,
            {"null_message", "extra_user_id"},
        ),
        ({"event_ts": None}, 7, set()),
        (
            {"event_ts": ABSENT, "event_type": ABSENT},
            7,
            {"missing_event_ts", "missing_event_type"},
        ),
        (
            {"event_type": ABSENT, "type": "event_one"},
            7,
            {"missing_event_type", "renamed_event_type"},
        ),
    ]
    expected = dict.fromkeys(["{", "[7]"], (None, {"not_object"}))
    for overrides, event_id, flags in cases:
        record = {
            key: value
            for key, value in (valid_record | overrides).items()
            if value is not ABSENT
        }
        expected |= dict.fromkeys(
            [json.dumps(record), json.dumps(record, separators=(",", ":"))],
            (event_id, flags),
        )

    rows = records(
        with_defect_flags(make_df(spark, map(envelope, expected))).drop(
            "batch_id", "hashed_json", "loaded_at"
        )
    )
    assert {
        row["data"]: (row["id"], {name for name in row if row[name] is True})
        for row in rows
    } == expected
    assert all(
        value is not None for row in rows for name, value in row.items() if name != "id"
    )
