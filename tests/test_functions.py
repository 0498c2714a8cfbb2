"""Tests for column functions and DataFrame cleaning, using hand-computed expected values."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetloom.config import MANUFACTURER_ALIAS_RULES, NOISE_WORDS, STATUS_LABELS
from fleetloom.errors import MissingColumnError
from fleetloom.functions import codes, names, times
from fleetloom.functions.json_values import json_number
from fleetloom.functions.nulls import NULL_TOKENS, is_null_like, nullify_null_tokens
from fleetloom.functions.polynomials import evaluate_polynomial
from fleetloom.operators import cleaning, columns
from fleetloom.operators.totals import high_water_mark
from fleetloom.plans.settings.thresholds import with_threshold
from tests.support import evaluate, collect_sorted_rows, utc

pytestmark = pytest.mark.usefixtures("large_inputs")


def test_canonicalizes_manufacturer_names(spark):
    expected = {
        "MARUTI UDYOG LTD": "maruti suzuki",
        "Suzuki Tata": "maruti suzuki",
        "Tata Motors Ltd.": "tata motors",
        "State Transport Corp": "tata motors",
        "Mahindra & Mahindra Limited": "mahindra",
        "M&M Ltd": "m",
        "Leyland, Ashok": "ashok leyland",
        "Ashok Industries": "ashok",
        "BharatBenz": "bharat benz",
        "Mercedes-Benz India": "mercedes",
        "HUNDAI MOTOR": "hyundai",
        "Kirloskar Oil Engines": "toyota",
        "Eicher Volvo": "volvo",
        "Hero Honda": "honda",
        "SML Isuzu Ltd": "isuzu",
        "Workforce Trucks": "force motors",
        "Eicher Motors": "eicher",
        "JCB India Pvt. Ltd.": "jcb",
        "Škoda Auto": "koda",
        "N/A": "n",
        "NULL": "null",
        "India Motors Pvt Ltd": None,
        "---": None,
        " ": None,
        None: None,
    }
    df = spark.createDataFrame(
        [(name, name) for name in expected], "typed string, maker string"
    )
    assert (
        dict(
            cleaning.canonicalize_names(
                df, "maker", NOISE_WORDS, MANUFACTURER_ALIAS_RULES
            ).collect()
        )
        == expected
    )


def test_drop_noise_words_matches_whole_words_and_keeps_duplicates(spark):
    inputs = ["m m co", "co co acme co", "cobra inco", "company"]
    assert evaluate(spark, names.drop_noise_words("value", NOISE_WORDS), inputs) == [
        "m m",
        "acme",
        "cobra inco",
        None,
    ]


def test_canonicalize_names_accepts_custom_rules(spark):
    df = spark.createDataFrame([("The Red Lion Works",), ("Tata Ltd",)], "name string")
    rules = [names.AliasRule("lion", ("red", "lion"), needs_all=True)]
    assert collect_sorted_rows(
        cleaning.canonicalize_names(df, "name", ["tata"], rules)
    ) == [("lion",), ("ltd",)]
    assert collect_sorted_rows(cleaning.canonicalize_names(df, "name", [], [])) == [
        ("tata",),
        ("the",),
    ]


def test_normalize_identifier(spark):
    inputs = ["mh-12 ab 1234", "a-b-c-d-e", "ÄÖÜ12345", "a1b2c3", "NA", None]
    expected = ["MH12AB1234", None, None, "A1B2C3", None, None]
    assert evaluate(spark, names.normalize_identifier("value"), inputs) == expected


def test_single_character_is_null_like_only_if_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0xD800)] + ["\ufeff"]
    null_like_rows = (
        spark.createDataFrame([(c,) for c in characters], "value string")
        .filter(is_null_like("value"))
        .collect()
    )
    assert {row.value for row in null_like_rows} == set(filter(str.isspace, characters))


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*NULL_TOKENS, " ", "\n", "\xa0", "n", "x"])).map(
            "".join
        ),
        min_size=50,
    )
)
def test_nullify_null_tokens_preserves_other_text_and_is_idempotent(spark, texts):
    expected = [None if text.strip() in NULL_TOKENS else text for text in texts]
    assert evaluate(spark, nullify_null_tokens("value"), texts) == expected
    assert evaluate(spark, nullify_null_tokens("value"), expected) == expected


def test_null_normalization_preserves_types_and_handles_special_column_names(spark):
    schema = "`a.b` float, c double, `d e` string, f array<string>"
    df = spark.createDataFrame([(math.nan, math.inf, "None", [""])], schema)
    assert cleaning.normalize_nulls(df).dtypes == df.dtypes
    assert collect_sorted_rows(cleaning.normalize_nulls(df)) == [
        (None, math.inf, None, [""])
    ]
    assert collect_sorted_rows(cleaning.nan_to_null(df)) == [
        (None, math.inf, "None", [""])
    ]


def test_fill_default_replaces_null_and_nan_but_not_zero(spark):
    df = spark.createDataFrame([(None,), (math.nan,), (0.0,)], "value double")
    assert collect_sorted_rows(cleaning.fill_default(df, {"value": 12})) == [
        (0.0,),
        (12.0,),
        (12.0,),
    ]


def test_flags_are_never_null(spark):
    assert evaluate(
        spark, codes.flag_membership("value", ["a"]), ["a", "A", "a ", None]
    ) == [True, False, False, False]
    assert evaluate(spark, codes.flag_membership("value", []), ["a", None]) == [
        False,
        False,
    ]
    assert evaluate(spark, codes.flag_membership("value", [None]), ["a", None]) == [
        False,
        True,
    ]
    filenames = ["a.xlsx", "a.XLSX", "a.xlsx ", "a.xlsx\n", "a.csv", None]
    assert evaluate(spark, codes.flag_suffix("value", ".xlsx"), filenames) == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_decodes_status_codes(spark):
    labels = evaluate(
        spark, codes.decode_codes("value", STATUS_LABELS), [1, 0, 4, 2, None], "int"
    )
    assert labels == ["Activated", "Deactivated", "UAT", None, None]


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("double", [None, math.nan, -(2.0**63), 2019.0], [None, None, -(2**63), 2019]),
        ("long", [2**53 + 1], [2**53 + 1]),
        ("decimal(22, 2)", [None, Decimal(2**53 + 1)], [None, 2**53 + 1]),
        ("string", ["2019", "2020.0"], [2019, 2020]),
    ],
)
def test_cast_int64_strict_is_lossless_for_integers(spark, kind, values, expected):
    df = spark.createDataFrame([(value,) for value in values], f"value {kind}")
    assert collect_sorted_rows(cleaning.cast_int64_strict(df, ["value"])) == [
        (value,) for value in expected
    ]


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("double", 2019.5),
        ("double", math.inf),
        ("double", 2.0**63),
        ("decimal(5, 1)", Decimal("1.5")),
        ("string", "x"),
    ],
)
def test_cast_int64_strict_raises_on_invalid_values(spark, kind, value):
    with pytest.raises(PySparkException, match="year is not a whole 64-bit number"):
        cleaning.cast_int64_strict(
            spark.createDataFrame([(value,)], f"year {kind}"), ["year"]
        ).collect()


def test_epoch_to_timestamp(spark):
    inputs = [0, 1700000000, times.MAX_EPOCH, times.MAX_EPOCH + 1, -1, 2**63 - 1, None]
    expected = [
        utc("1970-01-01"),
        utc("2023-11-14 22:13:20"),
        utc("2262-04-11 23:47:16"),
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate(spark, times.epoch_to_timestamp("value"), inputs, "long") == expected
    )


def test_to_local_time_during_session_timezone_dst_overlap(spark):
    timestamps = [utc("2023-11-05 04:00"), utc("2023-11-05 05:00"), None]
    local_times = evaluate(
        spark, times.to_local_time("value", "Asia/Kolkata"), timestamps, "timestamp"
    )
    assert local_times == [
        datetime(2023, 11, 5, 9, 30),
        datetime(2023, 11, 5, 10, 30),
        None,
    ]


def test_truncates_timestamps_to_day_and_month(spark):
    timestamps = [utc("1969-12-31 23:59:59.999999"), utc("2026-02-28 18:30")]
    assert evaluate(spark, times.utc_day("value"), timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2026, 2, 28),
    ]
    months = evaluate(
        spark, times.month_start("value", "Asia/Kolkata"), timestamps, "timestamp"
    )
    assert months == [date(1970, 1, 1), date(2026, 3, 1)]


def test_coerce_timestamp_parses_leniently(spark):
    valid = [
        "2024-01-01T05:30:00+05:30",
        "2024-01-01",
        "2024-1-1 00:00",
        "2024-01-01 00:00:00.000 UTC",
    ]
    invalid = ["junk", "0000-00-00 00:00:00", "10:00:00Z", "now", None]
    parsed = evaluate(spark, times.coerce_timestamp("value"), valid + invalid)
    assert parsed == [utc("2024-01-01")] * len(valid) + [None] * len(invalid)


def test_parse_date_string_returns_null_for_invalid_dates(spark):
    out_of_range = [
        "31/04/2024",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01",
    ]
    malformed = ["2024-1-1", "2024-01-01Z", "2024", "2024-01-01\n"]
    assert set(
        evaluate(spark, times.parse_date_string("value"), out_of_range + malformed)
    ) == {None}


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("long", [None, 5, 1704067200, 1704067200000]),
        ("string", ["junk", "2024-01-01 00:00:00", "2024-01-01T03:00:00+05:30"]),
        ("timestamp", [None, utc("2024-01-01")]),
        ("timestamp_ntz", [datetime(2024, 1, 1)]),
    ],
)
def test_high_water_mark_supports_all_time_column_types(spark, kind, values):
    df = spark.createDataFrame([(value,) for value in values], f"edited {kind}")
    assert collect_sorted_rows(high_water_mark(df, "edited")) == [(utc("2024-01-01"),)]


def test_threshold_parse_outcomes(spark):
    # The malformed JSON documents are synthetic test data.
    expected = {
        '{"overallThreshold": 7.5}': (7.5, "ok"),
        '{"overallThreshold": "75e-1"}': (7.5, "ok"),
        '{"overall\\u0054hreshold": 1, "overallThreshold": 0}': (0.0, "ok"),
        '{"overallThreshold": 1, "_broken_document": "no"}': (1.0, "ok"),
        '{"overallThreshold": null}': (None, "missing"),
        '{"overallThreshold": "NaN"}': (None, "missing"),
        '{"overallthreshold": 1, "idle": {"overallThreshold": 1}}': (None, "missing"),
        '[{"overallThreshold": 1}]': (None, "missing"),
        "": (None, "missing"),
        None: (None, "missing"),
        '{"overallThreshold": NaN}': (None, "unreadable"),
        '{"overallThreshold": "Infinity"}': (None, "unreadable"),
        '{"overallThreshold": 1,}': (None, "unreadable"),
        '{"overallThreshold": 1, "x": [': (None, "unreadable"),
        "[1": (None, "unreadable"),
    }
    parsed_df = with_threshold(
        spark.createDataFrame([(text,) for text in expected], "algo_params string")
    )
    assert {
        text: (value, outcome) for text, value, outcome in parsed_df.collect()
    } == expected


def test_json_number_raises_only_for_unparseable_values(spark):
    assert evaluate(
        spark, json_number("value", "k"), ['{"k": "2"}', "{}", "null", None]
    ) == [2.0, None, None, None]
    with pytest.raises(PySparkException, match="Unreadable k"):
        spark.createDataFrame([('{"k": "abc"}',)], "value string").select(
            json_number("value", "k")
        ).collect()


def test_evaluate_polynomial(spark):
    long_sum = " + ".join(["1*x"] * 5000)
    equations = [
        "2e-1*x^2 - 3*x + 4.5",
        "-1e+1*x+1*x",
        "7",
        long_sum,
        "x",
        "1*x--1",
        ".5",
        "1*x\n",
        None,
    ]
    values = evaluate(spark, evaluate_polynomial("value", F.lit(10.0)), equations)
    assert values == pytest.approx(
        [-5.5, -90.0, 7.0, 50000.0, None, None, None, None, None]
    )


def test_column_operators(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert columns.rename_columns(df, {"a": "b", "b": "a", "absent": "c"}).columns == [
        "b",
        "a",
    ]
    assert collect_sorted_rows(columns.select_contract(df, ["b", "a"])) == [(2, 1)]
    for operator in (columns.select_contract, columns.drop_columns):
        with pytest.raises(MissingColumnError, match="absent"):
            operator(df, ["a", "absent"])


def test_audit_timestamp_is_constant_across_rows_and_actions(spark):
    audited_df = columns.add_audit_columns(spark.range(0, 4, 1, 4)).drop("id")
    assert (
        len(
            {
                timestamp
                for row in collect_sorted_rows(audited_df)
                + collect_sorted_rows(audited_df)
                for timestamp in row
            }
        )
        == 1
    )
    assert collect_sorted_rows(
        columns.add_audit_columns(spark.range(1), datetime(2026, 7, 1))
    )[0][1] == utc("2026-07-01")
