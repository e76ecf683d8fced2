"""Edge case tests for the scalar functions. The malformed inputs are synthetic."""

import hashlib
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import collect_list, expr

from keepstep import GAME, Layout
from keepstep.functions import paths, payloads, text, times
from keepstep.functions.catalog import register_functions
from tests.support import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's output for each input value of column `x`."""
    register_functions(spark)

    def assert_outputs(expression, expected):
        column = expr(expression) if isinstance(expression, str) else expression
        input_df = spark.sql("SELECT explode(:inputs) AS x", {"inputs": list(expected)})
        assert {
            row["x"]: row["y"] for row in collect_rows(input_df.withColumn("y", column))
        } == expected

    return assert_outputs


def test_parses_amounts(check):
    valid = {
        " 1.00005 ": "1.0001",
        "-1.00005": "-1.0001",
        "+.5": "0.5",
        "1.": "1",
        "1E2": "100",
        "0e99": "0",
        "1e-99999999": "0",
        "99999999999999.99994": "99999999999999.9999",
    }
    invalid = [
        "99999999999999.99995",
        "1,250.00",
        "NaN",
        "",
        "\t1",
        "1\n",
        "١",
        "1d",
        "1e400",
    ]
    check(
        "read_amount(x)",
        {key: Decimal(value) for key, value in valid.items()} | dict.fromkeys(invalid),
    )


def test_parses_timestamps(check):
    noon = datetime(2026, 5, 11, 12, tzinfo=UTC)
    valid = [
        "2026-05-11T12:00:00Z",
        " 2026-05-11 12:00:00 ",
        "2026-05-11T20:00:00.000000000+08:00",
    ]
    invalid = [
        "2026",
        "2026-05-11",
        "2026-02-30T00:00:00",
        "2026-05-11T24:00:00",
        "2026-05-11T12:00:00 UTC",
    ]
    check("read_time(x)", dict.fromkeys(valid, noon) | dict.fromkeys(invalid))


def test_parses_boolean_flags(check):
    check(
        "read_flag(x)",
        {
            " Y ": True,
            "TRUE": True,
            "1": True,
            "no": False,
            "f": False,
            "on": None,
            "\t1": None,
        },
    )


def test_business_key_normalizes_parts_and_preserves_null_positions(check):
    check(
        "make_business_key(array(x, NULL, 'Tx1'))", {" A": "a||tx1", "Ж\t": "ж\t||tx1"}
    )


def test_quote_escapes_special_characters(check):
    special_chars = 'it\'s \\ "here" --'
    check(text.quote(special_chars), {"": special_chars})


def test_extracts_last_batch_id_partition_under_brand_and_entity(check):
    check(
        "named_batch(x)",
        {
            "raw/brand=a/entity=b/batch_id=001/f": "001",
            "brand=a/entity=b/batch_id=1/x/batch_id=2/f": "2",
            "raw/entity=b/brand=a/batch_id=1/f": None,
            "raw/batch_id=1/brand=a/entity=b/f": None,
            "raw/brand=a/entity=b/old_batch_id=1/f": None,
            "raw/brand=/entity=b/batch_id=1/f": None,
            "raw/brand=a/entity=b/batch_id=1": None,
        },
    )


def test_decode_key_url_decodes_once_and_returns_null_if_malformed(check):
    decoded = {"a+b%2B%C3%A9": "a b+é", "%2541": "%41", "%EF%BF%BD": "�"}
    check(
        paths.decode_key("x"), decoded | dict.fromkeys(["%", "%2", "%+1", "%FF", "%C3"])
    )


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(check):
    timestamp_expr = "read_time(x)"
    check(
        paths.format_partition_time(timestamp_expr),
        {"1970-01-01T07:59:59.5+08:00": "19691231T235959+0000"},
    )
    check(
        times.utc_hour(timestamp_expr),
        {"1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, tzinfo=UTC)},
    )


def test_payload_hash_is_md5_of_canonical_json(check):
    canonical = {
        ' {"b":1, "a":2}': '{"a":2,"b":1}',
        '{"a":[2.00,10.50,0.00004,15e15]}': '{"a":[2.0,10.5,4e-05,1.5e+16]}',
        '{"é":"🎲\\/"}': '{"\\u00e9":"\\ud83c\\udfb2/"}',
    }
    hashes = {
        line: hashlib.md5(normalized.encode()).hexdigest()
        for line, normalized in canonical.items()
    }
    check(
        payloads.payload_hash("x"),
        hashes | dict.fromkeys(["[]", "null", '{"a":NaN}', '{"a"', "[" * 100_000]),
    )


def test_canonical_json_hash_depends_on_values_not_formatting(spark):
    expected_groups = [
        ['{"a":10,"b":"é"}', '{ "b":"\\u00e9", "a":10.00 }', '{"a":1e1,"b":"é"}'],
        ['{"a":"10","b":"é"}'],
        ['{"a":0.00004}', '{"a":4E-5}'],
        ['{"a":":1e1"}'],
        ['{"a":":10"}'],
        ['{"a":1' + "0" * 45 + "}", '{"a":1e45}'],
        ['{"a":1' + "0" * 44 + "1}"],
        ["[]", '{"a":01e1}'],
    ]
    lines_df = spark.sql(
        "SELECT explode(:lines) AS x",
        {"lines": [line for group in expected_groups for line in group]},
    )
    groups_df = lines_df.groupBy(payloads.hash_canonical_json("x")).agg(
        collect_list("x").alias("lines")
    )
    assert sorted(sorted(row.lines) for row in groups_df.collect()) == sorted(
        map(sorted, expected_groups)
    )


@pytest.mark.parametrize(
    "members, complaint",
    [
        ({"external_id": "id", "stake": "bet"}, "has no column stake"),
        ({"bet_amount": "bet"}, "must map external_id"),
        ({"external_id": "id", "round_id": "id.part"}, "cannot read both"),
        ({"external_id": "id", "round_id": "ID"}, "cannot read both"),
    ],
)
def test_rejects_invalid_layout(members, complaint):
    with pytest.raises(ValueError, match=complaint):
        Layout("custom", GAME, members)
