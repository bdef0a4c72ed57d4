from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import current_date, lit

from tests.support.tables import assert_same_rows, make_df
from waferlens.functions import dates, drive_codes, scores, serials, values
from waferlens.functions.log_layout import LogLayout


def evaluate_columns(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    "serial, expected",
    [("HAB123XYZ", ("AB", "AB123")), ("HA", ("A", "A")), ("H", ("", ""))],
)
def test_extracts_wafer_code_and_lot_id(spark, serial, expected):
    assert (
        evaluate_columns(
            spark, serials.wafer_code(lit(serial)), serials.lot_id(lit(serial))
        )
        == expected
    )


@pytest.mark.parametrize(
    "config, expected",
    [
        ("XXXXXXX6XXXXH_B1", ("AP3.4", "AP3.4_B1", "HL")),
        ("short", ("INVALID", None, "HC")),
    ],
)
def test_decodes_packed_config_strings(spark, config, expected):
    decoders = (
        drive_codes.version_of_config,
        drive_codes.version_with_script,
        drive_codes.hc_class,
    )
    assert (
        evaluate_columns(spark, *[decode(lit(config)) for decode in decoders])
        == expected
    )


def test_spec_overrides_require_exact_match_and_are_configurable(spark):
    padded = lit("AP3.4_B2_ER14_HC ")
    clean = lit("AP3.4_B2_ER14_HC")
    overrides = {"AP3.4_B2_ER14_HC": drive_codes.SpecOverride("OWN", 5)}
    limits = [
        drive_codes.official_limit(*args)
        for args in ([padded], [clean], [clean, overrides], [padded, {}])
    ]
    assert evaluate_columns(
        spark, *limits, drive_codes.reliability_parameter(clean, lit(0), overrides)
    ) == (27, 10, 5, 10, "OWN")


@pytest.mark.parametrize(
    "decode, good, result",
    [
        (drive_codes.version_of_code, "1", "AP2.0.3"),
        (drive_codes.version_with_script, "XXXXXXX6", "AP3.4_"),
        (drive_codes.official_limit, "AP3.2_B1", 13),
        (dates.parse_timestamp, "2024-02-29", datetime(2024, 2, 29)),
        (dates.parse_timestamp, None, None),
    ],
)
def test_strict_mode_raises_only_on_invalid_input(spark, decode, good, result):
    df = make_df(spark, [(1, good), (2, "junk")], "id int, text string")
    assert df.filter("id = 1").select(decode("text", strict=True)).first()[0] == result
    with pytest.raises(Exception, match="Unknown code|Invalid date"):
        df.select(decode("text", strict=True)).collect()


def test_round_to_significant_digits(spark):
    cases = [
        (1234.5, 3),
        (1245.0, 3),
        (2.675, 3),
        (0.012345, 2),
        (1250.0, 2),
        (nan, 2),
        (0.0, 2),
        (-1.0, 2),
        (inf, 2),
    ]
    rounded = evaluate_columns(
        spark,
        *[
            values.round_to_significant_digits(lit(number), digits)
            for number, digits in cases
        ],
    )
    assert_same_rows(
        [rounded],
        [(1230.0, 1240.0, 2.68, 0.012, 1200.0, nan, None, None, None)],
        tolerance=0,
    )


@pytest.mark.parametrize(
    "logits, expected",
    [
        ([0.0, 2.0], (0.119203, 0.880797, 1, 0.126928)),
        ([1000.0, 1000.0], (0.5, 0.5, 0, 0.693147)),
        ([1000.0, -1000.0], (1.0, 0.0, 0, 2000.0)),
    ],
)
def test_prediction_columns_and_cross_entropy(spark, logits, expected):
    actual = evaluate_columns(
        spark,
        *scores.prediction_columns(lit(logits)),
        scores.cross_entropy(lit(logits), lit(1)),
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_log_layout_is_configurable(spark):
    layout = LogLayout({"RELI2": "/a/"}, "/b/", {"wear": "21"})
    paths = [
        layout.path(*map(lit, (kind, "q", "G", "D", "wear")))
        for kind in ("reli2", "old reli", "oc")
    ]
    suffix = "q/G-D/output-combine/G-D-21.csv"
    assert evaluate_columns(spark, *paths) == (f"/a/{suffix}", f"/b/{suffix}", None)


def test_format_date(spark):
    is_today = dates.format_date() == current_date().cast("string")
    assert evaluate_columns(spark, dates.format_date(date(2025, 3, 1)), is_today) == (
        "2025-03-01",
        True,
    )
