"""Queries on drive tests: decoded configurations, spec limits, logs and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from waferlens.functions import drive_codes, values
from waferlens.functions.dates import parse_timestamp
from waferlens.functions.log_layout import LogLayout
from waferlens.operators import drives
from waferlens.schemas import MEASUREMENT_KEY
from waferlens.sources.tables import read_table

LOG_LAYOUT = LogLayout(
    roots={"RELI": "/logs/reli/", "OC": "/logs/oc/"},
    default_root="/logs/main/",
    table_ids={"cycle": "03", "summary": "13", "squeeze": "07", "error_rate": "10"},
)

VERSIONS_SQL = """
(VALUES ('1', 'AP2.0.3', 0, 0, 0, 0), ('2', 'AP2.1.4', 0, 0, 0, 0), ('3', 'AP2.5.1', 13, 27, 10, 15),
        ('4', 'AP3.2', 13, 27, 10, 15), ('5', 'AP3.3', 13, 27, 10, 15), ('6', 'AP3.4', 10, 13, 10, 15),
        ('7', 'AP3.5', 10, 27, 10, 15), ('8', 'AP3.6', 10, 13, 10, 15))
    versions (code, version, iop25_limit, tbw_iop25_limit, tbw_limit, tbw_ttf_hc_limit)
"""


def decode_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each test's experiment group, version, script and HC class from its packed codes."""
    return read_table(spark, data_dir, "drive_tests").select(
        "test_id",
        drive_codes.experiment_group("exp_prefix").alias("exp_group"),
        drive_codes.version_of_config("cms_config").alias("version"),
        drive_codes.version_with_script("cms_config").alias("version_script"),
        drive_codes.hc_class("cms_config").alias("hc_class"),
    )


DECODE_CONFIGS_SQL = f"""
SELECT test_id,
       CASE WHEN exp_prefix IN ('qP', 'qE') THEN 'WQ_MP' WHEN exp_prefix = 'E' THEN 'WQ_NPD' ELSE 'NON_WQ' END
           AS exp_group,
       coalesce(versions.version, 'INVALID') AS version, versions.version || '_' || cms_config[15:16] AS version_script,
       if(cms_config[13:14] = 'H_', 'HL', 'HC') AS hc_class
FROM drive_tests LEFT JOIN {VERSIONS_SQL} ON code = cms_config[8:8]
"""


def version_spec_limits(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Look up each test's version and four spec limits by version code. If ``strict``, unknown codes raise an error."""
    tests = read_table(spark, data_dir, "drive_tests")
    versions = tests.select(
        "test_id", drive_codes.version_of_code("base_code", strict).alias("version")
    )
    limits = {
        f"{name}_limit": drive_codes.version_limit("version", name)
        for name in drive_codes.SpecLimits._fields
    }
    return versions.withColumns(limits)


VERSION_SPEC_LIMITS_SQL = f"""
SELECT test_id, versions.* EXCLUDE (code) FROM drive_tests LEFT JOIN {VERSIONS_SQL} ON code = base_code
"""


def parameter_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reliability parameter used to evaluate each test."""
    parameter = drive_codes.reliability_parameter("comment_spec", "uncensor_cnt")
    return read_table(spark, data_dir, "drive_tests").select(
        "test_id", parameter.alias("parameter_name")
    )


PARAMETER_SPEC_SQL = """
SELECT test_id,
       CASE WHEN comment_spec = 'AP2.5.1_C5_ER12_HL' THEN 'CFR_100_COMBINE_ACTUAL_BETA'
            WHEN comment_spec IN ('AP3.4_B1_ER12_HL', 'AP3.4_B1_ER12_HC', 'AP3.4_B2_ER14_HL', 'AP3.4_B2_ER14_HC ')
                THEN 'CFR_104_IOP25_TBW_ACTUAL_BETA'
            WHEN uncensor_cnt >= 20 THEN 'CFR_104_TBW_ACTUAL_BETA'
            ELSE 'CFR_104_TBW_FIXED_BETA' END AS parameter_name
FROM drive_tests
"""


def official_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test's official limit: its spec's override if there is one, otherwise the version default."""
    limit = drive_codes.official_limit("comment_spec")
    return read_table(spark, data_dir, "drive_tests").select(
        "test_id", limit.alias("official_limit")
    )


OFFICIAL_SPEC_SQL = f"""
SELECT test_id,
       CASE WHEN comment_spec IN ('AP2.5.1_C5_ER12_HL', 'AP3.4_B1_ER12_HL') THEN 13
            WHEN comment_spec = 'AP3.4_B1_ER12_HC' THEN 15
            WHEN comment_spec IN ('AP3.4_B2_ER14_HL', 'AP3.4_B2_ER14_HC ') THEN 27
            ELSE iop25_limit END AS official_limit
FROM drive_tests LEFT JOIN {VERSIONS_SQL} ON version = split_part(comment_spec, '_', 1)
"""


def fixed_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the fixed beta for each test's head design."""
    return read_table(spark, data_dir, "drive_tests").select(
        "test_id", drive_codes.fixed_beta("design").alias("beta")
    )


FIXED_BETA_SQL = """
SELECT test_id,
       CASE WHEN design IN ('BOB25A.3', 'PHX7.1', 'PHX7.2C') THEN 0.7
            WHEN design = 'FDR31.2' THEN 1.0
            WHEN design IN ('BOB25B', 'BOB28A.1') THEN 1.3
            WHEN design = 'FDR31.4' THEN 2.0
            WHEN design IN ('BOB28A.3', 'BOB28A.6', 'BOB34B2', 'BOB34B.2') THEN 3.0
            ELSE 1.5 END::DOUBLE AS beta
FROM drive_tests
"""


def significant_figures(
    spark: SparkSession, data_dir: str, digits: int = 3
) -> DataFrame:
    """Round every stored reading to the given number of significant digits."""
    rounded = values.round_to_significant_digits("reading", digits)
    return read_table(spark, data_dir, "measurements").select(
        *MEASUREMENT_KEY, rounded.alias("rounded")
    )


SIGNIFICANT_FIGURES_SQL = """
SELECT sbr_group, drive_serial_num, hd_lgc_psn,
       CASE WHEN isnan(reading) THEN reading
            WHEN decimals >= 0 THEN round_even(reading * pow(10, decimals), 0) / pow(10, decimals)
            ELSE round_even(reading / pow(10, -decimals), 0) * pow(10, -decimals) END AS rounded
FROM (SELECT *, 2 - floor(log10(if(isfinite(reading) AND reading > 0, reading, NULL))) AS decimals FROM measurements)
"""


def parse_start_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each test's start timestamp and flag it as ok, missing or invalid. If ``strict``, invalid values raise."""
    tests = read_table(spark, data_dir, "drive_tests").withColumn(
        "started_at", parse_timestamp("started", strict)
    )
    status = (
        when(col("started").isNull(), "missing")
        .when(col("started_at").isNull(), "invalid")
        .otherwise("ok")
    )
    return tests.select("test_id", "started_at", status.alias("status"))


PARSE_START_DATES_SQL = r"""
SELECT test_id,
       CASE WHEN regexp_full_match(started, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND started > '0001'
            THEN try_cast(started AS TIMESTAMP) END AS started_at,
       CASE WHEN started IS NULL THEN 'missing' WHEN started_at IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM drive_tests
"""


def log_paths(
    spark: SparkSession, data_dir: str, layout: LogLayout = LOG_LAYOUT
) -> DataFrame:
    """Build the expected log path for each test."""
    return drives.build_expected_log_paths(
        read_table(spark, data_dir, "drive_tests"), layout
    )


LOG_PATHS_SQL = """
SELECT test_id,
       CASE upper(repo_type) WHEN 'RELI' THEN '/logs/reli/' WHEN 'OC' THEN '/logs/oc/' ELSE '/logs/main/' END
           AS log_root,
       CASE WHEN contains(upper(repo_type), 'RELI')
            THEN log_root || queue || '/' || sbr || '-' || sn || '/output-combine/' || sbr || '-' || sn || '-'
                 || CASE table_name WHEN 'cycle' THEN '03' WHEN 'summary' THEN '13' WHEN 'squeeze' THEN '07'
                                    WHEN 'error_rate' THEN '10' END || '.csv' END AS log_path
FROM drive_tests
"""


def log_audit(
    spark: SparkSession, data_dir: str, layout: LogLayout = LOG_LAYOUT
) -> DataFrame:
    """Check whether each test's expected log exists in the log file listing."""
    return drives.audit_logs(
        log_paths(spark, data_dir, layout), read_table(spark, data_dir, "log_files")
    )


LOG_AUDIT_SQL = f"""
SELECT test_id, log_path, path IS NOT NULL AS log_exists, size_bytes
FROM ({LOG_PATHS_SQL}) LEFT JOIN log_files ON path = log_path
WHERE log_path IS NOT NULL
"""


def readings_against_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings that exceed their drive's official limit, per test group."""
    measurements = read_table(spark, data_dir, "measurements")
    tests = read_table(spark, data_dir, "drive_tests")
    return drives.compare_readings_to_limits(measurements, tests)


READINGS_AGAINST_SPEC_SQL = f"""
SELECT sbr_group, count(*) AS stored_rows,
       count(*) FILTER (official_limit IS NOT NULL AND NOT isnan(reading)) AS compared,
       count(*) FILTER (reading > official_limit AND NOT isnan(reading)) AS above_limit,
       above_limit / nullif(compared, 0) AS above_share
FROM measurements LEFT JOIN (
    SELECT sbr, sn, official_limit FROM drive_tests JOIN ({OFFICIAL_SPEC_SQL}) USING (test_id)
    QUALIFY test_id = max(test_id) OVER (PARTITION BY sbr, sn)
) ON sbr = sbr_group AND sn = drive_serial_num
GROUP BY sbr_group
"""
