"""Decode drive-test configuration strings and look up their specification limits.

All codes are matched exactly: lookups are case-sensitive and whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    substring,
    substring_index,
    when,
)

from waferlens.functions.values import as_column, map_lookup


class SpecLimits(NamedTuple):
    """The four specification limits of a test version."""

    iop25: int
    tbw_iop25: int
    tbw: int
    tbw_ttf_hc: int


class SpecOverride(NamedTuple):
    """The parameter and limit that override the defaults for one specification key."""

    parameter: str
    limit: int


# Experiment groups by experiment prefix.
EXPERIMENT_GROUPS = {"qP": "WQ_MP", "qE": "WQ_MP", "E": "WQ_NPD"}
DEFAULT_EXPERIMENT_GROUP = "NON_WQ"

# Test versions by version code.
VERSIONS = {
    "1": "AP2.0.3",
    "2": "AP2.1.4",
    "3": "AP2.5.1",
    "4": "AP3.2",
    "5": "AP3.3",
    "6": "AP3.4",
    "7": "AP3.5",
    "8": "AP3.6",
}
INVALID_VERSION = "INVALID"

# Specification limits by test version.
VERSION_LIMITS = {
    "AP2.0.3": SpecLimits(0, 0, 0, 0),
    "AP2.1.4": SpecLimits(0, 0, 0, 0),
    "AP2.5.1": SpecLimits(13, 27, 10, 15),
    "AP3.2": SpecLimits(13, 27, 10, 15),
    "AP3.3": SpecLimits(13, 27, 10, 15),
    "AP3.4": SpecLimits(10, 13, 10, 15),
    "AP3.5": SpecLimits(10, 27, 10, 15),
    "AP3.6": SpecLimits(10, 13, 10, 15),
}

# Parameter and limit overrides by specification key. The trailing space in the last key is intentional.
SPEC_OVERRIDES = {
    "AP2.5.1_C5_ER12_HL": SpecOverride("CFR_100_COMBINE_ACTUAL_BETA", 13),
    "AP3.4_B1_ER12_HL": SpecOverride("CFR_104_IOP25_TBW_ACTUAL_BETA", 13),
    "AP3.4_B1_ER12_HC": SpecOverride("CFR_104_IOP25_TBW_ACTUAL_BETA", 15),
    "AP3.4_B2_ER14_HL": SpecOverride("CFR_104_IOP25_TBW_ACTUAL_BETA", 27),
    "AP3.4_B2_ER14_HC ": SpecOverride("CFR_104_IOP25_TBW_ACTUAL_BETA", 27),
}

# Default parameters, and the minimum failure count at which a test's fitted beta is considered reliable.
ACTUAL_BETA_PARAMETER = "CFR_104_TBW_ACTUAL_BETA"
FIXED_BETA_PARAMETER = "CFR_104_TBW_FIXED_BETA"
MIN_FAILURES_FOR_ACTUAL_BETA = 20

# Fixed betas by head design. Unlisted designs use DEFAULT_BETA.
DESIGN_BETAS = {
    "BOB25A.3": 0.7,
    "BOB25B": 1.3,
    "BOB28A.1": 1.3,
    "BOB28A.3": 3.0,
    "BOB28A.6": 3.0,
    "BOB34B.2": 3.0,
    "BOB34B2": 3.0,
    "FDR31.2": 1.0,
    "FDR31.4": 2.0,
    "PHX7.1": 0.7,
    "PHX7.2C": 0.7,
}
DEFAULT_BETA = 1.5


def experiment_group(prefix: Column | str) -> Column:
    """Map an experiment prefix to its group."""
    return coalesce(
        map_lookup(prefix, EXPERIMENT_GROUPS), lit(DEFAULT_EXPERIMENT_GROUP)
    )


def version_of_code(code: Column | str, strict: bool = False) -> Column:
    """Map a version code to its test version. An unknown code returns null, or fails the query if ``strict``."""
    return map_lookup(code, VERSIONS, strict)


def version_of_config(config: Column | str) -> Column:
    """Return the test version encoded in character 8 of a configuration string, or ``INVALID`` if unknown."""
    return coalesce(version_of_code(substring(config, 8, 1)), lit(INVALID_VERSION))


def version_with_script(config: Column | str, strict: bool = False) -> Column:
    """Return ``<version>_<script>`` (script is characters 15-16). See `version_of_code` for unknown versions."""
    return concat(
        version_of_code(substring(config, 8, 1), strict),
        lit("_"),
        substring(config, 15, 2),
    )


def hc_class(config: Column | str) -> Column:
    """Return ``HL`` if characters 13-14 of a configuration string are ``H_``, otherwise ``HC``."""
    return when(substring(config, 13, 2) == "H_", "HL").otherwise("HC")


def version_limit(
    version: Column | str, limit_name: str, strict: bool = False
) -> Column:
    """Look up a version's `SpecLimits` field. An unknown version returns null, or fails the query if ``strict``."""
    return map_lookup(
        version,
        {name: getattr(limits, limit_name) for name, limits in VERSION_LIMITS.items()},
        strict,
    )


def reliability_parameter(
    spec_key: Column | str,
    failure_count: Column | str,
    exceptions: Mapping[str, SpecOverride] = SPEC_OVERRIDES,
) -> Column:
    """Return the reliability parameter used to evaluate a test. A null failure count is treated as zero."""
    override_parameter = map_lookup(
        spec_key, {key: override.parameter for key, override in exceptions.items()}
    )
    has_enough_failures = as_column(failure_count) >= MIN_FAILURES_FOR_ACTUAL_BETA
    return coalesce(
        override_parameter,
        when(has_enough_failures, ACTUAL_BETA_PARAMETER).otherwise(
            FIXED_BETA_PARAMETER
        ),
    )


def official_limit(
    spec_key: Column | str,
    exceptions: Mapping[str, SpecOverride] = SPEC_OVERRIDES,
    strict: bool = False,
) -> Column:
    """Return the key's override limit, falling back to the IOP25 limit of the version in the key's prefix."""
    override_limit = map_lookup(
        spec_key, {key: override.limit for key, override in exceptions.items()}
    )
    return coalesce(
        override_limit,
        version_limit(substring_index(spec_key, "_", 1), "iop25", strict),
    )


def fixed_beta(design: Column | str) -> Column:
    """Return the fixed beta for a head design, used when a test has too few failures to fit one."""
    return coalesce(map_lookup(design, DESIGN_BETAS), lit(DEFAULT_BETA))
