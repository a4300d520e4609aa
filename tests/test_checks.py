"""Quality checks, model tests, suites, reconciliation and profiles against reference SQL."""

from __future__ import annotations

import pytest

from shopmart.plans import checks
from tests.oracle import assert_same

CASES = [
    ("check_row_count", checks.CHECK_ROW_COUNT_SQL),
    ("check_missing", checks.CHECK_MISSING_SQL),
    ("check_duplicates", checks.CHECK_DUPLICATES_SQL),
    ("check_duplicates_composite", checks.CHECK_DUPLICATES_COMPOSITE_SQL),
    ("check_invalid", checks.CHECK_INVALID_SQL),
    ("check_min", checks.CHECK_MIN_SQL),
    ("violations_not_null", checks.VIOLATIONS_NOT_NULL_SQL),
    ("violations_unique", checks.VIOLATIONS_UNIQUE_SQL),
    ("violations_accepted_values", checks.VIOLATIONS_ACCEPTED_VALUES_SQL),
    ("suite_sources", checks.SUITE_SOURCES_SQL),
    ("suite_staging", checks.SUITE_STAGING_SQL),
    ("suite_models", checks.SUITE_MODELS_SQL),
    ("suite_analytics", checks.SUITE_ANALYTICS_SQL),
    ("suite_post_load", checks.SUITE_POST_LOAD_SQL),
    ("suite_raw", checks.SUITE_RAW_SQL),
    ("reconcile_all_tables", checks.RECONCILE_ALL_TABLES_SQL),
    ("profile_raw_columns", checks.PROFILE_RAW_COLUMNS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(checks, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_small, name, sql):
    assert_same(getattr(checks, name)(spark, sf_small), sf_small, sql)


def test_suite_sizes(spark, sf_small):
    sizes = {
        "suite_sources": 13,
        "suite_staging": 19,
        "suite_models": 36,
        "suite_analytics": 14,
        "suite_post_load": 4,
        "suite_raw": 3,
    }
    for name, n in sizes.items():
        assert getattr(checks, name)(spark, sf_small).count() == n, name
