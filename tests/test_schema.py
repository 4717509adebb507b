"""The header maps that turn registry CSV files into the canonical schema."""

from __future__ import annotations

from provider_analytics.schema import (
    ADDRESS_COLUMNS,
    LIFECYCLE_DATES,
    RAW_DEACTIVATION_HEADERS,
    RAW_HEADERS,
    RAW_TAXONOMY_HEADERS,
    REPORT_COLUMNS,
    TAXONOMY_SLOTS,
)


def test_every_report_column_has_a_raw_header():
    assert set(REPORT_COLUMNS) <= set(RAW_HEADERS.values())


def test_raw_headers_map_to_distinct_names():
    assert len(set(RAW_HEADERS.values())) == len(RAW_HEADERS)
    assert len(set(RAW_TAXONOMY_HEADERS.values())) == len(RAW_TAXONOMY_HEADERS)


def test_report_columns_are_in_load_order():
    assert REPORT_COLUMNS == ["npi", *ADDRESS_COLUMNS, *TAXONOMY_SLOTS, *LIFECYCLE_DATES]
    assert len(TAXONOMY_SLOTS) == 15


def test_deactivation_report_headers():
    assert set(RAW_DEACTIVATION_HEADERS.values()) == {"npi", "deactivation_date"}
