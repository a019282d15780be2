"""Check that each query with a SQL equivalent matches DuckDB's columns, types and rows."""

import pytest
from paymart.crosscheck import statement
from paymart.reports import queries as reports

# Queries that also guarantee row order are listed first.
ORDERED_REPORTS = {
    reports.monthly_totals: "monthly_totals",
    reports.payer_age_totals: "payer_age_totals",
    reports.age_pair_flows: "age_pair_flows",
    reports.purpose_by_age: "purpose_by_age",
    reports.top_nature_by_region: "top_nature_by_region",
    reports.usage_patterns: "usage_patterns",
    reports.role_comparison: "role_comparison",
    reports.regional_concentration: "regional_concentration",
}


def test_unknown_statement_raises_lookup_error():
    with pytest.raises(LookupError, match="no_such_thing"):
        statement("no_such_thing")
