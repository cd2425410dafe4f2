"""Check every query that has a SQL equivalent against DuckDB, on both the sample and the edge-case tables."""

import pytest

from keepline.billing import expected_sql as billing
from keepline.catalog import QUERIES
from keepline.cdc import expected_sql as cdc
from keepline.events import expected_sql as events
from keepline.loading import expected_sql as loading
from keepline.plans import expected_sql as plans
from keepline.reports import expected_sql as reports
from keepline.streaming import expected_sql as streaming
from tests.support.compare import assert_same_rows, run_sql

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (plans, reports, billing, cdc, loading, events, streaming)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(results, query, data_dir):
    expected = run_sql(STATEMENTS[query], data_dir)
    assert expected, "the tables don't exercise this query"
    assert_same_rows(results(query, data_dir), expected)
