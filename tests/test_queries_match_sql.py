"""Check that every exact query matches its reference SQL on typical, edge-case and empty tables."""

import inspect

import pytest

from salesflow.audits import queries as audit_queries
from salesflow.audits import sql as audit_sql
from salesflow.plans import queries as plan_queries
from salesflow.plans import sql as plan_sql
from salesflow.reports import queries as report_queries
from salesflow.reports import sql as report_sql
from tests.support import assert_matches_sql

# Overrides for queries whose SQL constant is not the uppercase query name.
SQL_NAMES = {
    "latest_order": "CURRENT_ORDERS",
    "latest_product": "CURRENT_PRODUCTS",
    "latest_feedback": "CURRENT_FEEDBACK",
}

EXACT_QUERIES = [
    pytest.param(query, getattr(sql, SQL_NAMES.get(name, name.upper())), id=name)
    for queries, sql in [
        (plan_queries, plan_sql),
        (audit_queries, audit_sql),
        (report_queries, report_sql),
    ]
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith(("approx_", "_"))
]


@pytest.mark.parametrize(("query", "sql"), EXACT_QUERIES)
def test_query_matches_sql(spark, extract, query, sql):
    assert_matches_sql(query(spark, extract), sql, extract)
