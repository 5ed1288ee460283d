"""Every report that has a SQL statement agrees with DuckDB running it."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from xferwatch.plans import queries, sql_statements

NAMES = [n for n in sql_statements.names() if hasattr(queries, n)]

# Reports whose result equals another statement's: streams end equal to batch.
SAME_AS = {
    "rollup_documents_job": "rollup_documents",
    "stream_rollup_documents": "rollup_documents",
    "stream_protocol_volume": "protocol_volume_per_second",
    "stream_api_volume": "api_volume_per_second",
    "stream_duration_percentiles": "duration_percentiles_per_second",
    "continuous_scoring_stream": "anomaly_scoring_job",
}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, where):
    folder = request.getfixturevalue(where)
    got = getattr(queries, name)(spark, folder)
    assert_same_rows(got, duck(folder, sql_statements.load(name)))
