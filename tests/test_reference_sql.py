"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from clickstats.operators.reference_sql import reference_sql
from clickstats.plans import queries
from tests.compare import assert_same_rows
from tests.conftest import table_folder

REFERENCE = reference_sql()
JSON_COLUMNS = {"raw_payload", "record", "payload", "body"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, name, folder):
    path = table_folder(folder)
    df = getattr(queries, name)(spark, path)
    json_cols = [c for c in df.columns if c in JSON_COLUMNS]
    assert_same_rows(df, path, REFERENCE[name], json_columns=json_cols)
