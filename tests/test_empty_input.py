"""Every query succeeds on empty input and returns no rows other than grand totals."""

import pytest

from rateatlas.cli import get_available_queries
from rateatlas.sources.tables import SCHEMAS
from tests.builders import append_table_file
from tests.support import assert_same_rows

GRAND_TOTALS = {
    "insurer_month_rollup": [("all", None, None, 0, 0, 0, 0, 0, None)],
    "approx_distinct_rollup": [("all", None, None, 0, 0, 0)],
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_table_file(folder, table, [])
    return str(folder)


@pytest.mark.parametrize("name", get_available_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        get_available_queries()[name](spark, empty_dir), GRAND_TOTALS.get(name, [])
    )
