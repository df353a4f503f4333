import os

import pytest

from demandscore import reports
from demandscore.reports_sql import REFERENCE_SQL

from tests.compare import duckdb_rows, mismatches


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    df = getattr(reports, name)(spark, folder)
    cols, rows = duckdb_rows(folder, REFERENCE_SQL[name])
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    problems = mismatches(df.collect(), rows)
    assert not problems, "\n".join(problems)
