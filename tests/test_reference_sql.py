"""Every job with reference SQL returns the same rows as that SQL, on the smallest
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from taxonomist.plans import queries
from taxonomist.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff_report, duck_connection, duck_rows, spark_rows

# Jobs that write tables run once, on the smallest tables; the import and publish tests
# cover them further.
WRITING = {"catalog_history_replay", "catalog_import_restart", "catalog_staged_import",
           "catalog_change_report", "taxonomy_build", "incremental_taxonomy_refresh"}
CASES = [(name, folder) for name in sorted(REFERENCE_SQL)
         for folder in (["small_dir"] if name in WRITING else ["small_dir", "odd_dir"])]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = getattr(queries, name)(spark, base)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck_connection(base), REFERENCE_SQL[name], cols)
    assert got == want, diff_report(got, want)
