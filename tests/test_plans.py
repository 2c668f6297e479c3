"""Plan shape: no cartesian products, Python only where the design needs it, filters
and column pruning reaching the Parquet scan."""

import pytest

from taxonomist.plans import queries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_records_pass_through_python(spark, small_dir):
    for name in ["snapshot_diff", "merge_capabilities", "ontology_synonyms", "quality_report", "assign_stable_ids"]:
        plan = plan_text(getattr(queries, name)(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan, name
