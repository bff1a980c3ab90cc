"""Physical plans: no cartesian products, no Python in the flat tables, keys and pushdown as intended."""

import re

from parcelbook.operators.versions import latest
from parcelbook.plans import ownership
from parcelbook.plans.register import Register


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flat_table_plan_has_no_cartesian_product_or_python(spark, small_dir):
    plan = _plan(ownership.flatten_real(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan


def test_latest_joins_on_the_document_key_alone(spark, small_dir):
    plan = _plan(latest(Register(spark, small_dir).raw("real_parties")))
    joins = re.findall(r"Join \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert joins and all(left.startswith("document_id#") and "," not in left for left, _ in joins)
    assert "Window" not in plan


def test_code_lookups_are_broadcast(spark, small_dir):
    plan = _plan(ownership.flatten_real(spark, small_dir))
    # Spark chooses the broadcast from the measured size of the code tables.
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
