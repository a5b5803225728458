"""Plan shape of the matching path: no fix x place product and no row-at-a-time Python."""
from placecast.plans.inputs import Inputs
from placecast.operators import visits

from .fixtures import write_inputs


def test_visit_plan_has_no_product_and_no_row_udf(spark, tmp_path):
    base = write_inputs(spark, str(tmp_path))
    inp = Inputs(spark, base)
    plan = visits.detect(inp.flat_points, inp.pois, index=inp.place_index)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert forbidden not in plan, forbidden


def test_scan_prunes_columns(spark, tmp_path):
    base = write_inputs(spark, str(tmp_path))
    inp = Inputs(spark, base)
    plan = inp.raw_fixes.select("id", "device_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,device_id:bigint>" in plan
