"""Compare approximate statistics with exact results."""

import numpy as np
import pytest

from quayside.operators.sketches import heavy_hitters
from quayside.queries import options, sql
from tests.support.compare import values


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.01")


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' WHEN id % 2 = 0 THEN string(id) END"
    codes_df = spark.range(1_000_000).selectExpr(f"{code_expr} AS code")
    [(_, value, estimated_count, total_count)] = values(
        heavy_hitters(codes_df, ["code"])
    )
    assert (value, estimated_count, total_count) == (
        "heavy",
        pytest.approx(5_000, abs=500),
        1_000_000,
    )
