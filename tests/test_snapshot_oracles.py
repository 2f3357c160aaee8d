"""Every exact job against its reference SQL on the odd-rows snapshot (nulls,
repeated rows and repeated keys) and on the smallest regular snapshot."""

import pytest

from fieldmark import jobs
from fieldmark.plans import quality_sql
from fieldmark.plans.events import events_sql
from fieldmark.plans.nests import nest_sql
from fieldmark.plans.registry import registry_sql
from tests.oracle import diff


def _sql_constants():
    out = {}
    for mod in (quality_sql, events_sql, nest_sql, registry_sql):
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out[attr[: -len("_SQL")].lower()] = getattr(mod, attr)
    return out


SQL = _sql_constants()


@pytest.mark.parametrize("snapshot", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, snapshot, name):
    root = f"{data_dir}/{snapshot}"
    assert diff(getattr(jobs, name)(spark, root), root, SQL[name]) is None
