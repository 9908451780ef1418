"""Every job that has a ``*_SQL`` twin gives the same rows as the SQL at sf0.01."""

import importlib
import os
import pkgutil

import pytest

import marketframe.plans as plans
from tests.oracle import compare


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"marketframe.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_job"):
                base = name[: -len("_job")]
                sql = getattr(mod, f"{base.upper()}_SQL", None)
                if sql is not None:
                    out.append(pytest.param(getattr(mod, name), sql, id=base))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.01")
    compare(job(spark, root), sql, root)
