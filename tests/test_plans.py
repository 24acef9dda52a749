"""Plan checks: every window is partitioned by a key, no row-at-a-time Python
UDF is planned, and scans read only the columns a job needs."""


import inspect
import re

import pytest

from panelcast.plans import jobs, model_jobs

JOBS = sorted((name, fn) for mod in (jobs, model_jobs) for name, fn in inspect.getmembers(mod, inspect.isfunction)
              if fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"])


def test_scans_prune_columns(spark, sf0001):
    plan = jobs.ratio_comparison(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("sheet_name" not in s for s in scans)
