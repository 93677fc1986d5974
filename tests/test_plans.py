"""Plan checks: no job plans a cross product or nested-loop join, and only
the sketch and model jobs run Python inside tasks."""

import inspect
import os

import pytest

from skyweave.plans import (catalog_jobs, ingest_jobs, match_jobs, photometry_jobs,
                            publishing, report_jobs, review_jobs, vote_jobs)

PYTHON_ALLOWED = {"approx_top_subjects", "colour_outliers", "predict_candidate_quality"}


def _jobs():
    for module in (catalog_jobs, ingest_jobs, match_jobs, photometry_jobs, publishing, report_jobs, vote_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                yield name, fn


@pytest.mark.parametrize("name,job", sorted(_jobs()), ids=lambda v: v if isinstance(v, str) else "")
def test_plan_shape(spark, data_root, name, job):
    data_dir = os.path.join(data_root, "sf0.001")
    df = job(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [report_jobs.source_label_summary, review_jobs.reviews_as_of_consensus],
                         ids=lambda job: job.__name__)
def test_rows_parsed_from_documents_are_not_broadcast(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
