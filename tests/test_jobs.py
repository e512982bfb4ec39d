"""End-to-end publishing jobs: snapshots, idempotent reruns."""

from __future__ import annotations

import logging
import os
import tempfile
from tidemark.plans import morning

from table_checks import data_root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_context_reads_the_indicators_once(spark):
    context = morning.context_cache_build(spark, os.path.join(data_root(), "odd"), "2024-12-12")
    # the features were worked out before; no branch of the plan goes over the bar histories again
    assert "InPandas" not in context._jdf.queryExecution().executedPlan().toString() and context.count() > 0
