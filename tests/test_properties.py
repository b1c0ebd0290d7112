"""Properties of the plans: sequential semantics under slicing, and no Python in batch plans."""

import random
from datetime import datetime, timedelta

import pytest

from clickwise.functions import intent as fi
from clickwise.operators import intent as it
from clickwise.plans import jobs


def test_running_profile_equals_a_sequential_fold_for_a_hot_user(spark):
    rng = random.Random(5)
    t0 = datetime(2024, 3, 1)
    queries = ["laptop", "car", "weather", "phone", "news"]
    rows = []
    for i in range(3000):
        # One user (made-up address) sends most requests, spread over about two days.
        email = "hot@example.com" if rng.random() < 0.8 else f"u{rng.randint(0, 30)}@example.com"
        t = t0 + timedelta(seconds=rng.randint(0, 48 * 3600))
        rows.append((i, t, t, email, rng.choice(queries)))
    df = spark.createDataFrame(rows, "request_id long, ts timestamp, received_at timestamp, email string, query string")
    got = {r["request_id"]: r for r in it.running_intent_profile(it.request_intent(df)).collect()}
    cat = {"laptop": "electronics", "phone": "electronics", "car": "automotive"}
    hits: dict[str, dict[str, int]] = {}
    for rid, t, _, email, q in sorted(rows, key=lambda r: (r[1], r[0])):
        h = hits.setdefault(email, {c: 0 for c in fi.CATEGORIES})
        h[cat.get(q, "general")] += 1
        r = got[rid]
        scores = [min(1000, 5 + step * h[c]) / 1000 for c, step in (("electronics", 200), ("automotive", 200), ("general", 10))]
        assert [r["electronics"], r["automotive"], r["general"]] == scores


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", [
    "ctr_by_intent_peak", "ctr_by_slice", "feature_view_projection", "running_intent_profile",
    "bid_decisions_fixed_scorer", "point_in_time_join", "online_lookup", "as_of_match_rate",
    "drift_ks", "drift_chi_square", "fixed_scorer_metrics", "users_by_dominant_category",
])
def test_batch_plans_stay_on_the_jvm(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
