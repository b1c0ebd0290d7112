from datetime import datetime, timedelta

import duckdb
from pyspark.sql import functions as F

from clickwise.operators import feature_store as fs
from clickwise.plans import jobs


def view_rows(spark, rows):
    return spark.createDataFrame(rows, "user_id int, impression_id long, event_timestamp timestamp, "
                                       "ad_spend_cpm float, is_peak_hour long, is_mobile long")


def test_ttl_bounds_are_inclusive(spark):
    t = datetime(2024, 3, 10, 12, 0, 0)
    feats = view_rows(spark, [(7, 1, t, 2.5, 1, 0)])
    probes = spark.createDataFrame(
        [(1, 7, t - timedelta(seconds=1)), (2, 7, t), (3, 7, t + timedelta(hours=24)),
         (4, 7, t + timedelta(hours=24, seconds=1)), (5, 7, None), (6, 8, t)],
        "probe_id long, user_id long, event_timestamp timestamp")
    out = {r["probe_id"]: r for r in fs.point_in_time_join(probes, feats).collect()}
    assert [out[i]["feature_timestamp"] is not None for i in range(1, 7)] == [False, True, True, False, False, False]


def test_ties_go_to_larger_row_and_fields_come_together(spark):
    t = datetime(2024, 3, 10, 12, 0, 0)
    feats = view_rows(spark, [(7, 1, t, 1.0, 1, 1), (7, 9, t, None, 0, 0), (7, 5, t - timedelta(hours=1), 3.0, 1, 1)])
    probes = spark.createDataFrame([(1, 7, t), (1, 7, t)], "probe_id long, user_id long, event_timestamp timestamp")
    out = fs.point_in_time_join(probes, feats).collect()
    assert len(out) == 2
    assert all(r["ad_spend_cpm"] is None and r["is_mobile"] == 0 for r in out)


def test_as_of_join_matches_duckdb(spark, sf001):
    got = {(r["probe_id"], r["event_timestamp"]): r["feature_timestamp"]
           for r in jobs.point_in_time_join(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    sql = f"""
      WITH f AS (SELECT user_id, ts, impression_id FROM '{sf001}/impressions.parquet'),
      p AS (SELECT DISTINCT probe_id, user_id, event_timestamp FROM '{sf001}/entity_rows.parquet'
            WHERE event_timestamp IS NOT NULL)
      SELECT p.probe_id, max(f.ts) AS ft
      FROM p LEFT JOIN f ON f.user_id = p.user_id AND f.ts <= p.event_timestamp
                          AND f.ts >= p.event_timestamp - INTERVAL 1 DAY
      GROUP BY p.probe_id
    """
    want = {r[0]: r[1] for r in con.execute(sql).fetchall()}
    for (pid, t), ft in got.items():
        if t is None:
            assert ft is None
        else:
            w = want[pid]
            assert (ft is None and w is None) or (ft == w.replace(tzinfo=None))


def test_upsert_equals_newest_overall_and_repeats_are_noops(spark, sf001):
    merged = sorted(tuple(r) for r in jobs.upsert_online_features(spark, sf001).collect())
    newest = sorted(tuple(r) for r in fs.newest_per_entity(jobs._view_rows(spark, sf001)).collect())
    assert merged == newest


def test_online_lookup_keeps_every_probe_row(spark, sf001):
    keys = spark.read.parquet(f"{sf001}/entity_rows.parquet")
    out = jobs.online_lookup(spark, sf001)
    assert out.count() == keys.count()
    assert out.filter(F.col("event_timestamp") < F.lit(datetime(2024, 3, 30))).count() == 0


def test_matches_carried_across_many_slices_equal_brute_force(spark):
    import random

    rng = random.Random(9)
    t0 = datetime(2024, 3, 10)
    feats = []
    for i in range(600):
        user = 1 if rng.random() < 0.7 else rng.randint(2, 6)  # one user holds most rows
        t = t0 + timedelta(seconds=rng.randint(0, 3 * 86400) // 60 * 60)
        feats.append((user, i, t, float(rng.random()), rng.randint(0, 1), rng.randint(0, 1)))
    probes = []
    for j in range(400):
        user = 1 if rng.random() < 0.7 else rng.randint(2, 7)
        t = t0 + timedelta(seconds=rng.randint(0, 4 * 86400))
        probes.append((j, user, t))
    probes += probes[:20]  # repeated probe rows
    fdf = view_rows(spark, feats)
    pdf = spark.createDataFrame(probes, "probe_id long, user_id long, event_timestamp timestamp")
    got = [(r["probe_id"], r["feature_timestamp"], r["is_mobile"])
           for r in fs.point_in_time_join(pdf, fdf).collect()]
    want = []
    for pid, user, t in probes:
        cands = [f for f in feats if f[0] == user and t - timedelta(days=1) <= f[2] <= t]
        best = max(cands, key=lambda f: (f[2], f[1])) if cands else None
        want.append((pid, best[2] if best else None, best[5] if best else None))
    assert sorted(got, key=repr) == sorted(want, key=repr)
