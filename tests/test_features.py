import duckdb
from pyspark.sql import functions as F

from clickwise.operators import features as fo
from clickwise.plans import jobs


def test_exact_median_matches_duckdb(spark, sf001):
    imp = spark.read.parquet(f"{sf001}/impressions.parquet")
    want = duckdb.connect().execute(f"""SELECT quantile_disc(v, 0.5), count(v) FROM (SELECT CASE WHEN
        isnan(ad_spend_cpm) THEN NULL ELSE ad_spend_cpm END v FROM '{sf001}/impressions.parquet')""").fetchone()
    got = fo.exact_median(imp).first()
    assert (got["median_cpm"], got["n_values"]) == want


def test_exact_median_of_nothing_is_null(spark):
    empty = spark.createDataFrame([(None,), (float("nan"),)], "ad_spend_cpm double")
    r = fo.exact_median(empty).first()
    assert r["median_cpm"] is None and r["n_values"] == 0


def test_approx_median_within_rank_bound(spark, sf001):
    imp = spark.read.parquet(f"{sf001}/impressions.parquet")
    r = fo.approx_median(imp).first()
    vals = fo.cpm_values(imp)
    rank_lo = vals.filter(F.col("v") < r["median_cpm"]).count()
    rank_hi = vals.filter(F.col("v") <= r["median_cpm"]).count()
    n = r["n_values"]
    assert rank_lo - 0.01 * n <= n / 2 <= rank_hi + 0.01 * n


def test_feature_table_shape_and_fill(spark, sf001):
    out = jobs.build_features(spark, sf001)
    assert out.columns == ["user_id", "event_timestamp", "ad_spend_cpm", "historical_user_ctr", "is_peak_hour",
                           "is_mobile", "intent_electronics", "intent_automotive", "is_shopping_site", "is_clicked"]
    imp = spark.read.parquet(f"{sf001}/impressions.parquet")
    assert out.count() == imp.count()
    assert out.filter(F.col("ad_spend_cpm").isNull()).count() == 0
    assert dict(out.dtypes)["user_id"] == "int" and dict(out.dtypes)["is_clicked"] == "int"


def test_missing_input_stops_before_reading(spark, tmp_path):
    import pytest

    from clickwise.plans import batch

    with pytest.raises(FileNotFoundError):
        batch.run_feature_build(spark, str(tmp_path / "absent.parquet"), str(tmp_path / "out"))


def test_exact_median_ranks_only_the_values_around_the_middle(spark, monkeypatch):
    ranked, scan = [], fo.ordered_scan
    monkeypatch.setattr(fo, "ordered_scan", lambda df, *a, **k: ranked.append(df.count()) or scan(df, *a, **k))
    for n in (1, 2, 3, 10, 100_001, 200_000):
        values = spark.range(n).selectExpr("double((id * 7919) % 1000003) AS v")
        wanted = sorted(i * 7919 % 1000003 for i in range(n))[(n - 1) // 2]
        assert fo.exact_lower_median(values).first()[:] == (wanted, n)
    assert max(ranked) <= 1000
