import math
import random


def test_half_sample_bounds(spark, sf001):
    from clickwise.plans import jobs

    n = spark.read.parquet(f"{sf001}/impressions.parquet").count()
    k = jobs.sample_half(spark, sf001).count()
    assert abs(k - n / 2) <= 4 * math.sqrt(0.25 * n)
