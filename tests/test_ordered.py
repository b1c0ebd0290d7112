import random

from pyspark.sql import functions as F

from clickwise.operators.ordered import ordered_scan


def test_prefix_sums_lasts_and_nexts_match_a_sequential_scan(spark):
    rng = random.Random(7)
    rows = []
    for key in ("a", "b", "c"):
        for i in range(400):
            v = float(rng.randint(0, 60))  # many ties
            rows.append((key, i, v, rng.randint(1, 5), rng.choice([None, float(i)])))
    df = spark.createDataFrame(rows, "k string, id long, v double, w long, tag double")
    out = ordered_scan(df, ["k"], F.col("v"), buckets=16,
                       sums={"cum": F.col("w")}, lasts={"last_tag": F.col("tag")}).collect()
    for r in out:
        same_key = [x for x in rows if x[0] == r["k"]]
        assert r["cum"] == sum(x[3] for x in same_key if x[2] <= r["v"])
        tagged = [x for x in same_key if x[2] <= r["v"] and x[4] is not None]
        if not tagged:
            assert r["last_tag"] is None
        else:
            best_v = max(x[2] for x in tagged)
            assert r["last_tag"] in {x[4] for x in tagged if x[2] == best_v}


def test_next_value_crosses_buckets(spark):
    vals = list(range(0, 300, 3))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    out = {r["v"]: r["nxt"] for r in ordered_scan(df, [], F.col("v"), buckets=8, nexts={"nxt": F.col("v")}).collect()}
    for i, v in enumerate(vals):
        assert out[float(v)] == (float(vals[i + 1]) if i + 1 < len(vals) else None)


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 97).cast("double").alias("v"), F.lit(1).alias("w"))
    a = sorted(ordered_scan(df.repartition(1), [], F.col("v"), sums={"c": F.col("w")}).collect())
    b = sorted(ordered_scan(df.repartition(13), [], F.col("v"), sums={"c": F.col("w")}, buckets=5).collect())
    assert a == b


def test_null_keys_form_their_own_group(spark):
    rows = [(None, float(v), 1) for v in range(5)] + [("a", float(v), 2) for v in range(3)]
    df = spark.createDataFrame(rows, "k string, v double, w long")
    out = sorted((r["k"] or "", r["v"], r["cum"]) for r in ordered_scan(df, ["k"], F.col("v"),
                                                                      sums={"cum": F.col("w")}).collect())
    assert out == sorted([("", float(v), v + 1) for v in range(5)] + [("a", float(v), 2 * (v + 1)) for v in range(3)])


def test_over_a_thousand_ranges_of_one_key(spark):
    df = spark.range(4000).select(F.lit("hot").alias("k"), F.col("id").cast("double").alias("v"))
    out = ordered_scan(df, ["k"], F.col("v"), sums={"cum": F.lit(1)}, buckets=1100)
    assert out.filter("cum <> v + 1").count() == 0
