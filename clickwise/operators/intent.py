"""Per-user intent profiles from bid requests.

A request's requester is the SHA-256 of its e-mail (``uid``) and its category comes from
substring rules on the query. A profile counts a user's requests per category; scores follow
from the counts (see ``clickwise.functions.intent``), so both the final profile (a grouped
count with map-side combining) and the profile each request sees (a running count) are
plain aggregations.

The running count looks only at each user's first hits, up to where the scores reach their cap, so a
very active user's requests never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import intent as fi
from clickwise.sources import requests as rq

HIT_COLUMNS = ["electronics_hits", "automotive_hits", "general_hits"]
PROFILE_COLUMNS = [
    "uid", "requests", *HIT_COLUMNS, "electronics", "automotive", "general", "dominant_category",
]


def valid_requests(raw: DataFrame) -> DataFrame:
    """One row per valid request id, in the ingest layout."""
    return rq.accepted(rq.decode(rq.one_per_request(raw)))


def request_intent(valid: DataFrame) -> DataFrame:
    """Add ``uid`` and ``category`` to valid requests."""
    return valid.withColumn("uid", fi.hash_identity("email")).withColumn(
        "category", fi.classify_intent("query")
    )


def profiles_from_counts(counts: DataFrame) -> DataFrame:
    """Scores and dominant category from ``uid, requests`` and the three hit counts."""
    return counts.select(
        "uid",
        "requests",
        *HIT_COLUMNS,
        *fi.profile_columns(F.col("electronics_hits"), F.col("automotive_hits"), F.col("general_hits")),
    )


def hit_counts(intents: DataFrame) -> DataFrame:
    """Per-uid request and hit counts of requests that carry ``uid`` and ``category``."""
    cat = F.col("category")
    return intents.groupBy("uid").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(cat == "electronics").alias("electronics_hits"),
        F.count_if(cat == "automotive").alias("automotive_hits"),
        F.count_if(cat == "general").alias("general_hits"),
    )


def intent_profiles(intents: DataFrame) -> DataFrame:
    """Final profile per uid over the given requests (order does not matter)."""
    return profiles_from_counts(hit_counts(intents))


def hits_to_cap(category: str) -> int:
    """Requests of a category after which its score no longer changes."""
    return -(-(fi.SCORE_CAP - fi.START_SCORE) // fi.STEPS[category])


def running_hits(intents: DataFrame, order: tuple[str, str] = ("received_at", "request_id")) -> DataFrame:
    """Each request's hit counts over its user's requests up to and including it, up to the cap.

    Scores stop at their cap, so only a user's first few hits of each category matter. They are
    ranked per (uid, category) with a limit that Spark applies before the shuffle, gathered into
    one short list per user and joined back; a request counts those at or before its own place, which
    are all of them for every later request. ``intents`` holds one row per request, copies removed.
    """
    place = F.struct(*order)
    first = Window.partitionBy("uid", "category").orderBy(*order)
    limit = F.create_map(*[x for c in fi.CATEGORIES for x in (F.lit(c), F.lit(hits_to_cap(c)))])
    most = max(hits_to_cap(c) for c in fi.CATEGORIES)
    ranked = (
        intents.select("uid", "category", *order).withColumn("__rank", F.row_number().over(first))
        .filter(F.col("__rank") <= most).filter(F.col("__rank") <= limit[F.col("category")])
    )
    hit = {c: F.when(F.col("category") == c, place) for c in fi.CATEGORIES}
    lists = ranked.groupBy("uid").agg(
        *[F.collect_list(hit[c]).alias(f"__{c}") for c in fi.CATEGORIES], *[F.max(hit[c]).alias(f"__last_{c}") for c in fi.CATEGORIES])
    out = intents.join(lists, "uid")
    for c in fi.CATEGORIES:
        seen = F.when(F.col(f"__last_{c}") <= place, F.size(f"__{c}")).otherwise(F.size(F.filter(f"__{c}", lambda hit: hit <= place)))
        out = out.withColumn(f"{c}_hits", seen.cast("long"))
    return out.drop(*[f"__{p}{c}" for c in fi.CATEGORIES for p in ("", "last_")])


def running_intent_profile(intents: DataFrame) -> DataFrame:
    """The profile each request sees, counting that request and the user's earlier ones."""
    hits = running_hits(intents)
    return hits.select(
        "*",
        *fi.profile_columns(F.col("electronics_hits"), F.col("automotive_hits"), F.col("general_hits")),
    )


DEFAULT_SCORE = 0.005


def profile_lookup(probes: DataFrame, stored: DataFrame, default: float = DEFAULT_SCORE) -> DataFrame:
    """Attach each probe's stored profile scores; unknown users get ``default`` everywhere.

    A left join on uid; a very active uid on the probe side is split by adaptive execution's
    skew-join handling.
    """
    prof = stored.select(
        "uid",
        F.col("electronics").alias("__e"),
        F.col("automotive").alias("__a"),
        F.col("general").alias("__g"),
        F.lit(True).alias("__known"),
    )
    joined = probes.join(prof, "uid", "left")
    return joined.select(
        "request_id",
        "uid",
        F.coalesce("__e", F.lit(default)).alias("electronics"),
        F.coalesce("__a", F.lit(default)).alias("automotive"),
        F.coalesce("__g", F.lit(default)).alias("general"),
        F.coalesce("__known", F.lit(False)).alias("known"),
    )


def merge_hit_counts(stored: DataFrame, batch_intents: DataFrame) -> DataFrame:
    """Stored per-uid counts plus a batch's counts; new uids are inserted."""
    add = hit_counts(batch_intents)
    cols = ["requests", *HIT_COLUMNS]
    both = stored.select("uid", *cols).unionByName(add.select("uid", *cols))
    merged = both.groupBy("uid").agg(*[F.sum(c).alias(c) for c in cols])
    return profiles_from_counts(merged)


def users_by_dominant_category(profiles: DataFrame) -> DataFrame:
    """Users and requests per dominant category, with each category's share of users."""
    per = profiles.groupBy("dominant_category").agg(
        F.count(F.lit(1)).alias("users"), F.sum("requests").alias("requests")
    )
    total = Window.partitionBy()
    return per.withColumn("share_of_users", F.col("users") / F.sum("users").over(total))
