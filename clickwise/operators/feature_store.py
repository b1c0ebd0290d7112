"""Per-user feature views: point-in-time retrieval, the online table and lookups.

A ``FeatureView`` names an entity key, an event-time column, a time-to-live and typed
fields over a feature table. Historical retrieval is an as-of join with the TTL; the online
table keeps each entity's newest row.

The as-of join never pairs a probe with every feature row of its user. Feature rows and
probes are put in one frame, ordered by time within (user, hour slice), and a running
"last feature row so far" is read at each probe, with earlier slices' last rows carried in
from a small per-slice summary. So the work grows linearly and a very active user is
spread over many slices.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.timecols import seconds_between


@dataclass(frozen=True)
class FeatureView:
    """A declared feature view: entity key, event time, time-to-live and typed fields."""

    name: str
    entity: str
    timestamp: str
    ttl: timedelta
    fields: dict[str, str] = field(default_factory=dict)
    row_id: str = "impression_id"

    def project(self, rows: DataFrame, entity_type: str = "int") -> DataFrame:
        """The view's columns (with the row id) over a feature table."""
        return rows.select(
            F.col(self.entity).cast(entity_type).alias(self.entity),
            F.col(self.row_id),
            F.col(self.timestamp),
            *[F.col(name).cast(dtype).alias(name) for name, dtype in self.fields.items()],
        )

    @property
    def ttl_seconds(self) -> int:
        return int(self.ttl.total_seconds())


# The per-user click feature view: CPM in single precision, two flags as 64-bit integers,
# keyed by user and the impression time, valid for one day.
USER_FEATURES = FeatureView(
    name="user_click_features",
    entity="user_id",
    timestamp="event_timestamp",
    ttl=timedelta(days=1),
    fields={"ad_spend_cpm": "float", "is_peak_hour": "bigint", "is_mobile": "bigint"},
)


def feature_view_rows(features_with_id: DataFrame, view: FeatureView = USER_FEATURES) -> DataFrame:
    """The view's rows over feature-table rows that carry their source ``impression_id``."""
    return view.project(features_with_id)




def point_in_time_join(probes: DataFrame, view_rows: DataFrame, view: FeatureView = USER_FEATURES,
                       probe_time: str = "event_timestamp") -> DataFrame:
    """Give each probe row the newest view row of its entity within ``[t - ttl, t]``.

    Ties on time go to the larger row id. All fields come from that one row, NULLs included.
    Probes with no match, or a NULL time, get NULL fields. Probe rows are kept as they are,
    repeats included.

    Feature rows are first reduced to one per (entity, time), keeping the larger row id,
    and repeated probes to one row with a count; both are map-side-combining aggregates, so
    copies never pile up in one task. The merged rows are then scanned in time order within ranges
    of about equal size, carrying the last feature row of earlier ranges from a small summary. Repeated probes get their answer back through a join, which adaptive
    execution splits when one probe is repeated very often.
    """
    from clickwise.operators.ordered import ordered_scan

    ttl_s = view.ttl_seconds
    names = list(view.fields)
    key, t = view.entity, view.timestamp
    feature = F.struct(F.col(t).alias("feature_timestamp"), *[F.col(n) for n in names])
    feats = (
        view_rows.filter(F.col(t).isNotNull())
        .groupBy(F.col(key).cast("long").alias("__key"), F.col(t).alias("__t"))
        .agg(F.max_by(feature, F.col(view.row_id)).alias("__f"))
    )
    probe_cols = probes.columns
    timed = probes.filter(F.col(probe_time).isNotNull())
    untimed = probes.filter(F.col(probe_time).isNull())
    distinct_probes = timed.groupBy(*probe_cols).agg(F.count(F.lit(1)).alias("__copies")).drop("__copies")
    prb = distinct_probes.select(
        F.col(key).cast("long").alias("__key"),
        F.col(probe_time).alias("__t"),
        F.lit(None).cast(feats.schema["__f"].dataType).alias("__f"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("__p"),
    )
    both = feats.withColumn("__p", F.lit(None).cast(prb.schema["__p"].dataType)).unionByName(prb)
    # Features sort before probes at the same instant, so a row at exactly t matches.
    order = F.unix_micros("__t").cast("double") * F.lit(2.0) + F.col("__p").isNotNull().cast("double")
    scanned = ordered_scan(
        both, ["__key"], order, lasts={"__m": F.col("__f")},
    ).filter(F.col("__p").isNotNull())
    in_ttl = F.col("__m.feature_timestamp") >= F.col("__t") - F.expr(f"INTERVAL {ttl_s} SECONDS")
    answers = scanned.select(
        *[F.col(f"__p.{c}").alias(c) for c in probe_cols],
        F.when(in_ttl, F.col("__m")).alias("__m"),
    )
    fields = [F.col("__m.feature_timestamp").alias("feature_timestamp")] + [
        F.col(f"__m.{n}").alias(n) for n in names
    ]
    matched = timed.join(answers.select(*probe_cols, *fields), probe_cols, "inner")
    out = matched.select(*probe_cols, "feature_timestamp", *names)
    empty = untimed.select(
        *probe_cols,
        F.lit(None).cast("timestamp").alias("feature_timestamp"),
        *[F.lit(None).cast(view.fields[n]).alias(n) for n in names],
    )
    return out.unionByName(empty)


def newest_per_entity(view_rows: DataFrame, view: FeatureView = USER_FEATURES,
                      since: datetime | None = None, until: datetime | None = None) -> DataFrame:
    """Each entity's newest row (latest time, then larger row id) within optional bounds.

    A grouped ``max_by`` rather than a ranking window: it combines map-side, so a very
    active entity costs no more than any other.
    """
    t = F.col(view.timestamp)
    rows = view_rows
    if since is not None:
        rows = rows.filter(t >= F.lit(since))
    if until is not None:
        rows = rows.filter(t <= F.lit(until))
    cols = [view.row_id, view.timestamp, *view.fields]
    newest = rows.groupBy(view.entity).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(t, F.col(view.row_id))).alias("__r")
    )
    return newest.select(view.entity, *[F.col(f"__r.{c}").alias(c) for c in cols])


def latest_features(view_rows: DataFrame, as_of: datetime, view: FeatureView = USER_FEATURES) -> DataFrame:
    """The online table as of ``as_of``: newest row per entity within the TTL."""
    return newest_per_entity(view_rows, view, since=as_of - view.ttl, until=as_of)


def upsert_newest(stored: DataFrame, batch_rows: DataFrame, view: FeatureView = USER_FEATURES) -> DataFrame:
    """Merge a batch into a stored online table, keeping the newest row per entity.

    Taking the newest of the union is idempotent, so applying a batch twice changes nothing.
    """
    cols = [view.entity, view.row_id, view.timestamp, *view.fields]
    return newest_per_entity(stored.select(*cols).unionByName(batch_rows.select(*cols)), view)


def online_lookup(keys: DataFrame, online: DataFrame, view: FeatureView = USER_FEATURES) -> DataFrame:
    """Attach each key row's online features (NULL when the entity has none); rows kept as is."""
    table = online.select(
        F.col(view.entity).cast("long").alias("__key"),
        F.col(view.timestamp).alias("__ts"),
        *[F.col(n).alias(f"__{n}") for n in view.fields],
    )
    joined = keys.join(table, F.col(view.entity).cast("long") == F.col("__key"), "left")
    return joined.select(
        "probe_id",
        F.col(view.entity),
        F.col("__ts").alias(view.timestamp),
        *[F.col(f"__{n}").alias(n) for n in view.fields],
    )


def as_of_match_rate(joined: DataFrame, anonymous_user: int = 100000) -> DataFrame:
    """Share of probes with in-TTL features, overall and for the shared anonymous user."""
    groups = F.filter(
        F.array(F.lit("all"), F.when(F.col("user_id") == anonymous_user, F.lit("anonymous"))),
        lambda g: g.isNotNull(),
    )
    matched = F.col("feature_timestamp").isNotNull()
    age: Column = seconds_between("event_timestamp", "feature_timestamp")
    return (
        joined.select(F.explode(groups).alias("probe_group"), matched.alias("__m"), age.alias("__age"))
        .groupBy("probe_group")
        .agg(
            F.count(F.lit(1)).alias("probes"),
            F.count_if("__m").alias("matched"),
            F.avg(F.when(F.col("__m"), F.col("__age"))).alias("mean_age_s"),
        )
        .select("probe_group", "probes", "matched", (F.col("matched") / F.col("probes")).alias("match_rate"),
                "mean_age_s")
    )
