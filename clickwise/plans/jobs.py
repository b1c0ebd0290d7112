"""Entry points: one function per job, each taking a session and a folder of input tables.

Inputs are ``<folder>/<table>.parquet``. Jobs that write tables return the table they wrote, read
back; the others return a lazy DataFrame. Tables that outlive a run take a ``workspace``: the same
one again replaces or extends its tables. Without it they go to a fresh folder under the
session's shared checkpoint folder (or ``root`` when given).
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions import bidding as fb
from clickwise.functions.features import LABEL, MODEL_INPUTS
from clickwise.functions.timecols import utc_date
from clickwise.operators import auctions as au
from clickwise.operators import bidding as bd
from clickwise.operators import drift as dr
from clickwise.operators import feature_store as fs
from clickwise.operators import features as fo
from clickwise.operators import intent as it
from clickwise.operators import metrics as mt
from clickwise.operators import model as md
from clickwise.operators import runs as rn
from clickwise.operators.ordered import materialize
from clickwise.operators.summaries import compare_stretches
from clickwise.plans import batch
from clickwise.sources import requests as rq
from clickwise.sources.tables import path_exists, read_named, table_path
from clickwise.workspace import Workspace, tracking_root

log = logging.getLogger(__name__)

# The month of data is split at this instant into a first and second half.
MID_MONTH = datetime(2024, 3, 16, tzinfo=timezone.utc)
# The online feature table is materialised as of the end of the data.
END_OF_DATA = datetime(2024, 3, 31, tzinfo=timezone.utc)
# Multiplier of the drift monitor's self-check.
CPM_SHIFT = 5.0


def _ws(spark: SparkSession, name: str, root: str | None) -> Workspace:
    return Workspace.fresh(spark, name, root)


# ---------------------------------------------------------------- features


def build_features(spark: SparkSession, data_dir: str, root: str | None = None,
                   workspace: Workspace | None = None) -> DataFrame:
    """Build the feature table from impressions, replace it in the workspace, read it back."""
    out = (workspace or _ws(spark, "build_features", root)).path("features")
    result = batch.run_feature_build(spark, table_path(data_dir, "impressions"), out)
    log.info("wrote %d feature rows to %s", result.rows_written, result.path)
    return spark.read.parquet(result.path)


def refresh_feature_table(spark: SparkSession, data_dir: str, root: str | None = None, cutoff: datetime = MID_MONTH,
                          workspace: Workspace | None = None) -> DataFrame:
    """Keep the feature table current in one place: load what was logged before ``cutoff``, then the rest."""
    folder = (workspace or _ws(spark, "feature_table", root)).root
    raw = read_named(spark, data_dir, "impressions")
    early = F.col("logged_at") < F.lit(cutoff)
    for name, rows in (("first", raw.filter(early)), ("second", raw.filter(~early))):
        log.info("%s load: wrote %d feature rows", name, batch.load_features(rows, name, folder).rows_written)
    like = raw.select("impression_id", utc_date("ts").alias("day"), *fo.feature_expressions(None))
    return spark.read.schema(like.schema).parquet(f"{folder}/features").select(like.columns)


def user_click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.user_click_history(read_named(spark, data_dir, "impressions"))


def feature_build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.feature_build_summary(read_named(spark, data_dir, "impressions"))


def median_cpm_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.approx_median(read_named(spark, data_dir, "impressions"))


def median_cpm_by_load(spark: SparkSession, data_dir: str, root: str | None = None,
                       workspace: Workspace | None = None) -> DataFrame:
    """The median CPM after each day of logged impressions, from a stored sketch of the days before."""
    return batch.load_medians(read_named(spark, data_dir, "impressions"), (workspace or _ws(spark, "medians", root)).root)


def median_cpm_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.exact_median(read_named(spark, data_dir, "impressions"))


def ctr_by_intent_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.ctr_by_intent_peak(read_named(spark, data_dir, "impressions"))


def ctr_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.ctr_by_slice(read_named(spark, data_dir, "impressions"))


def ctr_by_dimensions(spark: SparkSession, data_dir: str,
                      dimensions: tuple[str, ...] = ("segment", "device_type", "site_category")) -> DataFrame:
    """Click-through rate by every subset of the named columns, with subtotals and the overall rate."""
    return fo.ctr_by_dimensions(read_named(spark, data_dir, "impressions"), list(dimensions))


def ctr_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.ctr_by_hour_of_day(read_named(spark, data_dir, "impressions"))


def peak_cpm_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.peak_cpm_pricing(read_named(spark, data_dir, "impressions"))


def _feature_rows(spark: SparkSession, data_dir: str, exact: bool = False,
                  keep: tuple[str, ...] = ("impression_id",)) -> DataFrame:
    return fo.feature_rows(read_named(spark, data_dir, "impressions"), exact=exact, keep=keep).rows


def model_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.model_input_table(_feature_rows(spark, data_dir, keep=()))


def _view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.feature_view_rows(_feature_rows(spark, data_dir))


def feature_view_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _view_rows(spark, data_dir).drop("impression_id")


# ---------------------------------------------------------------- requests and intent


def _raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "bid_requests")


def _intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests, one per id, with uid and category."""
    return it.request_intent(it.valid_requests(_raw_requests(spark, data_dir)))


def _running(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running profile of every valid request (copies of a request counted once).

    Counting reads the requests twice, so they are decoded first and written once.
    """
    return it.running_intent_profile(materialize(_intents(spark, data_dir).drop("email", "query", "site")))


def ingest_bid_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    result = batch.run_request_ingest(_raw_requests(spark, data_dir), _ws(spark, "ingest", root))
    return spark.read.parquet(result.accepted_path)


def rejected_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    result = batch.run_request_ingest(_raw_requests(spark, data_dir), _ws(spark, "ingest", root))
    return spark.read.parquet(result.rejected_path)


def ingest_request_files(spark: SparkSession, path: str, root: str | None = None,
                         workspace: Workspace | None = None) -> DataFrame:
    """Read bid requests from JSON lines in folders ``day=<date>`` under ``path``; keep the rest with their file."""
    ws = workspace or _ws(spark, "request_files", root)
    batch.ingest_lines(rq.read_lines(spark, path), "all", ws)
    return batch.ingested_lines(spark, ws)


def request_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intents(spark, data_dir).select("request_id", "uid", "category")


def intent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.intent_profiles(_intents(spark, data_dir))


def running_intent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _running(spark, data_dir).select(
        "request_id", "uid", "category", "electronics", "automotive", "general", "dominant_category"
    )


def profile_lookup(spark: SparkSession, data_dir: str, cutoff: datetime = MID_MONTH) -> DataFrame:
    intents = _intents(spark, data_dir)
    stored = it.intent_profiles(intents.filter(F.col("received_at") < F.lit(cutoff)))
    probes = intents.filter(F.col("received_at") >= F.lit(cutoff))
    return it.profile_lookup(probes, stored)


def users_by_dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.users_by_dominant_category(intent_profiles(spark, data_dir))


def merge_intent_profiles(spark: SparkSession, data_dir: str, root: str | None = None,
                          cutoff: datetime = MID_MONTH) -> DataFrame:
    """Store profiles of the first half, merge the second half in, then merge it once more
    (a no-op, as the batch id is already recorded)."""
    folder = _ws(spark, "profiles", root).root
    intents = _intents(spark, data_dir)
    first = intents.filter(F.col("received_at") < F.lit(cutoff))
    second = intents.filter(F.col("received_at") >= F.lit(cutoff))
    batch.merge_profiles(first, f"before {cutoff.isoformat()}", folder)
    batch.merge_profiles(second, f"from {cutoff.isoformat()}", folder)
    return batch.merge_profiles(second, f"from {cutoff.isoformat()}", folder)


def _serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.serving_features(_running(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _serving(spark, data_dir).select(
        "request_id", F.col("dominant_category").alias("category"), *MODEL_INPUTS
    )


def _fixed_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.bid_decisions(_serving(spark, data_dir))


def bid_decisions_fixed_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fixed_decisions(spark, data_dir).select(*bd.DECISION_COLUMNS)


def auction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.auction_summary(_fixed_decisions(spark, data_dir))


def bid_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.bid_rate_by_category(_fixed_decisions(spark, data_dir))


def bid_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.bid_rate_by_day(_fixed_decisions(spark, data_dir))


def recent_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.recent_decisions(_fixed_decisions(spark, data_dir))


def recent_decisions_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.recent_decisions_display(recent_decisions(spark, data_dir))


def bid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.bid_prices(_fixed_decisions(spark, data_dir))


def settle_auctions(spark: SparkSession, data_dir: str, root: str | None = None,
                    workspace: Workspace | None = None) -> DataFrame:
    """Settle every bid against the exchange's reports and save the outcomes."""
    decisions = _fixed_decisions(spark, data_dir).filter("bid")
    bids = decisions.select("request_id", "received_at", fb.bid_price("floor_price", "bid").alias("price"))
    settled = au.settle_bids(bids, read_named(spark, data_dir, "auction_results"))
    return batch.save_report(settled, (workspace or _ws(spark, "settled", root)).path("bids"))


def win_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.win_rate_by_day(settle_auctions(spark, data_dir))


# ---------------------------------------------------------------- feature store


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = read_named(spark, data_dir, "entity_rows")
    return fs.point_in_time_join(probes, _view_rows(spark, data_dir))


def latest_features(spark: SparkSession, data_dir: str, root: str | None = None,
                    as_of: datetime = END_OF_DATA, workspace: Workspace | None = None) -> DataFrame:
    path = (workspace or _ws(spark, "online", root)).path("online_features")
    return batch.materialize_online(_view_rows(spark, data_dir), as_of, path)


def upsert_online_features(spark: SparkSession, data_dir: str, root: str | None = None,
                           cutoff: datetime = MID_MONTH) -> DataFrame:
    """Store the newest row per user before ``cutoff``, merge the rest in, merge it again."""
    folder = _ws(spark, "online_upsert", root).root
    rows = _view_rows(spark, data_dir)
    batch.upsert_online(rows.filter(F.col("event_timestamp") < F.lit(cutoff)), folder)
    later = rows.filter(F.col("event_timestamp") >= F.lit(cutoff))
    batch.upsert_online(later, folder)
    return batch.upsert_online(later, folder)


def online_lookup(spark: SparkSession, data_dir: str, as_of: datetime = END_OF_DATA) -> DataFrame:
    keys = read_named(spark, data_dir, "entity_rows")
    return fs.online_lookup(keys, fs.latest_features(_view_rows(spark, data_dir), as_of))


def as_of_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.as_of_match_rate(point_in_time_join(spark, data_dir))


# ---------------------------------------------------------------- runs and metrics


def latest_finished_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.latest_finished_run(read_named(spark, data_dir, "experiments"),
                                  read_named(spark, data_dir, "model_runs"))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.run_history(read_named(spark, data_dir, "experiments"),
                          read_named(spark, data_dir, "model_runs"))


def fixed_scorer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.fixed_scorer_metrics(read_named(spark, data_dir, "impressions"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.train_test_split(read_named(spark, data_dir, "impressions"))


def sample_half(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.sample_fraction(read_named(spark, data_dir, "impressions"), "impression_id", 0.5, 42)


# ---------------------------------------------------------------- drift


def _drift_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with the exact-median fill and the source time."""
    return _feature_rows(spark, data_dir, exact=True, keep=("ts",))


def _halves(spark: SparkSession, data_dir: str, cutoff: datetime = MID_MONTH) -> tuple[DataFrame, DataFrame]:
    rows = _drift_rows(spark, data_dir)
    return rows.filter(F.col("ts") < F.lit(cutoff)), rows.filter(F.col("ts") >= F.lit(cutoff))


def _report_path(spark: SparkSession, name: str, root: str | None) -> str:
    return _ws(spark, name, root).path("report")


def drift_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    ref, cur = _halves(spark, data_dir)
    return batch.save_report(dr.drift_report(ref, cur), _report_path(spark, "drift_report", root))


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _halves(spark, data_dir)
    return dr.drift_summary(dr.drift_report(ref, cur))


def _continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _halves(spark, data_dir)
    return dr.continuous_scores(dr.long_values(ref, dr.DRIFT_COLUMNS).drop("grp"),
                                dr.long_values(cur, dr.DRIFT_COLUMNS))


def _discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _halves(spark, data_dir)
    return dr.discrete_scores(dr.long_values(ref, dr.DISCRETE_FLAG_COLUMNS).drop("grp"),
                              dr.long_values(cur, dr.DISCRETE_FLAG_COLUMNS))


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _continuous(spark, data_dir).select("feature", "n_reference", "n_current", "statistic", "p_value")


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    return _continuous(spark, data_dir).select("feature", "distance", "normalized")


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    return _discrete(spark, data_dir).select("feature", F.col("js_distance").alias("distance"))


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return _discrete(spark, data_dir).select(
        "feature", F.col("chi_statistic").alias("statistic"), "dof", F.col("chi_p_value").alias("p_value")
    )


def monitor_cpm_shift_drift(spark: SparkSession, data_dir: str, root: str | None = None,
                            factor: float = CPM_SHIFT) -> DataFrame:
    """One half sample against itself with CPM multiplied: only CPM should drift."""
    rows = _feature_rows(spark, data_dir)
    sample = mt.sample_fraction(rows, "impression_id", 0.5, 42)
    shifted = sample.withColumn("ad_spend_cpm", F.col("ad_spend_cpm") * F.lit(factor))
    report = dr.drift_report(sample, shifted)
    return batch.save_report(report, _report_path(spark, "monitor", root))


def _traffic(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _drift_rows(spark, data_dir), _serving(spark, data_dir)


def bid_traffic_drift(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    ref, cur = _traffic(spark, data_dir)
    report = dr.drift_report(ref, cur, MODEL_INPUTS)
    return batch.save_report(report, _report_path(spark, "bid_traffic_drift", root))


def drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _traffic(spark, data_dir)
    return dr.drift_by_group(ref, cur, utc_date("ts"), "day", MODEL_INPUTS)


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _drift_rows(spark, data_dir)
    return dr.drift_by_group(rows, rows, utc_date("ts"), "day", dr.DRIFT_COLUMNS)


def drift_by_segment(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each raw audience segment against the whole month; rows without a segment are one too."""
    rows = _feature_rows(spark, data_dir, exact=True, keep=("segment",))
    # Unlike a plain NULL, a struct that holds one equals itself in joins.
    report = dr.drift_by_group(rows, rows, F.struct("segment"), "of", dr.DRIFT_COLUMNS)
    return batch.save_report(report.select("of.segment", *report.columns[1:]), _report_path(spark, "drift_by_segment", root))


def screen_impression_loads(spark: SparkSession, data_dir: str, root: str | None = None,
                            workspace: Workspace | None = None) -> DataFrame:
    """Compare each newly logged day of raw impressions with the week before it."""
    return batch.screen_loads(read_named(spark, data_dir, "impressions"), (workspace or _ws(spark, "screening", root)).root)


def drift_by_window(spark: SparkSession, data_dir: str, root: str | None = None, length: int = 7, before: int = 7,
                    workspace: Workspace | None = None) -> DataFrame:
    """Drift of every ``length`` days of logged impressions, overlapping, against the ``before`` days ahead of them."""
    folder = (workspace or _ws(spark, "screening", root)).root
    summaries = batch.summarize_loads(read_named(spark, data_dir, "impressions"), folder)
    return compare_stretches(summaries, batch.SCREENED_CONTINUOUS, batch.SCREENED_TEXTS, length, before).withColumnRenamed("day", "last_day")


# ---------------------------------------------------------------- model


def _store(spark: SparkSession, root: str | None = None) -> md.TrackingStore:
    return md.TrackingStore(spark, tracking_root(spark, root))


def _train(spark: SparkSession, data_dir: str, root: str | None = None,
           params: md.TrainParams = md.TrainParams()) -> md.TrainResult:
    rows = _feature_rows(spark, data_dir)
    source = table_path(data_dir, "impressions")
    return md.train_and_evaluate(rows, _store(spark, root), split_key=["impression_id"], params=params, source=source)


def train_and_evaluate(spark: SparkSession, data_dir: str, root: str | None = None,
                       params: md.TrainParams = md.TrainParams()) -> DataFrame:
    return _train(spark, data_dir, root, params).metrics


def train_calibrated_model(spark: SparkSession, data_dir: str, root: str | None = None,
                           params: md.TrainParams = md.TrainParams(isotonic=True)) -> DataFrame:
    """Train the click model with isotonic calibration and compare its probabilities with the held-out click rates.

    The run belongs to an experiment of its own; the bidder keeps its model until that one is chosen.
    """
    rows = _feature_rows(spark, data_dir)
    trained = md.train_and_evaluate(rows, _store(spark, root), ["impression_id"], params, "click_rate_calibrated",
                                    source=table_path(data_dir, "impressions"))
    side = mt.split_label(F.col("impression_id"), params.test_size, params.seed)
    test = rows.filter(F.col(LABEL).isNotNull() & (side == "test"))
    return mt.band_table(md.predict(trained.model, test, keep=[LABEL]).withColumnRenamed(LABEL, "label"))


#: Tree settings worth comparing, by name.
SETTINGS = {
    "reference": md.TrainParams(),
    "shallow": md.TrainParams(max_depth=3),
    "quick": md.TrainParams(learning_rate=0.3, n_estimators=30),
}


def compare_training_settings(spark: SparkSession, data_dir: str, root: str | None = None, test_size: float = 0.2,
                              seed: int = 42, settings: dict[str, md.TrainParams] = SETTINGS) -> DataFrame:
    """Train under every setting on the same split, record the runs and mark the best by ROC-AUC."""
    same = {name: replace(p, test_size=test_size, seed=seed) for name, p in settings.items()}
    return md.compare_settings(_feature_rows(spark, data_dir), _store(spark, root), same, ["impression_id"],
                               source=table_path(data_dir, "impressions"))


def ensure_click_model(spark: SparkSession, data_dir: str, root: str | None = None):
    """The serving model trained on this folder's impressions, training one if none exists."""
    store = _store(spark, root)
    source = table_path(data_dir, "impressions")
    if store.serving_run(source=source) is None:
        _train(spark, data_dir, root)
    return store.load_serving_model(source=source)


def predict_clicks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    _, model = ensure_click_model(spark, data_dir, root)
    return md.predict(model, _feature_rows(spark, data_dir), keep=["impression_id"])


def evaluate_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    _, model = ensure_click_model(spark, data_dir, root)
    rows = _feature_rows(spark, data_dir).filter(F.col(LABEL).isNotNull())
    test = rows.filter(mt.split_label(F.col("impression_id")) == "test")
    scored = md.predict(model, test, keep=[LABEL]).withColumnRenamed(LABEL, "label")
    return mt.binary_metrics(scored).select(
        F.col("row_count").alias("test_rows"), "accuracy", "roc_auc", "log_loss", "precision", "recall", "f1"
    )


def click_model_calibration(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Mean predicted click probability against the click rate per score decile of the
    held-out rows: how well the model's scores can be read as probabilities."""
    _, model = ensure_click_model(spark, data_dir, root)
    rows = _feature_rows(spark, data_dir).filter(F.col(LABEL).isNotNull())
    test = rows.filter(mt.split_label(F.col("impression_id")) == "test")
    scored = md.predict(model, test, keep=[LABEL]).withColumnRenamed(LABEL, "label")
    return mt.calibration_table(scored)


def bid_threshold_tradeoff(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What each bid threshold would buy of the held-out impressions, to choose the cut-off."""
    _, model = ensure_click_model(spark, data_dir, root)
    rows = _feature_rows(spark, data_dir).filter(F.col(LABEL).isNotNull())
    test = rows.filter(mt.split_label(F.col("impression_id")) == "test")
    return au.threshold_tradeoff(md.predict(model, test, keep=[LABEL, "ad_spend_cpm"]).withColumnRenamed(LABEL, "label"))


def model_decay_by_day(spark: SparkSession, data_dir: str, root: str | None = None, cutoff: datetime = MID_MONTH,
                       params: md.TrainParams = md.TrainParams()) -> DataFrame:
    """Train on impressions shown before ``cutoff`` and measure each later day, to see when to retrain."""
    labelled = read_named(spark, data_dir, "impressions").filter(F.col(LABEL).isNotNull())
    early = F.col("ts") < F.lit(cutoff)
    train = fo.feature_rows(labelled.filter(early), keep=())
    later = labelled.filter(~early).select(utc_date("ts").alias("day"), *fo.feature_expressions(train.fill_cpm))
    model = md.fit(train.rows, _ws(spark, "model_decay", root).path("model"), params)
    scored = md.predict(model, later, keep=["day", LABEL]).withColumnRenamed(LABEL, "label")
    return mt.metrics_by_day(materialize(scored))


def score_bids(spark: SparkSession, data_dir: str, root: str | None = None,
               workspace: Workspace | None = None) -> DataFrame:
    """The whole bidder with the trained model: quarantine, score, append decisions.

    Fails if no finished run was trained on this folder's impressions.
    """
    return run_scored_bidder(spark, _raw_requests(spark, data_dir), table_path(data_dir, "impressions"),
                             workspace or _ws(spark, "score_bids", root), root)


def run_scored_bidder(spark: SparkSession, raw: DataFrame, source: str | None, ws: Workspace,
                      root: str | None = None) -> DataFrame:
    """Load the serving model once (refusing without one), quarantine invalid requests and
    append one decision per valid request to the decisions table. Requests that are in a table
    already are not added again, so a run can be repeated."""
    _, model = _store(spark, root).load_serving_model(source=source)
    decoded = materialize(rq.decode(rq.one_per_request(raw)))  # read for the quarantine and twice for the profiles
    running = it.running_intent_profile(it.request_intent(rq.accepted(decoded)))
    scorer = bd.model_scorer(model, cases=bd.serving_cases(spark))
    decisions = bd.bid_decisions(bd.serving_features(running), scorer).select(*bd.DECISION_COLUMNS)
    for rows, table in ((rq.rejected(decoded), "quarantine"), (decisions, "decisions")):
        path = ws.path(table)
        if path_exists(spark, path):
            rows = rows.join(spark.read.parquet(path).select("request_id"), "request_id", "left_anti").select(rows.columns)
        rows.write.mode("append").parquet(path)
    return spark.read.parquet(ws.path("decisions"))


def offline_training_run(spark: SparkSession, data_dir: str, root: str | None = None,
                         params: md.TrainParams = md.TrainParams(), workspace: Workspace | None = None) -> DataFrame:
    """Build and write the feature table, then train on the written table and record the run.

    A failing feature build raises before any training starts.
    """
    ws = workspace or _ws(spark, "offline", root)
    built = batch.run_feature_build(spark, table_path(data_dir, "impressions"), ws.path("features"))
    features = spark.read.parquet(built.path)
    result = md.train_and_evaluate(features, _store(spark, root), params=params, source=built.path)
    return result.metrics
