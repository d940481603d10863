"""Entry points: one job per query, each taking (spark, feed_dir).

``feed_dir`` is a folder of raw feeds (see ``arrears.sources.feeds``). Jobs
that only transform feeds return lazy DataFrames over them. Jobs on the task
mart read the base workspace of the folder (warehouse and reporting-date
snapshot, built once per folder and session). Jobs that write work in a
fresh workspace and return what they stored, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.rules import amount_band, source_points
from arrears.operators import allocation as A
from arrears.operators import calibration as CA
from arrears.operators import dimensions as D
from arrears.operators import facts as FA
from arrears.operators import forecasts as FO
from arrears.operators import links as LI
from arrears.operators import month_ends as ME
from arrears.operators import reconciliation as RC
from arrears.operators import reports as R
from arrears.operators import settlement as SE
from arrears.operators import status as ST
from arrears.operators import tasks as T
from arrears.operators import whatif as W
from arrears.operators.cleansing import canonicalize_branches as _canonicalize_branches
from arrears.operators.cleansing import standardize_dates as _standardize_dates
from arrears.operators.contacts import alternate_contacts as _alternate_contacts
from arrears.operators.quality import validate_feeds as _validate_feeds
from arrears.operators.scoring import NORMALISED, minmax_normalize as _minmax
from arrears.operators.scoring import priority_rank as _priority_rank
from arrears.operators.scoring import risk_scores as _risk_scores
from arrears.plans import mart_jobs as M
from arrears.plans.warehouse_jobs import build_warehouse as _build_warehouse
from arrears.plans.warehouse_jobs import load_audit as _load_audit
from arrears.plans.workspace import BASE_LOAD_TIME, base_workspace, fresh_workspace, load_folder
from arrears.session import apply_sql_settings, new_run_folder, staged
from arrears.sources.feeds import Feeds, customer_feeds
from arrears.sources.warehouse import FACT, Warehouse

AS_OF = S.AS_OF
# Weights used by the what-if jobs when run without arguments: the balance
# band weight raised from 10 to 30, every other weight at its default.
WHATIF_WEIGHTS = {"delta": 30.0}
MIGRATION_FROM = dt.date(2024, 11, 30)
BACKFILL_START = dt.date(2024, 12, 1)
BACKFILL_END = dt.date(2024, 12, 31)
# Month-ends on whose tasks weights are learned and tested.
CALIBRATION = {"fit": dt.date(2024, 10, 31), "test": dt.date(2024, 11, 30)}
MONTHS = ME.month_ends(dt.date(2023, 12, 31), AS_OF)


def _feeds(spark: SparkSession, feed_dir: str) -> Feeds:
    apply_sql_settings(spark)
    return Feeds(spark, feed_dir)


# ---------------------------------------------------------------------------
# Cleansing and feed reads
# ---------------------------------------------------------------------------

def standardize_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct raw date text of the loan and card feeds with its parsed date."""
    return _standardize_dates(_feeds(spark, feed_dir))


def canonicalize_branches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct raw branch code with its clean code and branch id."""
    return _canonicalize_branches(_feeds(spark, feed_dir))


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Both customer feeds in one typed shape."""
    return customer_feeds(_feeds(spark, feed_dir))


def validate_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Data-quality counts of every feed, also written next to the load; reads the raw feeds only."""
    report = _validate_feeds(_feeds(spark, feed_dir))
    out = Warehouse(spark, load_folder(spark, feed_dir))
    out.overwrite("feed_quality_report", report)
    return out.table("feed_quality_report")


# ---------------------------------------------------------------------------
# Payments, installments and facts
# ---------------------------------------------------------------------------

def payment_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Payments totalled per loan installment and per card statement."""
    return FA.payment_totals(_feeds(spark, feed_dir))


def match_payments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every installment and statement with its payment totals."""
    return FA.match_payments(_feeds(spark, feed_dir))


def attach_contract_owner(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Installments and statements with contract, product, branch, balance and holder."""
    return FA.attach_contract_owner(_feeds(spark, feed_dir)).select(
        "source", "ref_id", "installment_no", "contract_no", "product_code", "branch_raw", "balance",
        "national_id")


def add_date_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """yyyyMMdd keys of due and latest payment dates."""
    return FA.date_keys(FA.match_payments(_feeds(spark, feed_dir)))


def number_statements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Card statements numbered per account by statement date."""
    return FA.number_statements(_feeds(spark, feed_dir)).select(
        "statement_id", "card_account_id", "statement_date", "installment_no")


def within_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per source: resolved rows, and those due inside the warehouse calendar."""
    counts = FA.resolution_counts(FA.attach_contract_owner(_feeds(spark, feed_dir)))
    return counts.where(F.col("rows_resolved") > 0).select(
        "source", F.col("rows_resolved").alias("rows_in"), F.col("rows_in_calendar").alias("rows_kept"))


def drop_unresolved(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per source: installment rows, and those whose holder, product and due date resolve."""
    counts = FA.resolution_counts(FA.attach_contract_owner(_feeds(spark, feed_dir)))
    return counts.select("source", "rows_in", F.col("rows_resolved").alias("rows_kept"))


def resolve_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer, product and branch keys of every installment row."""
    feeds = _feeds(spark, feed_dir)
    return FA.resolve_keys(FA.attach_contract_owner(feeds), feeds)


def quarantine_rejected_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows that do not become facts, with the first failing reason; written
    to a quarantine table together with counts per source and reason."""
    feeds = _feeds(spark, feed_dir)
    wh = Warehouse(spark, new_run_folder(spark, "quarantine"))
    wh.overwrite("quarantine_fact_rows", FA.quarantined_rows(FA.attach_contract_owner(feeds)))
    rejected = wh.table("quarantine_fact_rows")
    wh.overwrite("quarantine_counts", rejected.groupBy("source", "reason").count())
    return rejected


def _appended_facts(spark: SparkSession, facts: DataFrame) -> DataFrame:
    wh = Warehouse(spark, new_run_folder(spark, "facts"))
    wh.append(FACT, facts)
    return wh.table(FACT)


def loan_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Append the loan installment facts as of the reporting date to a fact table; its rows."""
    return _appended_facts(spark, FA.loan_facts(_feeds(spark, feed_dir), AS_OF))


def card_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Append the card statement facts as of the reporting date to a fact table; its rows."""
    return _appended_facts(spark, FA.card_facts(_feeds(spark, feed_dir), AS_OF))


def unified_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loan and card facts in one table."""
    return FA.unified_facts(_feeds(spark, feed_dir), AS_OF)


def installment_amounts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return unified_facts(spark, feed_dir).select(
        "product_source", "contract_no", "installment_no", "amount_due", "amount_paid", "amount_remaining",
        "total_outstanding")


def days_past_due(spark: SparkSession, feed_dir: str) -> DataFrame:
    return unified_facts(spark, feed_dir).select(
        "product_source", "contract_no", "installment_no", "due_date", "payment_date", "dpd")


def installment_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    return unified_facts(spark, feed_dir).select(
        "product_source", "contract_no", "installment_no", "amount_due", "amount_paid", "due_date",
        "payment_date", "status")


def append_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Append loan facts, then card facts, to an empty fact table; rows per source."""
    feeds = _feeds(spark, feed_dir)
    wh = Warehouse(spark, new_run_folder(spark, "append"))
    wh.append(FACT, FA.loan_facts(feeds, AS_OF))
    wh.append(FACT, FA.card_facts(feeds, AS_OF))
    return wh.table(FACT).groupBy("product_source").agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------
# Dimensions and warehouse load
# ---------------------------------------------------------------------------

def dim_branch(spark: SparkSession, feed_dir: str) -> DataFrame:
    return D.dim_branch(_feeds(spark, feed_dir))


def dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    return D.dim_customer(_feeds(spark, feed_dir))


def dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    return D.dim_product(_feeds(spark, feed_dir))


def dim_collector(spark: SparkSession, feed_dir: str) -> DataFrame:
    return D.dim_collector(_feeds(spark, feed_dir)).select(
        "collector_sk", "collector_code", "collector_name", "team", "branch_code_clean", "max_daily_cases",
        "email", "phone", "is_active")


def dedupe_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return D.dedupe_customers(_feeds(spark, feed_dir))


def surrogate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    return D.surrogate_keys(_feeds(spark, feed_dir))


def insert_if_absent(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loan-side customer records as the stored table, then card holders
    appended only where their national id is new (first cc_user_id wins)."""
    feeds = _feeds(spark, feed_dir)
    wh = Warehouse(spark, new_run_folder(spark, "insert"))
    stored = D.dedupe_customers(feeds).where(F.col("source") == S.LOAN_SOURCE).select(
        "national_id", F.lit("stored").alias("origin"), "source_id")
    wh.overwrite("customers", stored)
    batch = (feeds.cc_user.select(D.ustrip_or_null("national_id").alias("national_id"),
                                  F.col("cc_user_id").alias("source_id"))
             .where(F.col("national_id").isNotNull()))
    new_rows = D.insert_if_absent(wh.table("customers"), batch, ["national_id"], "source_id")
    wh.append("customers", new_rows.select("national_id", F.lit("inserted").alias("origin"), "source_id"))
    return wh.table("customers")


def build_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Full refresh into a new warehouse; returns the load audit."""
    feeds = _feeds(spark, feed_dir)
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    return _build_warehouse(feeds, wh, BASE_LOAD_TIME)


def load_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _load_audit(base_workspace(spark, feed_dir).wh)


# ---------------------------------------------------------------------------
# Task mart
# ---------------------------------------------------------------------------

def _facts(ws, as_of: dt.date = AS_OF) -> DataFrame:
    return T.facts_as_of(ws.wh.table(FACT), as_of)


def _features(ws, as_of: dt.date = AS_OF) -> DataFrame:
    return T.contract_features(_facts(ws, as_of), as_of)


def _contracts(ws, as_of: dt.date = AS_OF) -> DataFrame:
    return T.delinquent_contracts(T.contract_features(T.behind_by(ws.wh.table(FACT), as_of), as_of))


def _scored(ws, as_of: dt.date = AS_OF) -> DataFrame:
    """Scored tasks, stored once: scores need bounds, and ranks and dealing read them again."""
    tasks = staged(M.open_tasks(ws.wh.table(FACT), ws.wh.table("dim_customer"), ws.wh.table("dim_branch"), [as_of]), "open-tasks")
    return staged(M.scored_tasks(tasks), "scored-tasks")


def delinquent_installments(spark: SparkSession, feed_dir: str) -> DataFrame:
    ws = base_workspace(spark, feed_dir)
    return T.delinquent_installments(_facts(ws)).select(
        "product_source", "contract_no", "installment_no", "national_id", "due_date", "dpd", "status",
        "amount_due")


def latest_delinquency(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _contracts(base_workspace(spark, feed_dir)).select(
        "national_id", "contract_no", "due_date", "installment_no", "dpd_current", "amount_due_current",
        "total_outstanding", "product_source", "product_code", "branch_code_clean")


def behavior_6m(spark: SparkSession, feed_dir: str) -> DataFrame:
    return T.behavior_6m(_features(base_workspace(spark, feed_dir)))


def attach_behavior(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _contracts(base_workspace(spark, feed_dir)).select(
        "national_id", "contract_no", "dpd_current", "num_overdue_6m", "max_dpd_6m")


def task_star_join(spark: SparkSession, feed_dir: str) -> DataFrame:
    ws = base_workspace(spark, feed_dir)
    joined = T.star_join(_contracts(ws), ws.wh.table("dim_customer"), ws.wh.table("dim_branch"))
    return joined.select("national_id", "contract_no", "customer_name", "phone", "email", "product_source",
                         "product_code", "branch_code_clean", "branch_name")


def classify_channel(spark: SparkSession, feed_dir: str) -> DataFrame:
    return T.classify(_contracts(base_workspace(spark, feed_dir))).select(
        "national_id", "contract_no", "dpd_current", "dpd_bucket", "assigned_channel")


def route_team(spark: SparkSession, feed_dir: str) -> DataFrame:
    return T.with_team(T.classify(_contracts(base_workspace(spark, feed_dir)))).select(
        "national_id", "contract_no", "assigned_channel", "team")


def amount_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _contracts(base_workspace(spark, feed_dir)).select(
        "national_id", "contract_no", "total_outstanding", amount_band("total_outstanding").alias("amount_band"))


def source_weights(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _contracts(base_workspace(spark, feed_dir)).select(
        "national_id", "contract_no", "product_source", source_points("product_source").alias("source_points"))


def minmax_normalize(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _minmax(_contracts(base_workspace(spark, feed_dir)), NORMALISED).select(
        "national_id", "contract_no", "norm_overdue", "norm_max_dpd")


def risk_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _risk_scores(_contracts(base_workspace(spark, feed_dir))).select(
        "national_id", "contract_no", "risk_score")


def priority_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _priority_rank(_risk_scores(_contracts(base_workspace(spark, feed_dir)))).select(
        "national_id", "contract_no", "risk_score", "priority_rank")


def _pooled(ws, tasks: DataFrame) -> DataFrame:
    branches = ws.wh.table("dim_branch")
    return A.resolve_pools(T.with_team(tasks), ws.wh.table("dim_collector"),
                           F.lit(M.default_branch_code(branches)))


def resolve_pools(spark: SparkSession, feed_dir: str) -> DataFrame:
    ws = base_workspace(spark, feed_dir)
    return _pooled(ws, T.classify(_contracts(ws))).select(
        "national_id", "contract_no", "team", "pool_branch", "is_fallback")


def allocate_collectors(spark: SparkSession, feed_dir: str) -> DataFrame:
    ws = base_workspace(spark, feed_dir)
    dealt = A.allocate(_pooled(ws, _scored(ws)), ws.wh.table("dim_collector"))
    return dealt.select("national_id", "contract_no", "priority_rank", "collector_code")


def daily_tasks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the reporting-date snapshot into a mart and return its stored rows."""
    ws = fresh_workspace(spark, feed_dir, "daily", copy_snapshots=())
    return M.build_daily_tasks(ws.wh, AS_OF)


def task_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    return base_workspace(spark, feed_dir).snapshot(AS_OF)


def scan_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    return base_workspace(spark, feed_dir).snapshot(AS_OF).select(
        "national_id", "contract_no", "dpd_current", "total_outstanding", "risk_score", "priority_rank",
        "task_status")


def replace_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mart with 2024-12-30 and 2024-12-31, statuses changed on the 31st, then
    the 31st rebuilt: the 30th keeps its rows, the 31st is all PENDING again."""
    earlier = AS_OF - dt.timedelta(days=1)
    ws = fresh_workspace(spark, feed_dir, "replace", copy_snapshots=(earlier, AS_OF))
    updated = ST.apply_status_updates(ws.wh.snapshot(AS_OF), ws.feeds.task_status_log, AS_OF)
    ws.wh.rewrite_snapshot(updated.drop("last_change_id"))
    M.build_daily_tasks(ws.wh, AS_OF)
    return ws.wh.mart().groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("task_status") == S.INITIAL_STATUS).alias("n_pending"))


def backfill_daily_tasks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every day of December 2024 built with its own as-of date."""
    ws = fresh_workspace(spark, feed_dir, "backfill", copy_snapshots=())
    return M.backfill(ws.wh, BACKFILL_START, BACKFILL_END)


# ---------------------------------------------------------------------------
# Status updates and reports
# ---------------------------------------------------------------------------

def _updated_snapshot(ws) -> DataFrame:
    return ST.apply_status_updates(ws.snapshot(AS_OF), ws.feeds.task_status_log, AS_OF)


def apply_status_updates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Apply the change log to the snapshot, store it, and set invalid changes aside."""
    ws = fresh_workspace(spark, feed_dir, "status")
    return M.apply_status_log(ws.wh, ws.feeds.task_status_log, AS_OF)


def portfolio_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.portfolio_kpis(_updated_snapshot(base_workspace(spark, feed_dir)))


def approx_portfolio_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.approx_portfolio_kpis(_updated_snapshot(base_workspace(spark, feed_dir)))


def status_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.status_distribution(_updated_snapshot(base_workspace(spark, feed_dir)))


def collector_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.collector_performance(_updated_snapshot(base_workspace(spark, feed_dir))).select(
        "collector_code", "collector_name", "assigned", "done", "skipped", "in_progress", "pct_done")


def worklist_progress(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.worklist_progress(_updated_snapshot(base_workspace(spark, feed_dir))).select(
        "collector_code", "done", "total", "pct_done")


def collector_worklist(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.collector_worklist(_updated_snapshot(base_workspace(spark, feed_dir)))


def bucket_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.bucket_distribution(base_workspace(spark, feed_dir).snapshot(AS_OF))


def channel_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.channel_distribution(base_workspace(spark, feed_dir).snapshot(AS_OF))


def risk_histogram(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.risk_histogram(base_workspace(spark, feed_dir).snapshot(AS_OF))


def branch_portfolio_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.branch_portfolio_summary(base_workspace(spark, feed_dir).snapshot(AS_OF))


def customer_exposure(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.customer_exposure(base_workspace(spark, feed_dir).snapshot(AS_OF))


def risk_score_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.risk_score_quantiles(base_workspace(spark, feed_dir).snapshot(AS_OF))


def snapshot_bucket_migration(spark: SparkSession, feed_dir: str) -> DataFrame:
    ws = base_workspace(spark, feed_dir)
    return R.bucket_migration(ws.ensure_snapshot(MIGRATION_FROM), ws.snapshot(AS_OF))


def worklist_tiers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return R.worklist_tiers(base_workspace(spark, feed_dir).snapshot(AS_OF))


def payment_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    ws = base_workspace(spark, feed_dir)
    return R.payment_history(ws.snapshot(AS_OF), _facts(ws), AS_OF)


def task_details(spark: SparkSession, feed_dir: str) -> DataFrame:
    ws = base_workspace(spark, feed_dir)
    tasks = ws.snapshot(AS_OF)
    return R.task_details(tasks, R.payment_history(tasks, _facts(ws), AS_OF))


def pool_capacity_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    ws = base_workspace(spark, feed_dir)
    pooled = _pooled(ws, ws.snapshot(AS_OF))
    return R.pool_capacity_usage(pooled, A.pools(ws.wh.table("dim_collector")))


def collector_capacity_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each pool's routed tasks against its capacity, for every day of December 2024."""
    ws = base_workspace(spark, feed_dir)
    days = M.days_between(BACKFILL_START, BACKFILL_END)
    return R.capacity_forecast(_pooled(ws, M.routed_each_day(ws.wh.table(FACT), days)), A.pools(ws.wh.table("dim_collector")), days)


def contract_dpd_roll_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Contracts moving to worse buckets between the month-ends of a year, per product."""
    return ME.roll_rates(ME.contract_months(ME.installments_on(_feeds(spark, feed_dir), MONTHS), MONTHS))


def arrears_recovery(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What was collected of each month-end's arrears within a month, per contact channel."""
    return ME.arrears_recovery(ME.contract_months(ME.installments_on(_feeds(spark, feed_dir), MONTHS), MONTHS))


def payment_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Outcome of every payment in rows and money; those that reached no fact are also stored."""
    feeds = _feeds(spark, feed_dir)
    wh = Warehouse(spark, new_run_folder(spark, "reconciliation"))
    payments = RC.received_payments(feeds)
    wh.overwrite("installment_outcomes", RC.installment_outcomes(payments, feeds))
    outcomes = wh.table("installment_outcomes")
    wh.overwrite("unbooked_payments", RC.unbooked_payments(payments, outcomes))
    return RC.payment_reconciliation(outcomes)


def alternate_contacts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every known phone, e-mail and address of the customers in collection."""
    ws = base_workspace(spark, feed_dir)
    return _alternate_contacts(ws.feeds, _contracts(ws))


def collection_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What fell due and what was collected, with every subtotal."""
    feeds = _feeds(spark, feed_dir)
    return R.collection_cube(FA.unified_facts(feeds, AS_OF), feeds.branch_master, AS_OF)


def settle_oldest_first(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What is overdue per loan and card account if payments settle the oldest installment first."""
    feeds = _feeds(spark, feed_dir)
    return SE.settle_oldest_first(SE.account_dues(feeds, AS_OF), SE.account_payments(feeds, AS_OF), AS_OF)


def link_persons(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The person behind every customer record, also where national ids are missing or mistyped."""
    return LI.link_persons(LI.person_records(_feeds(spark, feed_dir)))


def task_status_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every status that a task has displayed, with the time in which it did."""
    ws = base_workspace(spark, feed_dir)
    return ST.status_history(ws.snapshot(AS_OF), ws.feeds.task_status_log, AS_OF)


def time_to_payment(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of late installments still unpaid after each number of days, per product."""
    feeds = FA.known_by(_feeds(spark, feed_dir), AS_OF)
    return FO.time_to_payment(FA.unified_facts(feeds, AS_OF), AS_OF)


def loan_vintages(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loans of each starting quarter that had fallen 30 days behind after each month."""
    feeds = _feeds(spark, feed_dir)
    return FO.loan_vintages(FO.late_loans(feeds, FA.loan_installments(feeds), AS_OF), AS_OF)


def bucket_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Expected contracts per days-past-due bucket at the next twelve month-ends."""
    return FO.bucket_forecast(ME.contract_months(ME.installments_on(_feeds(spark, feed_dir), MONTHS), MONTHS), AS_OF)


# ---------------------------------------------------------------------------
# What-if
# ---------------------------------------------------------------------------

def _deltas(spark, feed_dir, keep=()) -> DataFrame:
    return W.whatif_preview(base_workspace(spark, feed_dir).snapshot(AS_OF), WHATIF_WEIGHTS, keep)


def score_deltas(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _deltas(spark, feed_dir)


def whatif_preview(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The full comparison, from which ``whatif_summaries`` gives top list, impact, histogram and mean shift; writes nothing."""
    return _deltas(spark, feed_dir)


def whatif_top20(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.whatif_top(_deltas(spark, feed_dir))


def whatif_impact(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.whatif_impact(_deltas(spark, feed_dir, keep=("assigned_channel",)))


def whatif_histogram(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.whatif_histogram(_deltas(spark, feed_dir))


def whatif_mean_shift(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.mean_abs_rank_delta(W.whatif_top(_deltas(spark, feed_dir)))


def calibrate_weights(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weights learned from which tasks of October's end paid late again, tested on November's; a proposal for the preview."""
    wh = Warehouse(spark, new_run_folder(spark, "calibration"))
    wh.overwrite("outcome_counts", CA.outcome_counts(_feeds(spark, feed_dir), list(CALIBRATION.values()), AS_OF))
    counts = wh.table("outcome_counts")
    learned = CA.learn_weights(counts.where(F.col(CA.DAY) == F.lit(CALIBRATION["fit"])))
    return CA.calibration_report(counts, learned, CALIBRATION)


def whatif_weight_grid(spark: SparkSession, feed_dir: str) -> DataFrame:
    snapshot = base_workspace(spark, feed_dir).snapshot(AS_OF)
    return W.whatif_weight_grid(snapshot, W.weight_grid())


def apply_weights(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Record a new weight version and re-score the snapshot in place."""
    ws = fresh_workspace(spark, feed_dir, "apply")
    return M.apply_weights(ws.wh, AS_OF, WHATIF_WEIGHTS, S.APPLY_DEFAULT_USER, S.APPLY_DEFAULT_DESCRIPTION,
                           BASE_LOAD_TIME).select(
        "national_id", "contract_no", "risk_score", "priority_rank", "config_id", "collector_code",
        "task_status", "assigned_channel")


def merge_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Overwrite score, rank and version of the tasks with DPD of 30 or more
    from a re-scoring under the what-if weights (as version 2)."""
    ws = fresh_workspace(spark, feed_dir, "merge")
    snapshot = ws.wh.snapshot(AS_OF)
    new = (W.score_deltas(snapshot, WHATIF_WEIGHTS).where(F.col("dpd_current") >= 30)
           .select("national_id", "contract_no", "risk_score", "priority_rank",
                   F.lit(2).cast("int").alias("config_id")))
    ws.wh.rewrite_snapshot(M.merge_scores(snapshot, new))
    return ws.wh.snapshot(AS_OF).select(
        "national_id", "contract_no", "risk_score", "priority_rank", "config_id", "task_status",
        "collector_code")


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------

def stream_payment_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream the loan and card payment feeds into a fact table kept current
    by upserts; returns the table once everything available is processed."""
    from arrears.streaming.payment_facts import PaymentFactStream
    from arrears.streaming.sources import feed_stream_path
    feeds = _feeds(spark, feed_dir)
    job = PaymentFactStream(spark, feeds, new_run_folder(spark, "payment-stream"), AS_OF)
    job.run(feed_stream_path(spark, feed_dir, "cb_payment_transaction"),
            feed_stream_path(spark, feed_dir, "cc_card_payment"))
    return job.facts()


def stream_status_updates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream the status change log into the snapshot's task statuses."""
    from arrears.streaming.sources import feed_stream_path
    from arrears.streaming.status_updates import StatusUpdateStream
    ws = fresh_workspace(spark, feed_dir, "status-stream")
    job = StatusUpdateStream(ws.wh, AS_OF)
    job.run(feed_stream_path(spark, feed_dir, "task_status_log"))
    return job.current()
