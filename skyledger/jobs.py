"""Entry points: one function ``(spark, data_dir) -> DataFrame`` per job.

``data_dir`` is the landing folder holding ``<table>.parquet`` for
launch_feed, payload_feed, rocket_feed, launchpad_feed, raw_responses and
fetch_log. Every function returns a lazy DataFrame over the whole tables;
jobs that write (loads, exports, streams) take their output location from
the session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.components import component_groups
from skyledger.operators.normalize import flatten
from skyledger.plans import (analytics, audits, flights, history, integrity, merges, pipeline,
                             reports, sequences, trends, warehouse)
from skyledger.plans import star as starplan
from skyledger.sources import raw as rawsrc
from skyledger.session import new_work_dir
from skyledger.sources.feeds import landed_before, newest_run, only_run, read_table, without_run
from skyledger.streaming import launches as launches_stream
from skyledger.streaming import star as star_stream


def _star(spark: SparkSession, data_dir: str) -> starplan.Star:
    return starplan.build_star(spark, data_dir)


# --- star tables ---------------------------------------------------------

def star_fact_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """FactLaunch: one row per launch id from its latest delivered record."""
    return starplan.fact_launch(spark, data_dir)


def star_dim_rocket(spark: SparkSession, data_dir: str) -> DataFrame:
    """DimRocket: one row per rocket id with its latest delivered values."""
    return starplan.dim_rocket(spark, data_dir)


def star_dim_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """DimPayload: one row per payload id with its latest values and first customer."""
    return starplan.dim_payload(spark, data_dir)


def star_dim_launchpad(spark: SparkSession, data_dir: str) -> DataFrame:
    """DimLaunchpad: one row per launchpad id with its latest delivered values."""
    return starplan.dim_launchpad(spark, data_dir)


# --- reshaping delivered records ------------------------------------------

def flatten_launch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch feed rows with nested structs flattened to parent_child columns."""
    return flatten(read_table(spark, data_dir, "launch_feed"))


def normalize_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each launch feed row reshaped to the fact's columns plus its delivery."""
    return starplan.normalize_launches(read_table(spark, data_dir, "launch_feed"))


def normalize_rockets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rocket feed row reshaped to the rocket dimension's columns."""
    return starplan.normalize_rockets(read_table(spark, data_dir, "rocket_feed"))


def normalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload feed row reshaped to the payload dimension's columns."""
    return starplan.normalize_payloads(read_table(spark, data_dir, "payload_feed"))


def normalize_launchpads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each launchpad feed row reshaped to the launchpad dimension's columns."""
    return starplan.normalize_launchpads(read_table(spark, data_dir, "launchpad_feed"))


def parse_launch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch records of usable raw pages, read with a fixed schema."""
    return starplan.parse_launch_responses(read_table(spark, data_dir, "raw_responses"))


def parse_payload_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload records of usable raw pages, read with a fixed schema."""
    return starplan.parse_payload_responses(read_table(spark, data_dir, "raw_responses"))


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw responses and records that cannot be loaded, with the reason."""
    return rawsrc.quarantine(read_table(spark, data_dir, "raw_responses"))


# --- catalog reports ------------------------------------------------------

def launches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches, successes and success rate per year of the date text, null year first."""
    return reports.launches_per_year(_star(spark, data_dir))


def top_rockets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most flown rockets with launches, successes and success rate."""
    return reports.top_rockets(_star(spark, data_dir))


def payload_mass_by_rocket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rocket: launches, mean and maximum mass of the first payloads carried."""
    return reports.payload_mass_by_rocket(_star(spark, data_dir))


def orbit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and success rate per first-payload orbit; missing orbits labelled UNKNOWN."""
    return reports.orbit_mix(_star(spark, data_dir))


def launchpad_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate of every launchpad with at least five launches, best first."""
    return reports.launchpad_reliability(_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and successes per month of the date text, for the trend chart."""
    return reports.monthly_trend(_star(spark, data_dir))


def recent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten latest failed launches that have a known rocket and launchpad."""
    return reports.recent_failures(_star(spark, data_dir))


def heaviest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten launches whose first payload is heaviest, whatever their outcome."""
    return reports.heaviest_payloads(_star(spark, data_dir))


def payload_mass_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean first-payload mass and count of launches with a known mass, per year."""
    return reports.payload_mass_by_year(_star(spark, data_dir))


def orphaned_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches whose rocket, payload or launchpad is null or unresolved."""
    return reports.orphaned_references(_star(spark, data_dir))


# --- merges ---------------------------------------------------------------

def update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older launch table with ids also in the newer batch overwritten, nothing added."""
    return merges.update_matched(spark, data_dir)


def insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older launch table plus the newer batch's launches it lacks."""
    return merges.insert_missing(spark, data_dir)


def upsert_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newer batch merged into the older launch table: update matched, insert new."""
    return merges.upsert_launches(spark, data_dir)


# --- integrity and deliveries -----------------------------------------------

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered by one fetch with conflicting contents, or null ids."""
    return integrity.check_primary_key(spark, data_dir)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact references that match no row of their dimension."""
    return integrity.check_foreign_keys(_star(spark, data_dir))


def reconcile_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared record counts of each fetch against the distinct ids that landed."""
    return integrity.reconcile_fetches(spark, data_dir)


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches whose data reached the lake more than a day after being fetched."""
    return integrity.late_landings(spark, data_dir)


# --- further reports over the star ------------------------------------------

def success_rate_by_rocket_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches, successes and success rate per rocket and launch year."""
    return analytics.success_rate_by_rocket_year(_star(spark, data_dir))


def launchpad_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and successes per launchpad and month."""
    return analytics.launchpad_monthly_activity(_star(spark, data_dir))


def payload_mass_by_orbit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored orbit of the first payload: launches, known masses, mean and maximum."""
    return analytics.payload_mass_by_orbit(_star(spark, data_dir))


def customer_launch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first customer: launches, successes, success rate and total known mass."""
    return analytics.customer_launch_counts(_star(spark, data_dir))


def rocket_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rocket's stored success rate against the rate recomputed from its launches."""
    return analytics.rocket_rate_drift(_star(spark, data_dir))


def launchpad_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each launchpad's stored counters against counts recomputed from its launches."""
    return analytics.launchpad_count_drift(_star(spark, data_dir))


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rockets, payloads and launchpads that no launch refers to."""
    return analytics.unused_dimension_rows(_star(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches per year against the preceding year, with growth percentage."""
    return analytics.year_over_year_growth(_star(spark, data_dir))


def region_orbit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and successes per launch region and first-payload orbit."""
    return analytics.region_orbit_matrix(_star(spark, data_dir))


def duplicate_launch_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mission names held by several launches, ignoring case and outer spaces."""
    return analytics.duplicate_launch_names(_star(spark, data_dir))


def approx_distinct_customers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct first customers per launch year."""
    return analytics.approx_distinct_customers_per_year(_star(spark, data_dir))


def approx_payload_mass_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of payload mass per orbit."""
    return analytics.approx_payload_mass_quantiles(_star(spark, data_dir))


def first_flight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rocket's stored first-flight date against its earliest recorded launch."""
    return analytics.first_flight_check(_star(spark, data_dir))


def pad_launch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest, longest and mean days between a launchpad's launch dates."""
    return analytics.pad_launch_gaps(_star(spark, data_dir))


def rolling_rocket_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per launch, its rocket's success rate over that launch and the nine before."""
    return sequences.rolling_rocket_success(_star(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and current runs of consecutive failed launches per rocket."""
    return sequences.failure_streaks(_star(spark, data_dir))


# --- delivery history ---------------------------------------------------------

def launch_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that changed a launch's fact values, and which columns changed."""
    return history.launch_change_log(spark, data_dir)


def launch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each launch with its validity interval."""
    return history.launch_history(spark, data_dir)


def upcoming_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches still upcoming when last delivered, with rocket and launchpad names."""
    return history.upcoming_launches(spark, data_dir, _star(spark, data_dir))


def payload_launch_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads whose own launch field disagrees with the launches' payload lists."""
    return history.payload_launch_mismatch(spark, data_dir)


def shared_payload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches linked, directly or through others, by a shared payload id."""
    latest = starplan.latest_launches(spark, data_dir, "id", "payloads")
    edges = latest.select(F.col("id").alias("launch_id"),
                          F.explode_outer("payloads").alias("payload"))
    return component_groups(edges, "launch_id", "payload")


# --- ingest and report runs -------------------------------------------------

def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed fetch into a star under the session's checkpoint folder."""
    return pipeline.load_star(spark, data_dir, new_work_dir(spark, "star"))


def _loaded_run(spark: SparkSession, data_dir: str) -> pipeline.ReportRun:
    root = new_work_dir(spark, "star")
    pipeline.load_star(spark, data_dir, root)
    return pipeline.run_reports(spark, pipeline.stored_star(spark, root))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star, run the ten catalog reports, and report each one's state."""
    return _loaded_run(spark, data_dir).status


def export_reports(spark: SparkSession, data_dir: str, stamp: str | None = None) -> DataFrame:
    """Load, run the catalog and write every non-empty result as its own dataset.

    The datasets stand in a folder named ``stamp``, by default the time in UTC.
    """
    run = _loaded_run(spark, data_dir)
    return pipeline.export_reports(spark, run, new_work_dir(spark, "exports"), stamp)


# --- uses of the monthly trend ------------------------------------------------

def monthly_launch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches per month for the next twelve months, with a 95% band."""
    return trends.monthly_launch_forecast(starplan.flown_star(spark, data_dir),
                                          last_month=trends.last_full_month(spark, data_dir))


def monthly_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month with its expected counts, z-scores and an anomaly flag."""
    return trends.monthly_anomaly_flags(starplan.flown_star(spark, data_dir),
                                        last_month=trends.last_full_month(spark, data_dir))


def launch_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success probability for every launch from a model trained on known outcomes."""
    return trends.launch_outcome_model(_star(spark, data_dir))


# --- streams ----------------------------------------------------------------

def _stream_paths(spark: SparkSession, purpose: str) -> launches_stream.StreamPaths:
    return launches_stream.StreamPaths(new_work_dir(spark, purpose))


def stream_launch_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-values launch table kept current from the launch feed read as a stream."""
    paths = _stream_paths(spark, "stream-upserts")
    launches_stream.run_launch_upserts(
        launches_stream.landing_stream(spark, data_dir, "launch_feed"), paths)
    return launches_stream.read_latest_launches(spark, paths)


def stream_launches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly launch report maintained from the launch feed read as a stream."""
    paths = _stream_paths(spark, "stream-years")
    launches_stream.run_launches_per_year(
        launches_stream.landing_stream(spark, data_dir, "launch_feed"), paths)
    return launches_stream.read_launches_per_year(spark, paths)


def stream_landing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, launches and late rows per fetch day, from the launch feed as a stream."""
    paths = _stream_paths(spark, "stream-volume")
    launches_stream.run_landing_volume(
        launches_stream.landing_stream(spark, data_dir, "launch_feed"), paths)
    return launches_stream.read_landing_volume(spark, paths)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per launch on its first delivery marked as failed."""
    paths = _stream_paths(spark, "stream-alerts")
    launches_stream.run_failure_alerts(
        launches_stream.landing_stream(spark, data_dir, "launch_feed"), paths)
    return launches_stream.read_failure_alerts(spark, paths)


def stream_raw_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch records parsed from raw pages as they land; bad pages set aside."""
    paths = _stream_paths(spark, "stream-raw")
    launches_stream.run_raw_response_parse(
        launches_stream.landing_stream(spark, data_dir, "raw_responses"), paths)
    return launches_stream.read_parsed_responses(spark, paths)


def stream_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each launch landed and could enter the star, kept current from all landing tables."""
    paths = _stream_paths(spark, "stream-star")
    star_stream.run_star(spark, data_dir, paths)
    return star_stream.launch_readiness(spark, paths)


# --- further jobs of our own ------------------------------------------------

def fetch_page_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pages that needed retries or landed twice, and whether they recovered."""
    return integrity.fetch_page_retries(spark, data_dir)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of first customers flying again within a year, per first-launch cohort."""
    return analytics.customer_retention(starplan.flown_star(spark, data_dir))


# --- loads, step by step ------------------------------------------------------

def load_newest_run(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Merge one fetch run, by default the newest, into a star that lacks only that run."""
    root = new_work_dir(spark, "star")
    run_id = newest_run(spark, data_dir) if run_id is None else run_id
    # Launches of earlier runs may name payloads that only this run brings.
    pipeline.merge_landed(spark, without_run(spark, data_dir, run_id), root, check_references=False)
    return pipeline.merge_landed(spark, only_run(spark, data_dir, run_id), root)


def withdraw_run(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Load the star, take one fetch run, by default the newest, back out, and list what changed."""
    root = new_work_dir(spark, "star")
    run_id = newest_run(spark, data_dir) if run_id is None else run_id
    pipeline.merge_landed(spark, data_dir, root, check_references=False)
    return pipeline.withdraw_run(spark, data_dir, root, run_id)


def star_snapshot_diff(spark: SparkSession, data_dir: str,
                       until: dt.datetime = merges.DEFAULT_CUTOFF) -> DataFrame:
    """Commit a load of what had landed before ``until``, then one of everything, and compare them."""
    root = new_work_dir(spark, "star")
    pipeline.merge_landed(spark, landed_before(data_dir, until), root, check_references=False)
    earlier = warehouse.newest_snapshot(warehouse.committed(spark, root))
    pipeline.merge_landed(spark, data_dir, root)
    later = warehouse.newest_snapshot(warehouse.committed(spark, root))
    return warehouse.snapshot_diff(spark, root, earlier, later)


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch: records that its load added, changed, found unchanged or outdated, or set aside."""
    return audits.load_ledger(spark, data_dir, new_work_dir(spark, "ledger"))


def yearly_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of the yearly launch report before and after each load that changed them."""
    return audits.yearly_report_restatements(spark, data_dir)


def profile_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and extremes of every column of the four star tables."""
    return audits.profile_star(_star(spark, data_dir))


def raw_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that raw records carry, and needed ones that none carries."""
    return audits.raw_field_inventory(spark, data_dir)


def fetch_duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pages that landed again in the same fetch, and whether they match the first landing."""
    return flights.fetch_duplicate_pages(spark, data_dir)


# --- whole loads, boosters and customers ----------------------------------------

def launch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload that each launch lists, in the list's order."""
    return flights.launch_manifest(spark, data_dir, _star(spark, data_dir))


def booster_flight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booster's flights in order, the days between them and their outcomes."""
    return flights.booster_flight_log(spark, data_dir)


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed launches per stated reason, with the rockets affected and the latest case."""
    return flights.failure_reasons(spark, data_dir)


def rocket_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches per rocket and quarter, beside the rocket's stored cost and stages."""
    return flights.rocket_cadence(_star(spark, data_dir))


def launch_cost_per_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a kilogram costs on each rocket, over launches with fully known loads."""
    return flights.launch_cost_per_kg(spark, data_dir, _star(spark, data_dir))


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer once behind its spellings, with all payloads and launches booked."""
    return flights.customer_directory(spark, data_dir)
