"""Named queries over a folder of input tables.

Every function takes a SparkSession and the folder holding the Parquet
tables (deliveries, ab_test_results, ab_test_variant_snapshots, user_events,
export_lines) and returns a DataFrame. Jobs that write (state versions,
streams, JDBC) write below the session's checkpoint folder, in a new
sub-folder per run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats import schemas
from clickstats.operators import (
    attribution,
    cleaning,
    experiments,
    explanations,
    history,
    outcomes,
    prediction,
    related,
    reports,
    sequences,
    significance,
    state,
    thresholds,
    validation,
)
from clickstats.plans import jobs
from clickstats.session import checkpoint_root, configure_session, work_location
from clickstats.sources import event_table, shared_state, state_store, tables
from clickstats.streaming import deliveries as delivery_streams
from clickstats.streaming import epochs, late
from clickstats.streaming import events as event_streams

AS_OF_CUTOFF = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return tables.read_deliveries(spark, folder)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return tables.read_user_events_spread(spark, folder)


def _decided(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.decided_records(_deliveries(spark, folder))


def _merged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both merged state tables. The decided records feed both, so they are
    checkpointed once (to the shared checkpoint folder) instead of being
    validated again for each table."""
    checkpoint_root(spark)
    decided = _decided(spark, folder).checkpoint()
    return jobs.merge_state(tables.read_results(spark, folder), tables.read_snapshots(spark, folder), decided)


# --- validation -------------------------------------------------------------


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    return validation.explode_records(_deliveries(spark, folder))


def extract_message(spark: SparkSession, folder: str) -> DataFrame:
    return validation.extract_message(_deliveries(spark, folder))


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    return validation.decode_payload(_deliveries(spark, folder))


def check_payload_shape(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_payload_shape(_deliveries(spark, folder))


def coerce_counters(spark: SparkSession, folder: str) -> DataFrame:
    return validation.coerce_counters(_deliveries(spark, folder))


def check_variants(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_variants(_deliveries(spark, folder))


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_messages(_deliveries(spark, folder))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine table and returns it as stored."""
    location = work_location(spark, "quarantine")
    validation.rejected_messages(_deliveries(spark, folder)).write.parquet(location)
    return spark.read.schema(schemas.REJECTED).parquet(location)


def explain_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return explanations.explain_rejections(_deliveries(spark, folder))


# --- experiment decisions ---------------------------------------------------


def compute_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.compute_ctr(validation.accepted_records(_deliveries(spark, folder)))


def variant_ctrs(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.variant_ctrs(validation.accepted_records(_deliveries(spark, folder)))


def determine_winner(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.determine_winner(validation.accepted_records(_deliveries(spark, folder)))


def evaluate_messages(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.evaluate_messages(_deliveries(spark, folder))


# --- keyed state ------------------------------------------------------------


def result_rows(spark: SparkSession, folder: str) -> DataFrame:
    return state.result_rows(_decided(spark, folder))


def _merged_results(spark: SparkSession, folder: str) -> DataFrame:
    return state.upsert_results(tables.read_results(spark, folder), state.result_rows(_decided(spark, folder)))


def upsert_results(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_results(spark, folder)


def snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return state.snapshot_rows(_decided(spark, folder))


def upsert_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return state.upsert_snapshots(tables.read_snapshots(spark, folder), state.snapshot_rows(_decided(spark, folder)))


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    decided = _decided(spark, folder)
    return state.audit_columns(
        tables.read_results(spark, folder),
        tables.read_snapshots(spark, folder),
        state.result_rows(decided),
        state.snapshot_rows(decided),
    )


def snapshot_ids(spark: SparkSession, folder: str) -> DataFrame:
    return state.snapshot_ids(tables.read_snapshots(spark, folder), state.snapshot_rows(_decided(spark, folder)))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return state.check_constraints(tables.read_results(spark, folder), tables.read_snapshots(spark, folder))


def delete_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes the tests that ended without a winner, keeping the rest of the state.

    The ids come from the result table itself, plus one id that matches
    nothing, which must be ignored. Both reduced tables are stored as one version.
    """
    configure_session(spark)
    results = tables.read_results(spark, folder)
    ids = results.filter(F.col("winner_variant").isNull()).select("test_id").unionByName(
        spark.createDataFrame([("no such test",)], "test_id string")
    )
    location = work_location(spark, "delete_tests")
    state_store.save_state(spark, location, *state.delete_tests(results, tables.read_snapshots(spark, folder), ids))
    return state_store.read_state(spark, location)[1]


# --- outcomes and monitoring ------------------------------------------------


def record_status(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.record_status(validation.assess_records(_deliveries(spark, folder)))


def batch_status(spark: SparkSession, folder: str) -> DataFrame:
    deliveries = _deliveries(spark, folder)
    statuses = outcomes.record_status(validation.assess_records(deliveries))
    return outcomes.batch_status(deliveries.select("batch_id"), statuses)


def error_code_summary(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.error_code_summary(validation.assess_records(_deliveries(spark, folder)))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.duplicate_deliveries(_deliveries(spark, folder))


def approx_message_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.approx_message_lag_quantiles(_decided(spark, folder))


# --- history ----------------------------------------------------------------


def _chunk_width(spark: SparkSession, folder: str) -> int:
    """Chunk width for the ordered scans, from a one-column scan of arrival_seq (no validation)."""
    return sequences.chunk_width(tables.read_table(spark, folder, "deliveries", schemas.DELIVERIES))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    return history.late_messages(
        tables.read_results(spark, folder), _decided(spark, folder), _chunk_width(spark, folder)
    )


def winner_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.winner_changes(
        tables.read_results(spark, folder), _decided(spark, folder), _chunk_width(spark, folder)
    )


def result_versions(spark: SparkSession, folder: str) -> DataFrame:
    return history.result_versions(
        tables.read_results(spark, folder), _decided(spark, folder), _chunk_width(spark, folder)
    )


def results_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.results_as_of(tables.read_results(spark, folder), _deliveries(spark, folder), AS_OF_CUTOFF)


def counter_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return history.counter_regressions(
        tables.read_snapshots(spark, folder),
        state.snapshot_rows(_decided(spark, folder)),
        _chunk_width(spark, folder),
    )


def variant_counter_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.variant_counter_history(_decided(spark, folder), _chunk_width(spark, folder))


def test_lift(spark: SparkSession, folder: str) -> DataFrame:
    return history.test_lift(_merged_results(spark, folder))


def test_overview(spark: SparkSession, folder: str) -> DataFrame:
    results, snapshots = _merged(spark, folder)
    return history.test_overview(results, snapshots)


def winner_significance(spark: SparkSession, folder: str) -> DataFrame:
    results, snapshots = _merged(spark, folder)
    return significance.winner_significance(snapshots, results)


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.threshold_backtest(validation.accepted_records(_deliveries(spark, folder)))


# --- jobs that write ----------------------------------------------------------


def evaluate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    deliveries = _deliveries(spark, folder)
    location = work_location(spark, "evaluate_deliveries")
    run = jobs.evaluate_deliveries(
        spark,
        deliveries,
        location,
        tables.read_results(spark, folder),
        tables.read_snapshots(spark, folder),
        tag="0",
    )
    return state_store.read_state(spark, run.location, run.version)[0]


def concurrent_runs(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """Several runs at once, each with its share of the deliveries and some of the next one's; returns the results.

    Shares mix old and new deliveries, and the first run is done twice.
    """
    deliveries = _deliveries(spark, folder)
    location = work_location(spark, "concurrent_runs")
    shared_state.seed(spark, location, tables.read_results(spark, folder), tables.read_snapshots(spark, folder))
    share, also = (F.pmod(F.xxhash64("batch_id", F.lit(seed)), F.lit(n)) for seed, n in ((1, runs), (2, 10)))

    def evaluate(run: int) -> None:
        own = (share == run) | ((share == (run + 1) % runs) & (also == 0))
        jobs.evaluate_share(spark, deliveries.filter(own), location, f"run-{run}")

    with ThreadPoolExecutor(runs) as pool:
        list(pool.map(evaluate, range(runs)))
    evaluate(0)
    shared_state.compact(spark, location, most=runs)
    return shared_state.read_state(spark, location)[0]


def incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    deliveries = _deliveries(spark, folder)
    return jobs.incremental_upsert(
        spark,
        deliveries,
        tables.read_results(spark, folder),
        tables.read_snapshots(spark, folder),
        work_location(spark, "incremental_upsert"),
    )


def save_results(spark: SparkSession, folder: str) -> DataFrame:
    results, snapshots = _merged(spark, folder)
    location = work_location(spark, "save_results")
    version = state_store.save_state(spark, location, results, snapshots)
    return state_store.read_state(spark, location, version)[0]


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds a location with the stored state, then ensures the tables twice: nothing changes."""
    configure_session(spark)
    location = work_location(spark, "ensure_tables")
    state_store.save_state(spark, location, tables.read_results(spark, folder), tables.read_snapshots(spark, folder))
    state_store.ensure_tables(spark, location)
    return state_store.ensure_tables(spark, location)


# --- streaming ----------------------------------------------------------------


def _run_delivery_stream(spark: SparkSession, folder: str, name: str, keep_state: bool = False) -> str:
    configure_session(spark)
    location = work_location(spark, name)
    if keep_state:
        delivery_streams.seed_state(
            spark, location, tables.read_results(spark, folder), tables.read_snapshots(spark, folder)
        )
    stream = delivery_streams.deliveries_stream(
        spark, f"{folder}/deliveries*.parquet", bytes_per_trigger=epochs.BYTES_PER_TRIGGER
    )
    query = delivery_streams.start_delivery_stream(
        spark, stream, location, f"{location}/_checkpoint", keep_state=keep_state
    )
    query.awaitTermination()
    return location


def stream_results(spark: SparkSession, folder: str) -> DataFrame:
    location = _run_delivery_stream(spark, folder, "stream_results", keep_state=True)
    return delivery_streams.read_state(spark, location)[0]


def stream_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    location = _run_delivery_stream(spark, folder, "stream_snapshots", keep_state=True)
    return delivery_streams.read_state(spark, location)[1]


def stream_record_status(spark: SparkSession, folder: str) -> DataFrame:
    location = _run_delivery_stream(spark, folder, "stream_record_status")
    return delivery_streams.read_outputs(spark, location, "record_status", schemas.RECORD_STATUS)


def stream_batch_status(spark: SparkSession, folder: str) -> DataFrame:
    location = _run_delivery_stream(spark, folder, "stream_batch_status")
    return delivery_streams.read_outputs(spark, location, "batch_status", schemas.BATCH_STATUS)


def stream_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    location = _run_delivery_stream(spark, folder, "stream_rejected_messages")
    return delivery_streams.read_outputs(spark, location, "rejected", schemas.REJECTED)


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    location = work_location(spark, "stream_late_messages")
    # The table's files need not be in arrival order, so one micro-batch takes all of them.
    stream = delivery_streams.deliveries_stream(spark, f"{folder}/deliveries*.parquet", files_per_trigger=None)
    late.start_late_message_stream(spark, stream, location, tables.read_results(spark, folder)).awaitTermination()
    return late.read_late_messages(spark, location)


def _events_stream(spark: SparkSession, folder: str) -> DataFrame:
    return event_streams.events_stream(
        spark, f"{folder}/user_events*.parquet", bytes_per_trigger=epochs.BYTES_PER_TRIGGER
    )


def stream_teaser_ctr(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    location = work_location(spark, "stream_teaser_ctr")
    query = event_streams.start_teaser_ctr_stream(
        spark, _events_stream(spark, folder), location, f"{location}/_checkpoint"
    )
    query.awaitTermination()
    return event_streams.read_report(spark, location)


def stream_country_ctr_gap(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    location = work_location(spark, "stream_country_ctr_gap")
    query = event_streams.start_country_gap_stream(
        spark, _events_stream(spark, folder), location, f"{location}/_checkpoint"
    )
    query.awaitTermination()
    return event_streams.read_report(spark, location)


# --- teaser reports -----------------------------------------------------------


def filter_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_year(_events(spark, folder))


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_counts(_events(spark, folder))


def teaser_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.teaser_ctr(_events(spark, folder))


def yearly_teaser_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_teaser_ctr(_events(spark, folder))


def teaser_device_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.teaser_device_ctr(_events(spark, folder))


def daily_teaser_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_teaser_ctr(_events(spark, folder))


def teaser_country_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.teaser_country_ctr(_events(spark, folder))


def rank_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_countries(reports.teaser_country_ctr(_events(spark, folder)))


def multi_country_teasers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.multi_country_teasers(reports.teaser_country_ctr(_events(spark, folder)))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_countries(reports.teaser_country_ctr(_events(spark, folder)))


def pivot_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pivot_top_countries(reports.top_countries(reports.teaser_country_ctr(_events(spark, folder))))


def country_ctr_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_ctr_gap(_events(spark, folder))


def approx_unique_users_per_teaser(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_unique_users_per_teaser(_events(spark, folder))


def user_event_defects(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    events = tables.read_user_events(spark, folder)
    return reports.user_event_defects(events, tables.parts_to_group(events))


def click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.click_attribution(_events(spark, folder))


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned events and the quarantine of unusable rows; returns the former as stored."""
    repaired = cleaning.repaired_events(_events(spark, folder))
    location = work_location(spark, "clean_events")
    cleaning.unusable_events(repaired).write.parquet(f"{location}/quarantine")
    parts = tables.parts_to_group(tables.read_user_events(spark, folder))
    cleaning.distinct_events(repaired, parts).write.parquet(f"{location}/events")
    return spark.read.parquet(f"{location}/events")


def related_teasers(spark: SparkSession, folder: str) -> DataFrame:
    return related.related_teasers(_events(spark, folder))


def predict_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return prediction.predict_clicks(_events(spark, folder))


# --- CSV exports --------------------------------------------------------------


def _export_lines(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return tables.read_export_lines(spark, folder)


def csv_teaser_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the report, ordered by teaser, and beside it the number of rows it was loaded from."""
    location = work_location(spark, "csv_teaser_report")
    return jobs.csv_report(_export_lines(spark, folder), location, reports.teaser_ctr)[0]


def csv_country_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    location = work_location(spark, "csv_country_gap_report")
    return jobs.csv_report(_export_lines(spark, folder), location, reports.country_ctr_gap)[0]


def ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all export files, then one of them again, and reports what each day of the table holds."""
    lines = _export_lines(spark, folder)
    location = work_location(spark, "ingest_exports")
    event_table.ingest(spark, lines, location)
    first = lines.agg(F.min("file_name")).first()[0]
    event_table.ingest(spark, lines.filter(F.col("file_name") == first), location)
    return event_table.daily_contents(event_table.read_events(spark, location))
