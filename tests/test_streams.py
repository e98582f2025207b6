"""Tests that each streaming query matches its batch equivalent despite out-of-order data, a crash and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelane.jobs.recommending import build_state
from farelane.operators.insights import rank_routes
from farelane.plans import dashboard_sql, streams_sql, travellers_sql
from farelane.sources.tables import read_stream, table, table_path
from farelane.storage import files
from farelane.streaming import bookings, requests
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import make_arrow_table, assert_same_rows, run_sql


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Return a runner that streams a table's rows in random order as three files, the last arriving late.

    The second micro-batch crashes right after its first commit, before Spark has checkpointed its progress.
    """
    input_dir = tmp_path / "inbox"
    original_write_text = files.write_text

    def commit_and_crash(session, path: str, text: str) -> None:
        original_write_text(session, path, text)
        if path.endswith("=1"):
            raise OSError("power cut")

    def run(table_name: str, start_query) -> None:
        rows = random.Random(2).sample(
            EDGE_CASE_TABLES[table_name], len(EDGE_CASE_TABLES[table_name])
        )

        def write_and_process_files(*file_indices: int) -> None:
            for i in file_indices:
                pq.write_table(
                    make_arrow_table(table_name, rows[i::3]),
                    Path(input_dir, f"{i}.parquet"),
                )
            start_query(
                read_stream(spark, str(input_dir), table_name, files_per_batch=1)
            ).awaitTermination()

        input_dir.mkdir()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(files, "write_text", commit_and_crash)
            write_and_process_files(0, 1)
        write_and_process_files(2)

    return run


def test_pricing_stream_matches_batch(spark, run_roughly, awkward_dir, output):
    model_path = table_path(awkward_dir, "price_weights")
    run_roughly(
        "price_requests",
        lambda stream_df: requests.start_pricing(stream_df, model_path, output),
    )
    assert_same_rows(
        requests.price_answers(spark, output).read(),
        run_sql(streams_sql.PRICE_ANSWERS, awkward_dir),
    )


def test_monitoring_stream_matches_batch(spark, run_roughly, awkward_dir, output):
    run_roughly(
        "price_requests", lambda stream_df: requests.start_monitoring(stream_df, output)
    )
    assert_same_rows(
        requests.outcome_counts(spark, output).read(),
        run_sql(streams_sql.REQUEST_OUTCOMES, awkward_dir),
    )


def test_recommendation_stream_matches_batch(spark, run_roughly, awkward_dir, output):
    build_state(table(spark, awkward_dir, "hotels"), output)
    run_roughly(
        "place_requests",
        lambda stream_df: requests.start_recommending(
            stream_df, f"{output}/state", output
        ),
    )
    assert_same_rows(
        requests.place_answers(spark, output).read(),
        run_sql(streams_sql.PLACE_ANSWERS, awkward_dir),
    )


def test_file_ingestion_stream_matches_batch(spark, run_roughly, awkward_dir, output):
    run_roughly(
        "csv_files", lambda stream_df: bookings.start_file_ingestion(stream_df, output)
    )
    store = bookings.FlightStore(spark, output)
    assert_same_rows(
        store.summary(), run_sql(streams_sql.STORED_FLIGHT_FILES, awkward_dir)
    )
    rejected_files_query = f"""
        SELECT file_id, verdict, csv_text FROM ({streams_sql.STORED_FLIGHT_FILES}) JOIN csv_files USING (file_id)
        WHERE verdict <> 'passed'
    """
    assert_same_rows(
        store.quarantine.read(), run_sql(rejected_files_query, awkward_dir)
    )


def test_route_counts_stream_matches_batch(spark, run_roughly, awkward_dir, output):
    run_roughly(
        "flights", lambda stream_df: bookings.start_route_counts(stream_df, output)
    )
    ranking_df = rank_routes(bookings.route_counts(spark, output).read())
    assert_same_rows(ranking_df, run_sql(dashboard_sql.ROUTE_RANKING, awkward_dir))


def test_flight_profiles_stream_matches_batch(spark, run_roughly, awkward_dir, output):
    run_roughly("flights", lambda stream_df: bookings.start_profiles(stream_df, output))
    profiles_df = bookings.stored_profiles(spark, output).read()
    assert_same_rows(profiles_df, run_sql(travellers_sql.FLIGHT_PROFILES, awkward_dir))
