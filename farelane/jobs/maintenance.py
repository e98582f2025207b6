"""Maintenance for incrementally loaded tables. Schedule it separately from the load jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from farelane.jobs import ingestion, recommending
from farelane.streaming import bookings, requests
from farelane.streaming.runner import handled_requests

# Maps each load command to the functions that open its output tables.
LOADED_TABLES = {
    "upsert-legs": (ingestion.stored_legs, ingestion.quarantined_flights),
    "update-hotel-profiles": (ingestion.stored_hotel_tallies,),
    "refresh-recommendations": (recommending.stored_lists,),
    "stream-prices": (requests.price_answers, handled_requests),
    "stream-outcomes": (requests.outcome_counts, handled_requests),
    "stream-recommendations": (requests.place_answers, handled_requests),
    "stream-files": (
        bookings.accepted_flights,
        bookings.quarantined_files,
        bookings.file_verdicts,
    ),
    "stream-routes": (bookings.route_counts,),
    "stream-profiles": (bookings.stored_profiles,),
}


def compact(spark: SparkSession, written_by: str, output: str) -> list[str]:
    """Compact the tables that a load command writes under `output`, and return the superseded directories.

    Safe to run concurrently with the load command. In-flight readers still use the superseded
    directories, so deleting them is left to your retention policy.
    """
    tables = [open_table(spark, output) for open_table in LOADED_TABLES[written_by]]
    for table in tables:
        table.compact()
    return [path for table in tables for path in table.replaced_folders()]
