"""Jobs that ingest delivered files and nightly loads into typed, up-to-date tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.functions.csv_text import csv_records, ends_inside_quotes
from farelane.operators import profiles, trips
from farelane.operators.quality import flight_file_verdicts
from farelane.session import run_concurrently, ensure_parallelism, working_tables
from farelane.sources.csv_files import (
    LAYOUTS,
    STORED,
    record_outcome,
    records_from_folder,
    records_from_texts,
    texts_from_folder,
    typed_rows,
    with_dates_as_text,
)
from farelane.sources.tables import BOOKING_TABLES, SCHEMAS, table_path
from farelane.storage.load_table import IncrementalTable
from farelane.storage.versions import publish, publish_atomically

_RECORD_COLUMNS = ("file_id", "record_no", "dataset", "outcome")


class UnclosedQuoteError(ValueError):
    """Raised when a record ends inside a quoted field, which would corrupt it and subsequent records."""


def import_bookings(
    spark: SparkSession, csv_dir: str, data_dir: str, multiline: bool = False
) -> None:
    """Initialize a data directory from `users.csv`, `flights.csv` and `hotels.csv` in `csv_dir`.

    Each input may be a file or a directory of files, and dates may be free-form. `loaded_at` is the
    import timestamp, and `row_no` increases monotonically within each file. With `multiline`, quoted
    fields may span lines, but each file is then read whole by a single task. An unclosed quote aborts
    the import before anything is written. The import also fails rather than overwrite an existing table.
    """
    metadata_cols = {
        "row_no": F.monotonically_increasing_id(),
        "loaded_at": F.localtimestamp(),
    }
    tables = {}
    for dataset in BOOKING_TABLES:
        path = f"{csv_dir}/{dataset}.csv"
        layout = with_dates_as_text(LAYOUTS[dataset])
        if multiline:
            records = records_from_texts(
                texts_from_folder(spark, path), layout, csv_records
            )
        else:
            records = records_from_folder(spark, path, layout)
        if (
            malformed := records.filter(ends_inside_quotes(F.col("line")))
            .select(F.left("line", F.lit(80)))
            .first()
        ):
            raise UnclosedQuoteError(
                f"{path}: {malformed[0]!r} leaves a quote open. Fields that span lines need multiline."
            )
        tables[dataset] = (
            typed_rows(records, layout)
            .withColumns(metadata_cols)
            .to(StructType.fromDDL(SCHEMAS[dataset]))
        )
    for dataset, df in tables.items():
        df.write.parquet(table_path(data_dir, dataset))


def import_deliveries(deliveries: DataFrame, output: str) -> DataFrame:
    """Import all delivered files in one batch, preserving quoted newlines and quarantining malformed records.

    Publishes typed `flights`, `hotels` and `users` tables, plus a `quarantine` table with the raw text of
    rejected records, as one version of `output/bookings`. Each file is parsed independently. Returns one row
    per record, read back from the output: `file_id`, `record_no`, `dataset`, `outcome` and, if stored, `text_values`.
    """
    spark = deliveries.sparkSession
    is_stored = F.col("outcome") == STORED

    def parse_and_validate(dataset: str) -> DataFrame:
        csv_texts = ensure_parallelism(
            deliveries.filter(F.col("dataset") == dataset).select("file_id", "csv_text")
        )
        records = records_from_texts(csv_texts, LAYOUTS[dataset], csv_records).filter(
            "is_data"
        )
        df = records.withColumns(
            {"dataset": F.lit(dataset), "outcome": record_outcome()}
        )
        df = df.withColumn("raw_text", F.when(~is_stored, F.col("line")))
        return typed_rows(
            df, LAYOUTS[dataset], "record_no", "dataset", "outcome", "raw_text"
        )

    with working_tables(spark) as materialize:
        parsed = {name: materialize(parse_and_validate(name)) for name in LAYOUTS}
        tables = {
            name: df.filter(is_stored).drop("dataset", "outcome", "raw_text")
            for name, df in parsed.items()
        }
        quarantined = [
            df.filter(~is_stored).select(*_RECORD_COLUMNS, "raw_text")
            for df in parsed.values()
        ]
        published = publish_atomically(
            tables | {"quarantine": reduce(DataFrame.union, quarantined)},
            f"{output}/bookings",
        )

    report = published.pop("quarantine").select(
        *_RECORD_COLUMNS, F.lit(None).cast("array<string>").alias("text_values")
    )
    for dataset, df in published.items():
        text_values = F.array(*[name for name, dtype in df.dtypes if dtype == "string"])
        report = report.union(
            df.select(
                "file_id", "record_no", F.lit(dataset), F.lit(STORED), text_values
            )
        )
    return report


def load_csv_folder(
    spark: SparkSession, dataset: str, csv_path: str, output: str
) -> DataFrame:
    """Load the `flights`, `hotels` or `users` CSV files under `csv_path` into the table `output/<dataset>`."""
    layout = LAYOUTS[dataset]
    return publish(
        typed_rows(records_from_folder(spark, csv_path, layout), layout),
        f"{output}/{dataset}",
    )


def load_deliveries(deliveries: DataFrame, dataset: str, output: str) -> DataFrame:
    """Stage a dataset's deliveries under `output/landing`, then load them into `output/<dataset>`.

    Each staged file holds many deliveries, keyed by `file_id`, so the file count scales with data size.
    """
    csv_texts = deliveries.filter(F.col("dataset") == dataset).select(
        "file_id", "csv_text"
    )
    layout = LAYOUTS[dataset]
    staged = publish(ensure_parallelism(csv_texts), f"{output}/landing/{dataset}")
    return publish(
        typed_rows(records_from_texts(staged, layout), layout), f"{output}/{dataset}"
    )


def validate_deliveries(deliveries: DataFrame, output: str) -> DataFrame:
    """Write the validation result for each delivered flight file to `output/validation`."""
    return publish(
        flight_file_verdicts(deliveries.filter(F.col("dataset") == "flights")),
        f"{output}/validation",
    )


def upsert_legs(flights: DataFrame, load_id: str, output: str) -> None:
    """Upsert a batch of flights into `output/legs`; rows with an incomplete leg key go to `output/quarantine`."""
    spark = flights.sparkSession
    has_key = trips.has_leg_key()
    writes = [
        lambda: stored_legs(spark, output).apply(load_id, flights.filter(has_key)),
        lambda: quarantined_flights(spark, output).apply(
            load_id, flights.filter(~has_key)
        ),
    ]
    run_concurrently(spark, writes)


def stored_legs(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{output}/legs", SCHEMAS["flights"], trips.current_legs
    )


def quarantined_flights(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{output}/quarantine", SCHEMAS["flights"])


def update_hotel_profiles(hotels: DataFrame, load_id: str, output: str) -> None:
    """Merge a batch of hotel stays into the traveller profiles in `output/hotel_profiles`."""
    stored_hotel_tallies(hotels.sparkSession, output).apply(
        load_id, profiles.build_hotel_partial_aggregates(hotels)
    )


def read_hotel_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Return each traveller's hotel profile, aggregated over all merged loads."""
    return profiles.build_hotel_profiles(stored_hotel_tallies(spark, output).read())


def backfill(
    job: Callable[[DataFrame, str, str], None], bookings: DataFrame, output: str
) -> None:
    """Backfill an incremental job with one load per calendar year of `loaded_at`, oldest first."""
    load_year = F.year("loaded_at")
    for (year,) in sorted(bookings.select(load_year).distinct().collect()):
        job(bookings.filter(load_year == year), str(year), output)


def stored_hotel_tallies(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(
        spark,
        f"{output}/hotel_profiles",
        profiles.HOTEL_PARTIAL_AGGREGATE_SCHEMA,
        profiles.merge_hotel_tallies,
    )
