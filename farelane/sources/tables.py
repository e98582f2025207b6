"""Input table schemas and their batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.storage import files
from farelane.storage.versions import get_current_version_path

BOOKING_TABLES = ("users", "flights", "hotels")

# Maximum micro-batch size when processing a backlog, which limits the work lost if the stream stops.
BYTES_PER_BATCH = 256 * 1024**3

_WEIGHT_COLUMNS = (
    "feature string, category string, center double, spread double, weight double"
)

SCHEMAS = {
    "users": "row_no bigint, user_code bigint, company string, user_name string, gender string, age bigint",
    "flights": (
        "travel_code bigint, user_code bigint, origin string, destination string, flight_type string, price double, "
        "flight_hours double, distance_km double, agency string, flight_date string, loaded_at timestamp_ntz"
    ),
    "hotels": (
        "travel_code bigint, user_code bigint, hotel_name string, place string, stay_days bigint, price double, "
        "total double, stay_date string, loaded_at timestamp_ntz"
    ),
    "csv_files": "file_id bigint, dataset string, landed_at timestamp_ntz, csv_text string",
    "price_requests": "request_id bigint, received_at timestamp_ntz, endpoint string, payload string",
    "place_requests": "request_id bigint, received_at timestamp_ntz, user_code bigint, top_n bigint",
    "metric_reports": (
        "report_id bigint, experiment string, task_kind string, written_at timestamp_ntz, report_json string"
    ),
    "tracked_runs": (
        "run_id bigint, invocation_id bigint, experiment string, model_name string, started_at timestamp_ntz, "
        "run_status string, params array<struct<param:string,setting:string>>, mae double, rmse double, r2 double"
    ),
    "price_weights": f"term string, {_WEIGHT_COLUMNS}",
    "gender_weights": f"term string, gender string, {_WEIGHT_COLUMNS}",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path `<data_dir>/<table_name>.parquet`, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [table(spark, data_dir, table_name) for table_name in table_names]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet, or the current version of a table published by a job, inferring the schema."""
    return spark.read.parquet(get_current_version_path(spark, path))


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at `path`, using the declared schema of `table_name`."""
    batch_size = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**batch_size)
    if files.is_file(spark, path):
        # The streaming file source accepts only directories and globs, so match a single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` as a stream."""
    return read_stream(spark, table_path(data_dir, table_name), table_name)
