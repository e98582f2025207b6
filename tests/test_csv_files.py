"""Tests for loading CSV files from a folder. The files are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from farelane.jobs.ingestion import (
    UnclosedQuoteError,
    import_bookings,
    import_deliveries,
    load_csv_folder,
    load_deliveries,
)
from farelane.operators.profiles import build_traveller_lookup
from farelane.sources.tables import table
from farelane.storage.versions import get_current_version_path
from tests.awkward_tables import FLIGHT_HEADER, FLIGHT_LINE
from tests.support import assert_same_rows, frame, to_sorted_tuples


def test_csv_round_trips_in_any_column_order(spark, tmp_path, output):
    rng, expected = random.Random(1), []
    (tmp_path / "in").mkdir()

    def make_random_text() -> str:
        return "".join(rng.choices('ab ,"\\é🌍', k=rng.randrange(1, 7)))

    for file_index, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 2):
        rows = [
            {
                "code": i,
                "company": make_random_text(),
                "name": make_random_text(),
                "gender": "none",
                "age": -i,
            }
            for i in range(100)
        ]
        expected += [tuple(row.values()) for row in rows]
        with open(
            tmp_path / "in" / f"{file_index}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            writer = csv.DictWriter(
                file, rng.sample([*rows[0], "extra"], k=6), quoting=quoting
            )
            writer.writeheader()
            writer.writerows(rows)

    assert_same_rows(
        load_csv_folder(spark, "users", str(tmp_path / "in"), output).drop("file_id"),
        expected,
    )


def test_landing_file_count_is_bounded_by_default_parallelism(spark, output):
    deliveries = [
        {"file_id": i, "dataset": "users", "csv_text": f"code,age\n{i},41\r"}
        for i in range(500)
    ]
    loaded_df = load_deliveries(frame(spark, "csv_files", deliveries), "users", output)
    assert sorted(loaded_df.select("file_id", "user_code", "age").collect()) == [
        (i, i, 41) for i in range(500)
    ]
    assert (
        len([*Path(output, "landing").rglob("part-*")])
        <= spark.sparkContext.defaultParallelism
    )


def test_import_bookings_preserves_row_order_and_normalizes_dates(
    spark, tmp_path, output
):
    (tmp_path / "users.csv").write_text(
        "code,name,age\n7,First,30\n8,Other,40\n7,Second,50\n"
    )
    (tmp_path / "flights.csv").write_text(f"{FLIGHT_HEADER}\n{FLIGHT_LINE}\n")
    (tmp_path / "hotels.csv").write_text(
        "place,date\nAlda,2 Jan 2023\nAlda,soon\nAlda,NA\n"
    )
    import_bookings(spark, str(tmp_path), output)

    lookup_df = build_traveller_lookup(table(spark, output, "users"))
    assert to_sorted_tuples(lookup_df) == [
        (7, "First", None, 30),
        (8, "Other", None, 40),
    ]
    stays = table(spark, output, "hotels").collect()
    assert [stay.stay_date for stay in stays] == ["01/02/2023", "soon", None]
    assert all(stay.loaded_at for stay in stays)
    with pytest.raises(AnalysisException, match="already exists"):
        import_bookings(spark, str(tmp_path), output)


def test_multiline_field_requires_multiline_option(spark, tmp_path, output):
    (tmp_path / "users.csv").write_text(
        'code,name,age\n1,"Ann\nLee",30\n2,5" nails,40\n'
    )
    (tmp_path / "flights.csv").write_text(f"{FLIGHT_HEADER}\n")
    (tmp_path / "hotels.csv").write_text("place\n")
    with pytest.raises(UnclosedQuoteError, match="multiline"):
        import_bookings(spark, str(tmp_path), output)
    import_bookings(spark, str(tmp_path), output, multiline=True)
    assert to_sorted_tuples(
        table(spark, output, "users").select("age", "user_name")
    ) == [(30, "Ann\nLee"), (40, '5" nails')]


def test_import_deliveries_preserves_line_breaks_and_quarantines_malformed_records(
    spark, output
):
    rng = random.Random(2)
    buffer = io.StringIO()
    header = "code,company,name,gender,age"
    text_rows = [
        ["".join(rng.choices('a ,"\r\né', k=rng.randrange(1, 7))) for _ in range(3)]
        for _ in range(200)
    ]
    csv.writer(buffer).writerows(
        [header.split(","), *[[1, *row, 2] for row in text_rows]]
    )
    malformed_csv = f'\ufeff{header}\r\n\r\n1,NA,x"y,none,9\r\n2,a,b\n3,a,b,c,4,5\n4,a,"never\nclosed,5\r'
    files = [
        ("users", buffer.getvalue()),
        ("users", malformed_csv),
        ("hotels", "place\nAlda"),
    ]
    files += [("users", None), ("other", "a\nb")]
    rows = [
        {"file_id": i, "dataset": dataset, "csv_text": text}
        for i, (dataset, text) in enumerate(files)
    ]

    assert sorted(
        import_deliveries(frame(spark, "csv_files", rows), output).collect()
    ) == [
        *[
            (0, record_number, "users", "stored", row)
            for record_number, row in enumerate(text_rows, 1)
        ],
        (1, 1, "users", "stored", [None, 'x"y', "none"]),
        (1, 2, "users", "field_count", None),
        (1, 3, "users", "field_count", None),
        (1, 4, "users", "open_quote", None),
        (2, 1, "hotels", "missing_columns", None),
    ]
    quarantine_df = spark.read.parquet(
        get_current_version_path(spark, f"{output}/bookings") + "/quarantine"
    )
    raw_texts = sorted(row.raw_text for row in quarantine_df.collect())
    assert raw_texts == ["2,a,b", "3,a,b,c,4,5", '4,a,"never\nclosed,5\r', "Alda"]
