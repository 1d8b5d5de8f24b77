import json
import math
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from scaletrend.jobs import closed_accounts
from scaletrend.jobs.daily import refresh_daily
from scaletrend.jobs.erasure import erase_subjects, erased_files
from scaletrend.jobs.exports import current_export, export_documents
from scaletrend.jobs.imports import import_documents
from scaletrend.plans import ingest, ingest_sql
from scaletrend.streaming import live_tables
from scaletrend.streaming.archive import archive_input
from scaletrend.streaming.ingest import stream_manual_entries
from tests.builders import (
    at,
    entry,
    reading,
    stop_before_commit,
    subject,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows, run_sql


def test_exported_values_round_trip_exactly(spark, data_dir):
    exported_df = ingest.export_documents(spark, data_dir).drop("body")
    assert_same_rows(
        exported_df, run_sql(ingest_sql.EXPORTED_VALUES, data_dir), tolerance=0
    )


def test_export_writes_three_document_formats_replaces_previous_and_can_be_imported(
    spark, site
):
    site.store_readings(
        reading(
            "a",
            0,
            0.1 + 0.2,
            None,
            source="Summary",
            ingested_at=at(0),
            body_fat=math.nan,
        ),
        reading("a", 0, 80.0, 1, source="summary", ingested_at=at(1, 8, 0, 30)),
        reading(
            "a",
            0,
            math.inf,
            2,
            source="manual",
            ingested_at=at(1) + timedelta(milliseconds=250),
        ),
        reading("a", 0, 81.0, 3, source="manual", body_fat=20.5),
        reading("a", 0, 82.0, 4, date=None),
    )
    for _ in range(2):
        exported_df = export_documents(spark, site.store_path, site.path("export"))
    common_fields = {"date": "2025-07-24", "bodyFat": None}
    assert [
        json.loads(body) for _, body in to_sorted_tuples(exported_df, "doc_id", "body")
    ] == [
        common_fields | {"weight": 0.1 + 0.2},
        common_fields
        | {"weight": 80, "scraped_at": "2025-07-25T08:00:30", "source": "summary"},
        common_fields | {"weight": None, "entryTime": "2025-07-25T00:00:00.250000"},
        common_fields | {"weight": 81, "bodyFat": 20.5, "entryTime": None},
    ]
    assert to_sorted_tuples(site.store.quarantine.read(), "item_id", "reason") == [
        ("2025-07-24_4", "undated")
    ]
    imported_df = import_documents(
        spark, current_export(spark, site.path("export")), site.path("copy")
    )
    assert to_sorted_tuples(imported_df, "weight") == [
        (None,),
        (0.1 + 0.2,),
        (80.0,),
        (81.0,),
    ]


def test_erasure_rewrites_only_tables_containing_closed_accounts(spark, site):
    site.store_readings(*(reading("open", n, 80.0) for n in range(3)))
    site.set_marker("open", "group", None)
    site.set_marker("closed", "group", None)
    site.store.markers.upsert(
        site.store.markers.read()
        .filter("subject_id = 'closed'")
        .selectExpr("*", "true deleted")
    )
    log_files = site.store.scan_measurements().inputFiles()
    site.enrol(subject("closed"))
    erase_subjects(spark, site.store_path, site.subjects_path)
    assert site.store.scan_measurements().inputFiles() == log_files
    assert to_sorted_tuples(site.store.markers.on_file(), "subject_id") == [("open",)]


def test_erasure_covers_live_tables_and_exports_and_persists_after_stream_restart(
    spark, site
):
    output_paths = {"live_path": site.path("live"), "export_path": site.path("export")}

    def stream_readings(offset: int, weight: float) -> list[dict]:
        readings = [
            reading(subject_id, offset, weight) for subject_id in ("closed", "open")
        ]
        site.enrol(subject("closed"), subject("open"))
        paths = (
            site.land_readings(*readings),
            site.subjects_path,
            output_paths["live_path"],
        )
        live_tables.stream_progress(
            spark, *paths, site.stream_options()
        ).awaitTermination()
        return readings

    site.store_readings(*stream_readings(0, 80.0))
    export_documents(spark, site.store_path, output_paths["export_path"])
    site.enrol(subject("closed"))
    report_df = erase_subjects(
        spark, site.store_path, site.subjects_path, **output_paths
    )
    erased_tables = [
        "live_deciding_days",
        "live_progress",
        "live_progress_days",
        "measurements",
    ]
    assert to_sorted_tuples(report_df.filter("erased"), "table_name", "rows_after") == [
        (name, 0) for name in erased_tables
    ]
    dirs_to_delete = erased_files(spark, site.store_path, **output_paths)
    stream_readings(1, 79.0)

    progress_df = live_tables.LiveTables(
        spark, output_paths["live_path"]
    ).progress.read()
    assert to_sorted_tuples(
        progress_df, "subject_id", "start_weight", "latest_weight"
    ) == [("open", 80.0, 79.0)]
    files = (
        file for path in output_paths.values() for file in Path(path).rglob("part-*")
    )
    retained_files = [
        file
        for file in files
        if not any(file.is_relative_to(folder) for folder in dirs_to_delete)
    ]
    rows = [
        row
        for file in retained_files
        if file.suffix == ".parquet"
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    exported_docs = [
        json.loads(line)
        for file in retained_files
        if file.suffix == ".json"
        for line in file.read_text().splitlines()
    ]
    assert {row["subject_id"] for row in rows if "subject_id" in row} == {"open"}
    assert [document["subject_id"] for document in exported_docs] == ["open"]


def test_archives_each_file_exactly_once_and_permanently_erases_closed_accounts(
    spark, site
):
    def run_archive(input_path: str) -> None:
        archive_input(
            spark, "manual_entries", input_path, site.store_path, site.stream_options(1)
        ).awaitTermination()

    site.land(
        "entries",
        entry("open", 1, 0, 8.0),
        entry("closed", 1, 0, 80.0),
        "a made-up line that is not JSON",
    )
    entries_path = site.land("entries", entry("open", 1, 0, 8.0))
    with stop_before_commit("manual_entries", 2), pytest.raises(
        StreamingQueryException
    ):
        run_archive(entries_path)
    site.enrol(subject("closed"))
    report_df = erase_subjects(spark, site.store_path, site.subjects_path)
    assert to_sorted_tuples(report_df.filter("erased")) == [
        ("manual_entries", "closed", True, 1, 0)
    ]

    run_archive(
        site.land("entries", entry("open", 2, 0, 81.0), entry("closed", 2, 0, 80.0))
    )
    archived_rows = to_sorted_tuples(
        site.store.archive("manual_entries").read(), "subject_id", "weight"
    )
    assert archived_rows == [("open", 8.0), ("open", 8.0), ("open", 81.0)]
    assert site.store.blocked.read().count() == 1


def test_gzipped_export_stays_gzipped_and_can_be_imported(spark, site):
    site.store_readings(reading("a", 0, 80.5), reading("b", 1, 70.25))
    export_documents(spark, site.store_path, site.path("export"), gzipped=True)
    export_documents(spark, site.store_path, site.path("export"))
    export_dir = current_export(spark, site.path("export"))
    assert {file.suffix for file in Path(export_dir).glob("part-*")} == {".gz"}
    imported_df = import_documents(spark, export_dir, site.path("other store"))
    assert to_sorted_tuples(imported_df, "subject_id", "weight") == [
        ("a", 80.5),
        ("b", 70.25),
    ]
