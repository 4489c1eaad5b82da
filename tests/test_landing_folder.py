"""Test jobs against an on-disk landing folder of synthetic files, some deliberately malformed."""

from __future__ import annotations

import time
from pathlib import Path

import pytest

from orderlake import schema
from orderlake.plans import intake, stages
from orderlake.plans.rebuild import rebuild_from_uploads
from orderlake.sources.landing_folder import LandingFolder
from orderlake.streaming import folder_watch
from orderlake.streaming.folder_watch import FolderWatch
from tests.builders import to_multiset, csv_bytes, line

VALID_CSV = csv_bytes(line())
LARGE_CSV = csv_bytes(
    *(line(n, region="Île 😀") for n in range(100, 400)), lineterminator="\r\n"
)

FILES = {
    "landing/shop 1/a+b%20é.csv": (VALID_CSV, "accepted"),
    "landing/_b.csv": (VALID_CSV, "accepted"),
    "landing/.c.csv": (VALID_CSV, "accepted"),
    "landing/_shop/x=1/d:[*].csv": (VALID_CSV, "accepted"),
    "landing/large.csv": (LARGE_CSV, "accepted"),
    "landing/one long line.csv": (VALID_CSV + "😀".encode() * 2000, "accepted"),
    "landing/bad at the end.csv": (LARGE_CSV + b"\xff", "unreadable"),
    "landing/no header.csv": (LARGE_CSV[200:], "missing_columns"),
    "landing/no bytes+%.csv": (b"", "empty"),
    "landing/notes.txt": (b"x", "invalid_type"),
    "elsewhere/a.csv": (b"", "ignored"),
}


@pytest.fixture
def folder(spark, tmp_path) -> LandingFolder:
    (tmp_path / "my bucket").mkdir()
    return LandingFolder(
        spark, str(tmp_path / "my bucket"), piece_bytes=1001, folders_per_task=2
    )


def put(folder: LandingFolder, key: str, content: bytes) -> Path:
    file = Path(folder.path, key)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    return file


@pytest.mark.parametrize("mode", ["batch", "on arrival"])
def test_returns_validation_result_for_every_file(lake, folder, mode):
    for key, (content, _) in FILES.items():
        put(folder, key, content)
    if mode == "batch":
        validation_df = intake.ingest_uploads(lake, folder)
    else:
        validation_df = FolderWatch(lake, folder).catch_up()
    assert to_multiset(validation_df, "object_key", "length", "reason") == {
        (key, len(content), reason): 1 for key, (content, reason) in FILES.items()
    }


def test_tolerates_unreadable_files_and_skips_reading_ignored_files(folder):
    files = [put(folder, key, VALID_CSV) for key in ("landing/a.csv", "archive/b.zip")]
    listing = folder.listing()
    for file in files:
        file.unlink()
    validation_df, accepted_df = intake.check_files(folder, listing)
    assert (
        to_multiset(validation_df, "reason") == {"unreadable": 1, "ignored": 1}
        and accepted_df.isEmpty()
    )


def test_loads_large_file_and_extra_columns_without_data_loss(lake, folder):
    sku_rows = [line(sku=sku) for sku in ("a", "b", "b", "")]
    put(folder, "landing/large.csv", LARGE_CSV)
    put(
        folder,
        "landing/skus.csv",
        csv_bytes(*sku_rows, columns=[*schema.SALES_COLUMNS, "sku"]),
    )
    rebuild_from_uploads(lake, folder, keep_extras=True)
    assert lake.raw.read().count() > 10
    expected = [(1, "a"), (1, "b"), *((n, None) for n in range(100, 400))]
    assert to_multiset(
        lake.sql("SELECT order_id, sku FROM curated_orders")
    ) == dict.fromkeys(expected, 1)
    assert tuple(stages.read_quality_report(lake).first()) == (
        304,
        1,
        1,
        0,
        0,
        0,
        0,
        302,
    )


def test_processes_each_file_version_exactly_once_despite_interruption(
    lake, folder, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    put(folder, "landing/other.csv", csv_bytes(line(9)))
    put(folder, "landing/sales.csv", csv_bytes(line(1, revenue=10.0)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folder_watch, "publish_upload", raise_interrupted)
        FolderWatch(lake, folder).catch_up()
    put(folder, "landing/sales.csv", csv_bytes(line(2, revenue=20.0)))
    FolderWatch(lake, folder).catch_up()
    put(folder, "landing/sales.csv", b"")
    FolderWatch(lake, folder).catch_up()

    assert to_multiset(
        FolderWatch(lake, folder).catch_up(), "object_key", "version", "total_revenue"
    ) == {
        ("landing/other.csv", 1, 18.0): 1,
        ("landing/sales.csv", 1, 10.0): 1,
        ("landing/sales.csv", 2, 20.0): 1,
        ("landing/sales.csv", 3, None): 1,
    }
    assert to_multiset(lake.raw.read(), "raw_key", "content") == {
        ("raw/other.csv", csv_bytes(line(9))): 1,
        ("raw/sales.csv", csv_bytes(line(2, revenue=20.0))): 1,
    }
    assert to_multiset(lake.aggregated.read(), "total_revenue") == {20.0: 1}


def test_running_watcher_detects_new_files(lake, folder):
    query = FolderWatch(lake, folder).start("100 milliseconds")
    try:
        put(folder, "landing/late.txt", b"x")
        deadline = time.monotonic() + 120
        while (
            len(query.recentProgress) < 2
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    finally:
        query.stop()
    assert to_multiset(lake.spark.read.parquet(lake.path("file_runs")), "reason") == {
        "invalid_type": 1
    }
