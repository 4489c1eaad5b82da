from __future__ import annotations

from orderlake import schema
from orderlake.operators.validation import LandingPolicy, accepted, validate
from orderlake.plans import intake
from tests.builders import HEADER, to_multiset, csv_bytes, make_df, line, moment, upload

VALID_CSV = csv_bytes(line())

# Synthetic uploads, some deliberately malformed, with their expected status code and reason.
CASES = [
    (upload(1, VALID_CSV, "other/a.csv"), 200, "ignored"),
    (upload(2, b"", "landing/a.json"), 400, "invalid_type"),
    (upload(3, b""), 400, "empty"),
    (upload(4, VALID_CSV + b"\xff"), 500, "unreadable"),
    (upload(5, b"\n" + VALID_CSV), 400, "missing_columns"),
    (
        upload(6, b"\xef\xbb\xbf" + VALID_CSV.replace(b"region", b"Region")),
        400,
        "missing_columns",
    ),
    (upload(7, HEADER), 200, "accepted"),
    (upload(8, VALID_CSV, "landing/x/_A.CSV"), 200, "accepted"),
]


def test_validates_all_uploads_and_ingests_only_accepted_ones(spark, lake):
    validation_df = intake.ingest_uploads(
        lake, make_df(spark, [case[0] for case in CASES], schema.UPLOADS)
    )

    assert to_multiset(validation_df, "upload_id", "status_code", "reason") == {
        (row["upload_id"], status, reason): 1 for row, status, reason in CASES
    }
    assert to_multiset(lake.raw.read(), "raw_key", "content") == {
        ("raw/file7.csv", HEADER.encode()): 1,
        ("raw/_A.CSV", VALID_CSV): 1,
    }
    alerts = dict(
        spark.read.parquet(lake.path("alerts")).select("upload_id", "message").collect()
    )
    assert sorted(alerts) == [2, 3, 4, 5, 6]
    assert (
        alerts[6]
        == "landing/file6.csv: The header lacks required columns: order_id, region"
    )


def test_landing_policy_is_configurable(spark):
    policy = LandingPolicy("in/", ".TXT", ("id",), "kept/")
    uploads_df = make_df(
        spark, [upload(1, "id,x", "in/a.txt"), upload(2, VALID_CSV)], schema.UPLOADS
    )
    assert to_multiset(validate(uploads_df, policy), "raw_key") == {
        "kept/a.txt": 1,
        None: 1,
    }
    assert to_multiset(accepted(uploads_df, policy), "upload_id") == {1: 1}


def test_promotes_latest_accepted_upload_per_filename_deterministically(spark, lake):
    latest_content = csv_bytes(line(2))
    versions = [
        upload(9, VALID_CSV, "landing/a.csv", at=0),
        upload(2, latest_content, "landing/x/a.csv", at=5),
        upload(1, VALID_CSV, "landing/y/a.csv", at=5),
        upload(3, b"", "landing/a.csv", at=9),
    ]
    for rows in (versions, versions[::-1]):
        raw_df = intake.promote_latest(lake, make_df(spark, rows, schema.UPLOADS))
        actual = to_multiset(raw_df, "raw_key", "content", "replaced_uploads")
        assert actual == {("raw/a.csv", latest_content, 2): 1}


def test_cleans_and_reports_each_upload_independently(spark, lake):
    rows_with_notes = [line(note="a"), line(note="a"), line(note="b"), line(note="")]
    uploads = [
        upload(1, csv_bytes(*rows_with_notes, columns=["note", *schema.SALES_COLUMNS])),
        upload(2, csv_bytes(line(), line(quantity="2.0"), line(quantity=0))),
        upload(3, VALID_CSV),
        upload(4, HEADER),
    ]
    cleaned_df = intake.clean_uploads(lake, make_df(spark, uploads, schema.UPLOADS))

    actual = sorted((row.upload_id, row.extras) for row in cleaned_df.collect())
    assert actual == [(1, ["note=a"]), (1, ["note=b"]), (2, []), (3, [])]
    assert sorted(to_multiset(intake.read_upload_reports(lake)).elements()) == [
        (1, 4, 1, 1, 0, 0, 0, 0, 2),
        (2, 3, 1, 0, 1, 0, 0, 0, 1),
        (3, 1, 0, 0, 0, 0, 0, 0, 1),
        (4, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_promotion_preserves_unrelated_and_newer_raw_files(spark, lake):
    batches = [
        [upload(1, VALID_CSV, at=5)],
        [upload(2, VALID_CSV), upload(3, VALID_CSV, "landing/file1.csv")],
    ]
    for rows in batches:
        raw_df = intake.promote_latest(lake, make_df(spark, rows, schema.UPLOADS))
    assert to_multiset(raw_df, "raw_key", "upload_id") == {
        ("raw/file1.csv", 1): 1,
        ("raw/file2.csv", 2): 1,
    }


def test_monthly_promotion_is_idempotent(spark, lake):
    for _ in range(2):
        intake.promote_month(
            lake,
            make_df(spark, [upload(1, VALID_CSV)], schema.UPLOADS),
            moment().date(),
        )
    assert to_multiset(intake.raw_history(lake).read(), "upload_id", "action") == {
        (1, "added"): 1
    }
    assert to_multiset(lake.raw.read(), "upload_id") == {1: 1}
