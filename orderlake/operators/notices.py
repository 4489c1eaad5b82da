"""Deduplicate upload notifications and match them to object versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import validation
from orderlake.operators.running import with_running
from orderlake.operators.validation import DEFAULT_POLICY, LandingPolicy

OBJECT_LOCATION_COLUMNS = ("bucket", "object_key")


def deduplicate_notifications(events: DataFrame) -> DataFrame:
    """Keep each notification's earliest delivery and add its first record's object location.

    ``events`` may be a stream. Only the first record of a notification is processed.
    """
    first_record = F.get("records", 0)
    return (
        events.groupBy("event_id")
        .agg(
            F.min_by("records", "received_at").alias("records"),
            F.min("received_at").alias("received_at"),
        )
        .withColumns({name: first_record[name] for name in OBJECT_LOCATION_COLUMNS})
    )


def join_uploads_as_of(notifications: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join each notification to the latest upload at its object location as of ``received_at``.

    ``upload`` is a struct of the non-location columns of ``uploads``, or null if none matches.

    An equi-join on location would pair every notification for a hot key with every version of the
    object. Instead, both inputs are unioned into one timeline per location, and each notification
    takes the preceding upload.
    """
    upload_struct = F.struct(
        *(name for name in uploads.columns if name not in OBJECT_LOCATION_COLUMNS)
    )
    upload_events = uploads.select(
        *OBJECT_LOCATION_COLUMNS,
        F.col("uploaded_at").alias("moment"),
        F.lit(False).alias("is_notice"),
        F.col("upload_id").alias("id"),
        upload_struct.alias("version"),
    )
    notification_events = notifications.select(
        *OBJECT_LOCATION_COLUMNS,
        F.col("received_at").alias("moment"),
        F.lit(True).alias("is_notice"),
        F.col("event_id").alias("id"),
    )
    timeline = with_running(
        upload_events.unionByName(notification_events, allowMissingColumns=True),
        OBJECT_LOCATION_COLUMNS,
        ["moment", "is_notice", "id"],
        previous={"upload": F.col("version")},
    )
    return timeline.filter("is_notice").select(
        F.col("id").alias("event_id"),
        F.col("moment").alias("received_at"),
        *OBJECT_LOCATION_COLUMNS,
        "upload",
    )


def notice_outcomes(
    notifications: DataFrame,
    validation_results: DataFrame,
    policy: LandingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each notification's own rejection reason, or else its upload's validation result.

    Failures include an ``alert`` message for whoever needs to take action.
    """
    uploads = validation_results.select(
        *OBJECT_LOCATION_COLUMNS,
        "uploaded_at",
        "upload_id",
        "reason",
        "missing_columns",
    )
    rejection_reason = F.when(
        F.isnull("bucket") | F.isnull("object_key"), "bad_event"
    ).otherwise(validation.check_object_key(F.col("object_key"), policy))
    upload = F.when(rejection_reason.isNull(), F.col("upload"))
    return (
        join_uploads_as_of(notifications, uploads)
        .select(
            "event_id",
            "received_at",
            *OBJECT_LOCATION_COLUMNS,
            upload["upload_id"].alias("upload_id"),
            F.coalesce(rejection_reason, upload["reason"], F.lit("not_found")).alias(
                "reason"
            ),
            upload["missing_columns"].alias("missing_columns"),
        )
        .withColumn("status_code", validation.status_code(F.col("reason")))
        .withColumn("alert", validation.alert_message())
        .drop("missing_columns")
    )
