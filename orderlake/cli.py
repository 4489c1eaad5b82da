"""Run the jobs, streams and reports of an order lake."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.dates import KNOWN_FORMATS
from orderlake.operators.enrichment import DEFAULT_TERMS, Terms
from orderlake.operators.summary import preview
from orderlake.plans import compaction, incremental, sql, stages, withdrawal
from orderlake.plans.rebuild import rebuild, rebuild_from_uploads
from orderlake.queries import (
    customers,
    estimates,
    quality,
    sales,
    steps,
    streams,
    uploads,
    zones,
)
from orderlake.session import build_session
from orderlake.sources.csv_files import read_csv, read_csv_inferred
from orderlake.sources.feed import LANDING_FILES, RAW_ORDERS, UPLOAD_EVENTS
from orderlake.sources.keyed_zone import Buckets
from orderlake.sources.lake import IncrementalLake, Lake, open_lake
from orderlake.sources.landing_folder import LandingFolder
from orderlake.streaming import orders
from orderlake.streaming.folder_watch import FolderWatch
from orderlake.streaming.ingest import ingest_uploads
from orderlake.streaming.job import StreamJob
from orderlake.streaming.notices import upload_notices

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (uploads, quality, steps, zones, streams, sales, customers, estimates)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = ("ingest", "notices", "curated", "summary", "quality", "trailing", "latest")


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    options.command(build_session(), options)


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild every zone, the quality report and the tables."""
    lake = _open_lake(spark, options)
    if options.order_buckets:
        lake = IncrementalLake(
            spark, lake.root, lake.database, Buckets(*options.order_buckets)
        )
    run = {"run_id": options.run_id, "terms": _build_processing_config(options)}
    if options.bucket:
        folder = LandingFolder(spark, options.bucket)
        summary = rebuild_from_uploads(
            lake, folder, keep_extras=not options.drop_extras, **run
        )
    elif options.csv and options.infer_types:
        summary = rebuild(lake, read_csv_inferred(spark, options.csv), **run)
    elif options.csv:
        layout = {
            "keep_extras": not options.drop_extras,
            "multiline": options.multiline,
        }
        summary = rebuild(lake, read_csv(spark, options.csv, **layout), **run)
    else:
        summary = rebuild(lake, spark.read.parquet(options.raw), **run)
    preview(summary).show()


def _load(spark: SparkSession, options: Namespace) -> None:
    """Add new rows to an incremental lake, and redo the months that they touch."""
    lake = _open_incremental_lake(spark, options)
    raw = spark.read.parquet(options.raw)
    incremental.refresh_summary(
        lake, raw, options.load_id, terms=_build_processing_config(options)
    )


def _correct(spark: SparkSession, options: Namespace) -> None:
    """Replace resent orders in an incremental lake, and redo the months that they touch."""
    lake = _open_incremental_lake(spark, options)
    raw = spark.read.parquet(options.raw)
    incremental.propagate_corrections(
        lake, raw, options.load_id, terms=_build_processing_config(options)
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Move undated curated rows to their months, using the fallback date formats."""
    incremental.backfill_undated(
        _open_lake(spark, options), _build_processing_config(options, KNOWN_FORMATS)
    ).show()


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Take the loads with too many invalid rows back out of an incremental lake."""
    lake = _open_incremental_lake(spark, options)
    raw = spark.read.parquet(options.raw)
    loads = withdrawal.find_bad_loads(raw, options.max_invalid)
    withdrawal.roll_back_loads(
        lake, raw, loads, terms=_build_processing_config(options)
    ).show()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge small curated files, and fold corrections into the processed zone."""
    lake = _open_lake(spark, options)
    if isinstance(lake, IncrementalLake):
        lake.processed.compact()
    compaction.compact_curated(lake).show()


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over the tables curated_orders and sales_summary."""
    lake = _open_lake(spark, options)
    stages.register_tables(lake)
    if options.store:
        sql.materialize_query(lake, options.store, options.text).show()
    else:
        lake.sql(options.text).show()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Follow a table of the feed or a bucket, until caught up or for good."""
    job = _build_stream_job(spark, options)
    if options.interval:
        job.start(options.interval).awaitTermination()
    else:
        job.catch_up().show()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one job or report on the tables of the feed."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_stream_job(
    spark: SparkSession, options: Namespace
) -> StreamJob | FolderWatch:
    lake = _open_lake(spark, options)
    terms = _build_processing_config(options)
    data_dir = options.data
    if options.bucket:
        if options.job != "ingest":
            raise SystemExit("Only the ingest stream can follow a bucket")
        return FolderWatch(lake, LandingFolder(spark, options.bucket), terms=terms)
    if options.job == "ingest":
        return ingest_uploads(lake, LANDING_FILES.stream(spark, data_dir), terms=terms)
    if options.job == "notices":
        events = UPLOAD_EVENTS.stream(spark, data_dir)
        return upload_notices(lake, events, LANDING_FILES.stream(spark, data_dir))
    follow = {
        "curated": partial(orders.curated_orders, terms=terms),
        "summary": partial(orders.sales_summary, terms=terms),
        "quality": orders.daily_quality,
        "trailing": orders.trailing_revenue,
        "latest": orders.latest_orders,
    }[options.job]
    return follow(lake, RAW_ORDERS.stream(spark, data_dir))


def _open_lake(spark: SparkSession, options: Namespace) -> Lake:
    return open_lake(spark, options.lake, options.database)


def _open_incremental_lake(spark: SparkSession, options: Namespace) -> IncrementalLake:
    lake = _open_lake(spark, options)
    if not isinstance(lake, IncrementalLake):
        raise SystemExit(
            f"{lake.root} takes no loads; rebuild it with --order-buckets first"
        )
    return lake


def _build_processing_config(
    options: Namespace, date_formats: Sequence[str] = DEFAULT_TERMS.date_formats
) -> Terms:
    return Terms(tuple(options.date_format or date_formats), options.tax_rate)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderlake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    on_lake = ArgumentParser(add_help=False)
    on_lake.add_argument(
        "--lake", required=True, help="root folder or URI of the zones"
    )
    on_lake.add_argument(
        "--database", default=Lake.database, help="database for the tables"
    )
    on_lake.add_argument("--tax-rate", type=float, default=DEFAULT_TERMS.tax_rate)
    on_lake.add_argument(
        "--date-format", action="append", help="repeat to add fallbacks"
    )

    def add(command: Callable[..., None], *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__[1:], parents=parents, help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    command = add(_rebuild, on_lake)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--bucket", help="folder of uploads, validated first")
    source.add_argument("--csv", help="CSV files that need no validation")
    source.add_argument("--raw", help="Parquet table of raw rows")
    command.add_argument(
        "--infer-types", action="store_true", help="take CSV types as found"
    )
    command.add_argument(
        "--multiline", action="store_true", help="CSV cells may span lines"
    )
    command.add_argument(
        "--drop-extras", action="store_true", help="keep only the sales columns"
    )
    command.add_argument(
        "--run-id", help="give the same one again to resume a stopped run"
    )
    command.add_argument(
        "--order-buckets",
        type=int,
        nargs=2,
        metavar=("COUNT", "SPAN"),
        help="lay the lake out to take loads, dealing runs of SPAN order ids to COUNT folders",
    )

    for loader in (_load, _correct):
        command = add(loader, on_lake)
        command.add_argument("--raw", required=True, help="Parquet table of raw rows")
        command.add_argument(
            "--load-id", required=True, help="give the same one again to retry"
        )

    command = add(_withdraw, on_lake)
    command.add_argument(
        "--raw", required=True, help="Parquet table of the raw rows of all loads"
    )
    command.add_argument(
        "--max-invalid", type=float, default=withdrawal.MAX_INVALID_SHARE
    )

    add(_backfill, on_lake)
    add(_compact, on_lake)

    command = add(_sql, on_lake)
    command.add_argument("text")
    command.add_argument(
        "--store", metavar="NAME", help="keep the rows in results/NAME"
    )

    command = add(_stream, on_lake)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder that holds the feed's tables")
    source.add_argument("--bucket", help="folder of uploads")
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )

    command = add(_query)
    command.add_argument(
        "--data", required=True, help="folder that holds the feed's tables"
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command.add_argument("--output", help="new folder to write the rows to, as Parquet")
    return parser
