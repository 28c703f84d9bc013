"""The ``feedmill`` command: run the layer jobs, streams and reports, and look after the tables."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmill.catalog import get_named_queries
from feedmill.plans import bronze, erasure, gold, refresh, retraction, silver, update
from feedmill.session import build_session
from feedmill.sources.feeds import CUSTOMERS, FEEDS, INVENTORY, SALES, Feed
from feedmill.sources.landing import LandedFiles
from feedmill.storage.lakehouse import Lakehouse
from feedmill.storage.table import Table
from feedmill.streaming import ingest, monitors, sales
from feedmill.streaming.runtime import (
    Source,
    StreamOptions,
    stream_from_bronze,
    stream_from_folder,
)

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# The tables that a stream can keep current, with the job and the feeds that it watches.
STREAMS = {
    "silver.live_sales": (sales.keep_sales, [SALES]),
    "gold.live_daily_revenue": (sales.keep_daily_revenue, [SALES]),
    "gold.live_product_performance": (sales.keep_product_performance, [SALES]),
    "gold.live_customer_summary": (sales.keep_customer_summary, [SALES, CUSTOMERS]),
    "gold.live_low_stock": (monitors.keep_low_stock, [INVENTORY]),
    "gold.live_feed_quality": (monitors.keep_feed_quality, [SALES]),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is _list:
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feedmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = args.command(spark, args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all three layers from the landing folder."""
    lakehouse = _lakehouse(spark, args)
    refresh.start(args.landing, lakehouse)
    return refresh.summary(lakehouse)


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Finish a refresh that stopped halfway."""
    lakehouse = _lakehouse(spark, args)
    refresh.resume(lakehouse)
    return refresh.table_states(lakehouse)


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load only the new files and bring all three layers up to date."""
    lakehouse = _lakehouse(spark, args)
    update.run(args.landing, lakehouse, args.strict)
    return refresh.summary(lakehouse)


def _bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild Bronze from the landing folder."""
    return bronze.load_layer(args.landing, _lakehouse(spark, args).bronze)


def _silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild Silver from stored Bronze."""
    lakehouse = _lakehouse(spark, args)
    versions = bronze.stored_versions(lakehouse.bronze)
    return silver.build_layer(
        bronze.read_stored_feeds(lakehouse.bronze), lakehouse.silver, versions
    )


def _gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild Gold from stored Silver."""
    lakehouse = _lakehouse(spark, args)
    return gold.build_layer(lakehouse.silver, lakehouse.gold)


def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the malformed lines of the landing folder, with their file and line number."""
    deliveries = [LandedFiles.from_folder(spark, args.landing, feed) for feed in FEEDS]
    return bronze.quarantine_corrupt_records(deliveries, _lakehouse(spark, args).bronze)


def _unmatched(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the landed values that fill no Bronze column, with their file, line and field."""
    return bronze.store_unmatched_fields(args.landing, _lakehouse(spark, args).bronze)


def _withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take recalled sales files out of Silver and Gold; Bronze keeps them for audit."""
    lakehouse = _lakehouse(spark, args)
    retraction.withdraw_files(lakehouse, spark.createDataFrame(args.files, "string"))
    return refresh.summary(lakehouse)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the details of inactive customers, and name the old folders that still hold them."""
    for folder in erasure.erase_inactive(_lakehouse(spark, args), args.inactive_since):
        print(f"still to be deleted: {folder}")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append a feed's CSV files to Bronze as they land."""
    feed = FEEDS_BY_NAME[args.feed]
    namespace = _lakehouse(spark, args).bronze
    options = StreamOptions(interval=args.interval)
    ingest.load_new_files(args.landing, feed, namespace, args.strict, options)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep live tables current from the rows that are published in Bronze."""
    lakehouse = _lakehouse(spark, args)
    options = StreamOptions(interval=args.interval)

    def source(feed: Feed) -> Source:
        if args.source:
            return stream_from_folder(
                spark, f"{args.source}/{feed.table}", feed, options
            )
        return stream_from_bronze(lakehouse.bronze, feed)

    def start(name: str) -> StreamingQuery:
        job, feeds = STREAMS[name]
        offered = {
            "state": lakehouse.silver,
            "table": lakehouse.gold.table(name.partition(".")[2]),
            "inventory": lakehouse.silver.table(INVENTORY.name),
        }
        wanted = offered.keys() & inspect.signature(job).parameters
        return job(
            *map(source, feeds),
            options=options,
            **{key: offered[key] for key in wanted},
        )

    running = [start(name) for name in dict.fromkeys(args.tables)]
    while running:
        running = [stream for stream in running if not stream.awaitTermination(1)]


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a stored table, or an earlier version of it."""
    return _resolve_table(spark, args).read(args.version)


def _history(spark: SparkSession, args: Namespace) -> None:
    """List a table's versions."""
    for version in _resolve_table(spark, args).history():
        print(
            version.number,
            version.written_at,
            version.operation,
            version.tags,
            sep="\t",
        )


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Make an earlier version of a table current again."""
    _resolve_table(spark, args).restore(args.version)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Store a table in few files again, after many appends."""
    _resolve_table(spark, args).compact()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables, such as retail_gold.daily_revenue."""
    _lakehouse(spark, args).publish()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a lakehouse or on a folder of extracts."""
    query = get_named_queries()[args.name]
    given = {
        "as_of": args.as_of,
        "into": args.into and Lakehouse.at(spark, args.into, args.prefix),
    }
    given = {name: value for name, value in given.items() if value}
    for name in given.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{name.replace('_', '-')}")
    return query(spark, args.data, **given)


def _list() -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse.at(spark, args.root, args.prefix)


def _resolve_table(spark: SparkSession, args: Namespace) -> Table:
    layer, _, name = args.table.partition(".")
    return _lakehouse(spark, args).layer(layer).table(name)


def _build_parser() -> ArgumentParser:
    shared_options = (ArgumentParser(add_help=False) for _ in range(6))
    stored, landing, strict, table, shown, streamed = shared_options
    stored.add_argument("--root", required=True, help="folder of the lakehouse")
    stored.add_argument(
        "--prefix", default="retail", help="start of the namespaces' names"
    )
    landing.add_argument(
        "--landing", required=True, help="folder of the vendors' CSV files"
    )
    strict.add_argument(
        "--strict", action="store_true", help="refuse files with other columns"
    )
    table.add_argument("table", help="layer and name, such as gold.daily_revenue")
    shown.add_argument("--rows", type=int, default=20, help="how many rows to print")
    shown.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    streamed.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )

    parser = ArgumentParser(prog="feedmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.removeprefix("_")
        sub = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(command=run)
        return sub

    for run in (_refresh, _bronze, _quarantine, _unmatched):
        command(run, landing, stored, shown)
    command(_update, landing, strict, stored, shown)
    for run in (_resume, _silver, _gold):
        command(run, stored, shown)
    for run in (_history, _compact):
        command(run, table, stored)
    command(_show, table, stored, shown).add_argument("--version", type=int)
    command(_rollback, table, stored).add_argument("--version", type=int, required=True)
    command(_withdraw, stored, shown).add_argument(
        "files", nargs="+", help="names of sales files"
    )
    command(_erase, stored).add_argument(
        "--inactive-since", type=date.fromisoformat, required=True
    )
    command(_sql, stored, shown).add_argument("statement")
    command(_ingest, landing, strict, stored, streamed).add_argument(
        "feed", choices=FEEDS_BY_NAME
    )
    stream = command(_stream, stored, streamed)
    stream.add_argument("tables", nargs="+", choices=STREAMS)
    stream.add_argument(
        "--source", help="follow Parquet files in <source>/raw_<feed> instead"
    )
    query = command(_query, shown)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument(
        "--data", required=True, help="a lakehouse's root or a folder of extracts"
    )
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="last day of the reporting period"
    )
    query.add_argument(
        "--into", help="root of a lakehouse in which to keep the query's table"
    )
    query.add_argument(
        "--prefix", default="retail", help="start of that lakehouse's namespaces"
    )
    command(_list)
    return parser
