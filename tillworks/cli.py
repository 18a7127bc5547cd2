"""Command-line interface. Each subcommand runs a job and shows or writes its result."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.audit import run_reject_audit
from tillworks.jobs.dashboard import serve_dashboard, build_dashboard_metrics
from tillworks.jobs.incremental import IncrementalSales
from tillworks.jobs.load import load_report, publish_tables, run_batch_load
from tillworks.jobs.maintenance import apply_statements, read_statements
from tillworks.jobs.transform import run_transform
from tillworks.operators.profiling import table_shapes
from tillworks.plans import ledger, star
from tillworks.plans.shop import Shop
from tillworks.queries.catalogue import all_queries
from tillworks.session import build_session
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.files import read_sources, source_shapes
from tillworks.storage.database import Database
from tillworks.storage.tables import Warehouse
from tillworks.streaming.features import CustomerFeatures
from tillworks.streaming.job import ValidatingJob, read_landing
from tillworks.streaming.orders import DailyRevenue, OrderIntake, ReturnMatches
from tillworks.streaming.web_log import AbandonedCarts, WebLogIntake

STREAM_JOBS = {
    "order_intake": OrderIntake,
    "daily_revenue": DailyRevenue,
    "return_matches": ReturnMatches,
    "web_log_intake": WebLogIntake,
    "abandoned_carts": AbandonedCarts,
    "customer_features": CustomerFeatures,
}

_ARGUMENTS = {
    "sources": {"help": "folder that holds the six source files"},
    "archive": {"help": "folder that holds the sources as Parquet tables"},
    "landing": {
        "help": "folder in which Parquet files arrive, in a subfolder per source"
    },
    "warehouse": {"help": "folder of the stored tables"},
    "log": {"help": "folder of the reject log"},
    "table": {"choices": list(star.TABLES)},
    "stored": {
        "help": "a stored table's path in the warehouse, such as copies/fact_sales"
    },
    "statements": {"type": read_statements, "help": "JSON file of updates and deletes"},
    "number": {"type": int, "help": "the delivery's number, counted from 0"},
    "statement": {"help": "a Spark SQL query"},
    "job": {"choices": list(STREAM_JOBS)},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day up to which recency is counted",
    },
    "--settings": {
        "type": Settings.from_file,
        "default": DEFAULTS,
        "help": "JSON file of rules",
    },
    "--target": {"help": "warehouse folder in which to keep what the query stores"},
    "--every": {"help": 'keep running at this interval, such as "5 minutes"'},
    "--batch-files": {
        "type": int,
        "default": 1_000,
        "help": "most files per source and batch",
    },
    "--database": {"action": "store_true", "help": "read the published tables instead"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--show": {"type": int, "default": 40, "help": "how many rows to show"},
}


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the source files and report their shapes."""
    return source_shapes(read_sources(spark, args.sources))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the four warehouse tables from the source files and return the load report."""
    as_of = args.as_of or date.today()
    return run_batch_load(spark, args.sources, args.warehouse, as_of, args.settings)


def _transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Like load, but also write and count each source's accepted and rejected rows."""
    sources = read_sources(spark, args.sources)
    warehouse = Warehouse(spark, args.warehouse)
    return run_transform(sources, warehouse, args.as_of or date.today(), args.settings)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append every rejected row of the source files to a log."""
    return run_reject_audit(spark, args.sources, args.log, args.settings)


def _deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a folder's new orders and returns into the incremental sales table."""
    sources = read_sources(spark, args.sources)
    master = Shop(sources, args.settings).master
    loader = IncrementalSales(Warehouse(spark, args.warehouse), master, args.settings)
    loader.merge(args.number, sources["orders"], sources["returns"])
    tables = {"orders": loader.orders, "returns": loader.returns}
    return ledger.reconcile_row_counts(
        {name: tables[name].written_in(args.number) for name in tables}
    )


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the dashboard metrics from the stored tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.database:
        database = Database.from_settings(spark)
        names = ("fact_sales", "dim_customers")
        metrics_df = build_dashboard_metrics(
            *(database.read(name, warehouse.read(name)) for name in names)
        )
    else:
        metrics_df = serve_dashboard(warehouse)
    return metrics_df.orderBy("visual", "sort_order")


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the four tables to the database and run the reports on the copies."""
    warehouse = Warehouse(spark, args.warehouse)
    database = Database.from_settings(spark)
    return load_report(
        database.store_all({name: warehouse.read(name) for name in star.TABLES})
    )


def _share(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the four tables to fixed Parquet folders under published/ and report on the copies."""
    return load_report(publish_tables(Warehouse(spark, args.warehouse)))


def _edit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Atomically apply a file of updates and deletes to a stored table."""
    table = Warehouse(spark, args.warehouse).table(args.stored)
    return apply_statements(table, args.statements).read()


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a warehouse table as CSV files."""
    warehouse = Warehouse(spark, args.warehouse)
    df = warehouse.read(args.table)
    export = warehouse.export(args.table).replace(df)
    print("Exported to", export.path)
    return export.read(df.schema)


def _tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the warehouse tables with their row and column counts."""
    warehouse = Warehouse(spark, args.warehouse)
    if not (names := warehouse.names()):
        raise SystemExit(f"no table is stored in {args.warehouse}")
    return table_shapes({name: warehouse.read(name) for name in names})


def _superseded(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the folders of old table versions that a retention job may expire."""
    folders = Warehouse(spark, args.warehouse).superseded_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on the warehouse tables."""
    Warehouse(spark, args.warehouse).register_views()
    return spark.sql(args.statement)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on landing files, with customers, products and rates from the archive."""
    job_cls = STREAM_JOBS[args.job]
    store = Warehouse(spark, f"{args.warehouse}/streams/{args.job}")
    if issubclass(job_cls, ValidatingJob):
        master = Shop.from_archive(spark, args.archive, args.settings).master
        job = job_cls(store, master, args.settings)
    else:
        job = job_cls(store, args.settings)
    streams = {
        s: read_landing(spark, args.landing, s, args.batch_files) for s in job.sources
    }
    job.start(streams, args.every).awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on the archive."""
    query = all_queries()[args.name]
    kwargs = {
        name: getattr(args, name) for name in ("target", "as_of") if getattr(args, name)
    }
    if unsupported := kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    return query(spark, args.archive, settings=args.settings, **kwargs)


_COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame], tuple[str, ...]] = {
    _extract: ("sources",),
    _load: ("sources", "warehouse", "--as-of", "--settings"),
    _transform: ("sources", "warehouse", "--as-of", "--settings"),
    _audit: ("sources", "log", "--settings"),
    _deliver: ("sources", "warehouse", "number", "--settings"),
    _dashboard: ("warehouse", "--database"),
    _publish: ("warehouse",),
    _share: ("warehouse",),
    _edit: ("warehouse", "stored", "statements"),
    _export: ("warehouse", "table"),
    _tables: ("warehouse",),
    _superseded: ("warehouse",),
    _sql: ("warehouse", "statement"),
    _stream: (
        "job",
        "landing",
        "archive",
        "warehouse",
        "--every",
        "--batch-files",
        "--settings",
    ),
    _query: ("name", "archive", "--target", "--as-of", "--settings"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillworks", description="A web shop's data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in (*arguments, "--output", "--show"):
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
