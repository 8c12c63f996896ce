"""Retail demand forecasting and inventory risk planning on Apache Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from shelfcast import plans
from shelfcast.errors import ShelfcastError
from shelfcast.functions.calendar import require_mondays
from shelfcast.jobs import modelling, publishing, replanning, reporting
from shelfcast.jobs.intake import take_in_exports
from shelfcast.jobs.planning import run_planning
from shelfcast.jobs.progress import STAGES
from shelfcast.models.demand import DEFAULT_SETTINGS, ModelSettings, fit_demand_model
from shelfcast.operators.forecasting import Trainer, recursive_mean_trainer
from shelfcast.operators.scorecards import build_sku_scorecards
from shelfcast.plans.retail import Retail
from shelfcast.session import build_session
from shelfcast.sources.inputs import read_dimensions
from shelfcast.sources.results import FORMATS, ResultFolder, write_result_table
from shelfcast.streaming import monitoring, sales, scoring, stock
from shelfcast.streaming.batches import read_file_stream

Command = Callable[[argparse.Namespace, ResultFolder], None]

_MAX_DISPLAY_ROWS = 50

# Each stream, with the input table whose rows it takes.
_STREAM_SOURCES = {
    "clean_sales": "sales_transactions",
    "weekly_demand": "sales_transactions",
    "feed_intake": "sales_feed",
    "reorder_alerts": "sales_feed",
    "forecast_tracking": "sales_feed",
    "stock_positions": "inventory_recounts",
    "score_requests": "score_requests",
}


def _get_query_folder(out: ResultFolder, name: str) -> ResultFolder:
    """Where a query keeps the tables that it writes on the way, apart from those of a planning run."""
    return out.subfolder("query_tables").subfolder(name)


def _build_model_settings(args: argparse.Namespace, out: ResultFolder) -> ModelSettings:
    searched = _get_query_folder(out, plans.model_settings_search.__name__)
    settings = modelling.best_settings(searched) if args.tuned else DEFAULT_SETTINGS
    return settings if args.trees is None else replace(settings, trees=args.trees)


def _build_trainer(args: argparse.Namespace, out: ResultFolder) -> Trainer:
    return (
        recursive_mean_trainer
        if args.baseline
        else partial(fit_demand_model, settings=_build_model_settings(args, out))
    )


def plan(args: argparse.Namespace, out: ResultFolder) -> None:
    """Run the planning stages, from the seven inputs to the fourteen result tables."""
    trainer = _build_trainer(args, out)
    stages = [stage for stage in STAGES if args.stage in (None, stage.name)]
    run_planning(
        args.inputs,
        out,
        trainer,
        args.cutoffs,
        stages,
        args.resume,
        args.date_format,
        args.forecast,
    )


def replan(args: argparse.Namespace, out: ResultFolder) -> None:
    """Plan the next cycle from a previous plan, new till lines and recounts."""
    deliveries = read_dimensions(
        out.spark, args.deliveries or args.inputs, ["sales_feed", "inventory_recounts"]
    )
    previous = replace(out, root=args.previous)
    changes = replanning.replan(
        args.inputs, previous, out, *deliveries.values(), _build_trainer(args, previous)
    )
    out.store_as_is("plan_changes", changes)


def report(args: argparse.Namespace, out: ResultFolder) -> None:
    """Store and print a finished run's top priorities and backtest summary, from its tables alone."""
    folder = out.subfolder(reporting.REPORT_FOLDER)
    folder.store_as_is("all_priorities", reporting.report_run(out))
    for name in ("top_priorities", "backtest_summary"):
        folder.read(name).sort(1).show(truncate=False)


def intake(args: argparse.Namespace, out: ResultFolder) -> None:
    """Roll up sales exports that each write dates their own way, and account for every record."""
    take_in_exports(dict(args.export), out)


def publish(args: argparse.Namespace, out: ResultFolder) -> None:
    """Publish a finished run as dashboard tables, buyers' lists and JSON scorecards."""
    publishing.publish_run(Retail(out.spark, args.inputs).catalog, out)


def dashboard(args: argparse.Namespace, out: ResultFolder) -> None:
    """Print the published dashboard for a category, a SKU or everything."""
    published = out.subfolder(publishing.DASHBOARD_FOLDER)
    if args.save:
        publishing.write_page(
            published, replace(out, root=args.save), args.category, args.sku
        )
    for title, panel in publishing.dashboard_page(
        published, args.category, args.sku
    ).items():
        print(title.capitalize())
        panel.show(args.rows, truncate=False)


def score(args: argparse.Namespace, out: ResultFolder) -> None:
    """Print the scorecards of some SKUs from a finished run, as JSON."""
    cards = build_sku_scorecards(
        out.read("sku_risk_scoring"), out.read("forecast_next_8_weeks"), args.skus
    )
    documents = dict(cards.select("sku_id", to_json(struct("*"))).take(len(args.skus)))
    print(*documents.values(), sep="\n")
    if unknown := [sku_id for sku_id in args.skus if sku_id not in documents]:
        raise ShelfcastError(f"Unknown SKUs: {', '.join(unknown)}")


def train(args: argparse.Namespace, out: ResultFolder) -> None:
    """Train the demand model on the ingested weekly demand and save it."""
    weekly = out.read("weekly_sku_demand_clean")
    catalog = Retail(out.spark, args.inputs).catalog
    modelling.train_model(out, weekly, catalog, _build_model_settings(args, out))


def reforecast(args: argparse.Namespace, out: ResultFolder) -> None:
    """Replace the forecast from the saved model and the ingested weekly demand, without training."""
    weekly = out.read("weekly_sku_demand_clean")
    catalog = Retail(out.spark, args.inputs).catalog
    modelling.refresh_forecast(out, weekly, catalog)


def query(args: argparse.Namespace, out: ResultFolder) -> None:
    """Run a ready-made query and store its rows under queries/NAME in the output folder."""
    function = getattr(plans, args.name)
    writes_tables = "out_dir" in inspect.signature(function).parameters
    options = (
        {"out_dir": _get_query_folder(out, args.name).root} if writes_tables else {}
    )
    rows = function(out.spark, args.inputs, **options)
    if out.fmt == "csv":
        rows = rows.withColumns(
            {
                name: to_json(name)
                for name, kind in rows.dtypes
                if kind.startswith("array")
            }
        )
    write_result_table(rows, out.path("queries", args.name), fmt=out.fmt)


def _start_stream(args: argparse.Namespace, out: ResultFolder) -> StreamingQuery:
    rows = read_file_stream(out.spark, args.landing, _STREAM_SOURCES[args.name])
    retail = Retail(out.spark, args.inputs)
    match args.name:
        case "clean_sales":
            return sales.start_clean_sales(rows, out, args.interval)
        case "weekly_demand":
            return sales.start_weekly_demand(rows, out, args.interval)
        case "feed_intake":
            return sales.start_feed_intake(rows, retail.sales, out, args.interval)
        case "reorder_alerts":
            if args.first_day is None:
                raise ShelfcastError(
                    "Reorder alerts need --first-day, the day after the stock snapshot"
                )
            return monitoring.start_reorder_alerts(
                rows, retail.stock, args.first_day, out, args.interval
            )
        case "forecast_tracking":
            return monitoring.start_forecast_tracking(
                rows, out.read("forecast_next_8_weeks"), out, args.interval
            )
        case "stock_positions":
            return stock.start_stock_positions(
                rows, retail.table("inventory_snapshot"), out, args.interval
            )
        case _:
            return scoring.start_score_requests(rows, out, args.interval)


def stream(args: argparse.Namespace, out: ResultFolder) -> None:
    """Take in the Parquet files of a landing folder, going on from where the last start stopped."""
    _start_stream(args, out).awaitTermination()


def monday(text: str) -> date:
    """A week, given on the command line as its Monday."""
    day = date.fromisoformat(text)
    require_mondays(day)
    return day


def _format_descriptions(descriptions: dict[str, str]) -> str:
    return "\n".join(
        f"{name}\n    {description}" for name, description in descriptions.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, names: Sequence[str] = (), inputs: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.formatter_class = argparse.RawDescriptionHelpFormatter
        options.set_defaults(command=command)
        if names:
            options.add_argument(
                "name", choices=names, metavar="NAME", help="one of those listed below"
            )
        if inputs:
            options.add_argument("inputs", help="folder of input tables")
        options.add_argument("outputs", help="folder of results")
        options.add_argument(
            "--format",
            choices=FORMATS,
            default="csv",
            help="format of the result tables",
        )
        return options

    planning = add(plan)
    planning.add_argument(
        "--stage", choices=[stage.name for stage in STAGES], help="run only this stage"
    )
    planning.add_argument(
        "--resume", action="store_true", help="keep the stages that have finished"
    )
    planning.add_argument(
        "--cutoffs",
        type=monday,
        nargs="+",
        default=(),
        help="last training week of each fold",
    )
    planning.add_argument(
        "--date-format",
        help="Spark pattern of the sales dates, such as 'dd/MM/yyyy HH:mm:ss'",
    )
    planning.add_argument(
        "--forecast",
        help="score risk on this CSV or Parquet forecast instead of the run's own",
    )
    cycling = add(replan)
    cycling.add_argument(
        "--previous", required=True, help="folder of the plan to follow"
    )
    cycling.add_argument(
        "--deliveries",
        help="folder of sales_feed and inventory_recounts, if not among the inputs",
    )
    for forecasting in (planning, cycling):
        forecasting.add_argument(
            "--baseline",
            action="store_true",
            help="forecast by a four-week mean, untrained",
        )
    for training in (planning, cycling, add(train)):
        training.add_argument(
            "--trees",
            type=int,
            help=f"number of trees; normally {DEFAULT_SETTINGS.trees}",
        )
        training.add_argument(
            "--tuned",
            action="store_true",
            help="use the settings kept by model_settings_search",
        )
    add(reforecast)
    add(publish)
    add(report, inputs=False)
    add(intake, inputs=False).add_argument(
        "--export",
        nargs=2,
        action="append",
        required=True,
        metavar=("PATH", "DATE_FORMAT"),
        help="may be repeated",
    )

    viewing = add(dashboard, inputs=False)
    viewing.add_argument("--category", help="show only this category")
    viewing.add_argument("--sku", help="show only this SKU, with its timeline")
    viewing.add_argument(
        "--rows",
        type=int,
        default=_MAX_DISPLAY_ROWS,
        help="rows to print of each panel",
    )
    viewing.add_argument(
        "--save", metavar="FOLDER", help="also store every panel in full"
    )
    add(score, inputs=False).add_argument("skus", nargs="+", metavar="SKU")

    querying = add(query, names=plans.__all__)
    querying.epilog = _format_descriptions(
        {name: getattr(plans, name).__doc__ for name in plans.__all__}
    )

    streaming = add(stream, names=list(_STREAM_SOURCES))
    streaming.epilog = _format_descriptions(
        {name: f"Takes files of {table}." for name, table in _STREAM_SOURCES.items()}
    )
    streaming.add_argument(
        "--landing", required=True, help="folder in which new files arrive"
    )
    streaming.add_argument(
        "--interval", help="keep running, with a batch this often, such as '5 minutes'"
    )
    streaming.add_argument(
        "--first-day", type=date.fromisoformat, help="the day after the stock snapshot"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        args.command(
            args, ResultFolder(spark or build_session(), args.outputs, args.format)
        )
    except ShelfcastError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0
