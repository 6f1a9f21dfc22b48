"""Command-line interface for running report jobs, streaming jobs and predefined queries."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame

from tillbook.books import Books
from tillbook.functions.money import decimals_as_doubles
from tillbook.jobs.mart import OrderMart
from tillbook.jobs.refresh import MonthlyFacts
from tillbook.jobs.release import ReleaseStoppedError, release_csv_reports
from tillbook.jobs.reports import ReportRun, run_csv_folder_reports, run_revenue_reports
from tillbook.jobs.rule_change import restate_reports
from tillbook.plans.catalog import Query, get_all_queries
from tillbook.rules import STANDARD_RULES, Rules
from tillbook.session import build_session
from tillbook.sources import files
from tillbook.sources.csv_exports import CsvOptions, DamagedCsvError
from tillbook.sources.feeds import FEEDS, MissingColumnsError, table_location
from tillbook.streaming.customers import LatestCustomers
from tillbook.streaming.orders import OrderBalances, OrderIntake, UnpaidOrderAlerts
from tillbook.streaming.payments import (
    DailyRevenue,
    PaymentDedup,
    PaymentHealth,
    RetryBursts,
)
from tillbook.streaming.sources import ChangedInputError, stream_feed

# Maps each streaming job name to its class and the `Books` attributes passed as static inputs.
_STREAM_JOBS = {
    "latest-customers": (LatestCustomers, []),
    "order-intake": (OrderIntake, ["customers"]),
    "order-balances": (OrderBalances, ["customers", "hot_keys"]),
    "unpaid-order-alerts": (UnpaidOrderAlerts, []),
    "daily-revenue": (DailyRevenue, ["orders_with_country"]),
    "payment-dedup": (PaymentDedup, []),
    "payment-health": (PaymentHealth, []),
    "retry-bursts": (RetryBursts, []),
}

_INPUT_ERRORS = (
    FileNotFoundError,
    MissingColumnsError,
    DamagedCsvError,
    ChangedInputError,
    ReleaseStoppedError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except _INPUT_ERRORS as exc:
        parser.exit(1, f"tillbook: {exc}\n")
    except (AnalysisException, SparkRuntimeException) as exc:
        # The first line names the missing column or malformed record; the rest is Spark internals.
        parser.exit(1, f"tillbook: {str(exc).splitlines()[0]}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillbook", description="Order and payment analytics."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    display = argparse.ArgumentParser(add_help=False)
    display.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print per result"
    )
    rules = _build_rules_parser()
    job = argparse.ArgumentParser(add_help=False, parents=[display, rules])
    job.add_argument("input_dir")
    job.add_argument("output_dir")

    commands.add_parser(
        "reports",
        parents=[job],
        help="write all reports from Parquet tables or CSV exports",
    ).set_defaults(run=_run_reports)

    commands.add_parser(
        "csv-reports",
        parents=[job],
        help="write the main reports from folders of unchecked CSV",
    ).set_defaults(run=_run_csv_reports)

    release = commands.add_parser(
        "release",
        parents=[job],
        help="publish the main reports if the CSV passes an audit",
    )
    release.add_argument(
        "--allowed-loss",
        type=float,
        default=0,
        metavar="SHARE",
        help="of each feed's records",
    )
    release.set_defaults(run=_run_release)

    commands.add_parser(
        "restate",
        parents=[job],
        help="write all reports under other rules, and show the changes",
    ).set_defaults(run=_run_restate)

    figures = commands.add_parser(
        "figures", parents=[display], help="show the key figures of a stored order mart"
    )
    figures.add_argument("mart_dir", help="the output folder of order_mart_job")
    figures.set_defaults(run=_run_figures)

    refresh = commands.add_parser(
        "refresh",
        parents=[job],
        help="build the monthly fact table, or take late rows into it",
    )
    refresh.add_argument(
        "--since",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="only refresh, with the rows received from then on",
    )
    refresh.set_defaults(run=_run_refresh)

    stream = commands.add_parser(
        "stream", parents=[job], help="follow the feeds as files arrive"
    )
    stream.add_argument("--job", choices=_STREAM_JOBS, required=True)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int, metavar="N")
    stream.set_defaults(run=_run_stream)

    query_commands = commands.add_parser(
        "query", help="run a ready-made query"
    ).add_subparsers(metavar="NAME", required=True)
    for name, query in get_all_queries().items():
        parents = [display, rules] if _accepts_rules(query) else [display]
        subparser = query_commands.add_parser(
            name, parents=parents, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("input_dir")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet table"
        )
        for option in _get_query_options(query):
            flag = "--" + option.name.replace("_", "-")
            if option.name == "output_dir":
                subparser.add_argument(
                    flag, required=True, help="where to keep its tables or model"
                )
            elif isinstance(option.default, bool):
                action = argparse.BooleanOptionalAction
                subparser.add_argument(flag, action=action, default=option.default)
            else:
                converters = {date: date.fromisoformat, int: int, float: float}
                converter = converters.get(type(option.default), str)
                subparser.add_argument(flag, type=converter, default=option.default)
        subparser.set_defaults(run=_run_query, query=query)
    return parser


def _build_rules_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--rates",
        type=_rate,
        nargs="+",
        metavar="CODE=USD",
        help="all accepted currencies",
    )
    parser.add_argument(
        "--date-forms",
        nargs="+",
        metavar="FORM",
        help="such as d.M.yyyy, by precedence",
    )
    parser.add_argument(
        "--null-tokens",
        nargs="+",
        default=(),
        metavar="TEXT",
        help="CSV texts that mean missing",
    )
    parser.add_argument(
        "--multi-line",
        nargs="+",
        default=(),
        choices=[feed.name for feed in FEEDS],
        help="CSV feeds whose quoted fields hold line breaks",
    )
    parser.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="set damaged CSV lines aside instead of stopping",
    )
    return parser


def _run_reports(args: argparse.Namespace) -> None:
    run = run_revenue_reports(
        build_session(), args.input_dir, args.output_dir, _build_rules(args)
    )
    _show_run(run, args)


def _run_csv_reports(args: argparse.Namespace) -> None:
    run = run_csv_folder_reports(
        build_session(), args.input_dir, args.output_dir, _build_rules(args)
    )
    _show_run(run, args)


def _run_release(args: argparse.Namespace) -> None:
    release_dir = release_csv_reports(
        build_session(),
        args.input_dir,
        args.output_dir,
        args.allowed_loss,
        _build_rules(args),
    )
    print(f"Released the reports in {release_dir}")


def _run_restate(args: argparse.Namespace) -> None:
    changes = restate_reports(
        build_session(), args.input_dir, args.output_dir, _build_rules(args)
    )
    _show("rule_change_impact", changes.orderBy("report"), args.show)


def _run_figures(args: argparse.Namespace) -> None:
    metrics = OrderMart(build_session(), args.mart_dir).key_figures()
    _show(
        "key_figures",
        metrics.orderBy("total_orders", "country", ascending=False),
        args.show,
    )


def _run_refresh(args: argparse.Namespace) -> None:
    spark = build_session()
    books = Books.open(spark, args.input_dir, _build_rules(args))
    facts = MonthlyFacts(spark, args.output_dir)
    if args.since:
        months = facts.refresh(books, args.since)
        print(
            "Months rewritten:",
            ", ".join(f"{month:%Y-%m}" for month in months) or "none",
        )
    else:
        _show(
            "order_facts",
            facts.build(books).orderBy("month").drop("fingerprint"),
            args.show,
        )


def _run_stream(args: argparse.Namespace) -> None:
    spark = build_session()
    books = Books.open(spark, args.input_dir, _build_rules(args))
    job_class, static_input_names = _STREAM_JOBS[args.job]
    static_inputs = (getattr(books, name) for name in static_input_names)
    job = job_class(
        spark, files.join(args.output_dir, args.job), *static_inputs, rules=books.rules
    )
    streams = [
        stream_feed(
            spark,
            table_location(args.input_dir, feed.table),
            feed,
            args.files_per_batch,
        )
        for feed in job.feeds
    ]
    job.start(*streams, every=args.every).awaitTermination()
    _show(args.job, job.read(), args.show)


def _run_query(args: argparse.Namespace) -> None:
    spark = build_session()
    options = {
        option.name: getattr(args, option.name)
        for option in _get_query_options(args.query)
    }
    if _accepts_rules(args.query):
        options["rules"] = _build_rules(args)
    result = args.query(spark, args.input_dir, **options)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    _show(args.query.__name__, result, args.show)


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    params = inspect.signature(query).parameters.values()
    return [
        param
        for param in params
        if param.default is not param.empty and param.name != "rules"
    ]


def _accepts_rules(query: Query) -> bool:
    return "rules" in inspect.signature(query).parameters


def _rate(text: str) -> tuple[str, Decimal]:
    currency, _, rate = text.partition("=")
    try:
        return currency.upper(), Decimal(rate)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a rate such as EUR=1.1"
        ) from None


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(
        rates=dict(args.rates or STANDARD_RULES.rates),
        date_forms=tuple(args.date_forms or STANDARD_RULES.date_forms),
        csv=CsvOptions(
            tuple(args.null_tokens), tuple(args.multi_line), args.quarantine
        ),
    )


def _show_run(run: ReportRun, args: argparse.Namespace) -> None:
    for name, report in {**run.saved, **run.figures}.items():
        df = report.rows.orderBy(*report.sort_by) if report.sort_by else report.rows
        _show(name, df, args.show)
    print(f"Wrote {len(run.saved)} reports to {args.output_dir}")


def _show(title: str, df: DataFrame, num_rows: int) -> None:
    if num_rows > 0:
        print(title)
        decimals_as_doubles(df).show(num_rows, truncate=60)
