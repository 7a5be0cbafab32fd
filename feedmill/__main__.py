"""Command-line interface: `python -m feedmill --help`."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from feedmill.jobs import JOBS, writes_output
from feedmill.operators.matching import match_files
from feedmill.plans.onboarding import build_configured_loader
from feedmill.session import build_session
from feedmill.settings.values import SettingsError
from feedmill.sinks.outputs import RunOutputs, find_latest_outputs, read_output
from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.landing import LARGE_FILE_BYTES, UPLOAD_FOLDERS, read_landing
from feedmill.sources.tables import empty_table, read_table
from feedmill.streaming.files import start_watch


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except SettingsError as error:
        sys.exit(f"The settings are faulty, so nothing was loaded:\n{error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedmill", description="Feed ingestion on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run a job over a folder of input tables")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument(
        "--out", help="where to write; a job without tables of its own is saved there"
    )
    run.set_defaults(command=_run_job)

    load = commands.add_parser("load", help="load what is new in a landing area")
    load.add_argument(
        "--config", required=True, help="the folder of market and parser settings"
    )
    load.add_argument(
        "--landing", required=True, help="the root of the markets' folders"
    )
    load.add_argument(
        "--folders", default=UPLOAD_FOLDERS, help="a glob pattern for these folders"
    )
    load.add_argument("--out", required=True, help="the folder of the store")
    load.add_argument(
        "--data", help="a folder with known markets and stored documents, if any"
    )
    load.add_argument(
        "--watch", metavar="INTERVAL", help="keep loading, every '1 minute' say"
    )
    load.set_defaults(command=_load)

    show = commands.add_parser("show", help="show a written table, or list them")
    show.add_argument("table", nargs="?")
    show.add_argument("--out", required=True, help="the folder that a job wrote to")
    show.set_defaults(command=_show_table)
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    job = JOBS[options.job]
    if writes_output(job):
        result_df = job(spark, options.data, out_dir=options.out)
    else:
        result_df = job(spark, options.data)
        if options.out:
            result_df = RunOutputs(spark, options.out).write(options.job, result_df)
    result_df.show()


def _load(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    markets_df, stored_docs_df = (
        (
            read_table(spark, options.data, table)
            if options.data
            else empty_table(spark, table)
        )
        for table in ("markets", "stored_docs")
    )
    store = DocumentStore(Warehouse(spark, options.out), stored_docs_df)
    loader = build_configured_loader(store, options.config, markets_df)
    if loader.markets.isEmpty():
        raise SettingsError(
            ["placeholders need known markets to be filled from; pass --data"]
        )
    if options.watch:
        start_watch(
            options.landing,
            store.warehouse,
            loader.batch_changes,
            options.watch,
            options.folders,
        ).awaitTermination()
        return
    files_df = read_landing(spark, options.landing, options.folders, LARGE_FILE_BYTES)
    loader.load(files_df)
    outcomes_df = store.warehouse.read("ledger").select("outcome", "reason")
    unmatched_df = match_files(files_df.drop("payload"), loader.markets).filter(
        "market_id IS NULL"
    )
    outcomes_df = outcomes_df.union(
        unmatched_df.selectExpr("'left alone'", "match_status")
    )
    outcomes_df.groupBy("outcome", "reason").count().show(truncate=False)


def _show_table(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    warehouse = Warehouse(spark, options.out)
    output_dirs = find_latest_outputs(spark, options.out)
    tables = sorted({*warehouse.tables, *output_dirs})
    if options.table in warehouse.tables:
        warehouse.read(options.table).show()
    elif options.table in output_dirs:
        read_output(spark, output_dirs[options.table]).show()
    elif options.table:
        sys.exit(f"There is no table {options.table}; there are: {', '.join(tables)}")
    else:
        print("\n".join(tables))


if __name__ == "__main__":
    main()
