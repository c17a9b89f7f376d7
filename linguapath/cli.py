"""Run, serve or roll back the monthly refresh, or run any single job or streaming job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from linguapath.catalog import discover_jobs, discover_stream_jobs
from linguapath.plans.refresh import REPORTS, refresh_reports
from linguapath.plans.releases import ReleaseLog
from linguapath.session import build_session
from linguapath.sources.reader import SourceError
from linguapath.summaries.store import SummaryStore, get_summaries_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``linguapath`` command-line interface."""
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except SourceError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linguapath", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name every job").set_defaults(action=_cmd_list)

    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "--source", required=True, help="folder of the tables, or catalog:DATABASE"
    )
    source_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[source_args], help="update the five reports"
    )
    refresh_parser.add_argument(
        "--target", required=True, help="report folder, or catalog:DATABASE"
    )
    refresh_parser.add_argument(
        "--offset", type=int, default=0, help="months from the newest period"
    )
    refresh_parser.add_argument(
        "--lookback", type=_parse_lookback, default=1, help="earlier months, or 'all'"
    )
    refresh_parser.add_argument(
        "--afresh", action="store_true", help="summarise every version again"
    )
    refresh_parser.set_defaults(action=_cmd_refresh)

    target_args = argparse.ArgumentParser(add_help=False)
    target_args.add_argument(
        "--target", required=True, help="report folder, or catalog:DATABASE"
    )
    target_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    rollback_parser = subparsers.add_parser(
        "rollback", parents=[target_args], help="go back to a release"
    )
    rollback_parser.add_argument(
        "release", type=int, help="the number of a finished run, from 1"
    )
    rollback_parser.set_defaults(action=_cmd_rollback)

    serve_parser = subparsers.add_parser(
        "serve", parents=[target_args], help="show the newest release to SQL"
    )
    serve_parser.add_argument(
        "database", help="where dashboards look for the five tables"
    )
    serve_parser.set_defaults(action=_cmd_serve)

    retired_parser = subparsers.add_parser(
        "retired", parents=[target_args], help="list unused summary folders"
    )
    retired_parser.set_defaults(action=_cmd_retired)

    run_parser = subparsers.add_parser("run", parents=[source_args], help="run one job")
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name from 'list'"
    )
    run_parser.add_argument(
        "--target", help="folder of the tables that the job keeps, if it keeps any"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    run_parser.add_argument(
        "--set", type=_parse_parameter, action="append", default=[], metavar="NAME=JSON"
    )
    run_parser.set_defaults(action=_cmd_run)

    stream_parser = subparsers.add_parser(
        "stream", parents=[source_args], help="process newly arrived files"
    )
    stream_parser.add_argument("job", choices=discover_stream_jobs())
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder per streamed table"
    )
    stream_parser.add_argument(
        "--target", required=True, help="folder of the tables and the checkpoint"
    )
    stream_parser.set_defaults(action=_cmd_stream)
    return parser


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _cmd_refresh(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    window_args = (options.offset, options.lookback)
    report_names = refresh_reports(
        spark, options.source, options.target, *window_args, afresh=options.afresh
    )
    print(f"Updated {', '.join(report_names)} in {options.target}")


def _cmd_rollback(options: argparse.Namespace) -> None:
    release_log = ReleaseLog(build_session(options.master), options.target, REPORTS)
    if not 1 <= options.release <= release_log.latest():
        raise SystemExit(f"{options.target} has no release {options.release}")
    print(
        f"Release {release_log.roll_back(options.release)} now repeats release {options.release}"
    )


def _cmd_serve(options: argparse.Namespace) -> None:
    release_log = ReleaseLog(build_session(options.master), options.target, REPORTS)
    if not release_log.latest():
        raise SystemExit(f"{options.target} has no release yet")
    print(f"{options.database} now shows release {release_log.serve(options.database)}")


def _cmd_retired(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    for folder in SummaryStore(
        spark, get_summaries_folder(spark, options.target)
    ).retired_folders():
        print(folder)


def _cmd_run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_params = dict(options.set)
    if options.target:
        job_params["target"] = options.target
    if unknown_params := job_params.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.job} does not take {', '.join(sorted(unknown_params))}"
        )
    result_df = job(build_session(options.master), options.source, **job_params)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _cmd_stream(options: argparse.Namespace) -> None:
    job = discover_stream_jobs()[options.job](
        build_session(options.master), options.source, options.target
    )
    job.catch_up(options.inbox)


def _parse_lookback(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)
