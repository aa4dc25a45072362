"""Command line for the trade jobs.

    python -m mercator reports --lines PATH [--text] --out DIR
    python -m mercator report NAME --lines PATH [--text] [--strict] --out DIR
    python -m mercator typed-reports --records PATH --out DIR
    python -m mercator ingest --lines PATH [--text] --out DIR
    python -m mercator validate --lines PATH [--text] --out DIR
    python -m mercator query NAME --tables DIR --out PATH

``--lines`` is a ``trade_lines`` Parquet table, or with ``--text`` the
delivered text files themselves. ``query`` runs any named job over a folder
of ``<name>.parquet`` tables and writes its result as Parquet. The report
commands take ``--year``, ``--country``, ``--flow`` and ``--value`` (the text that
the occurrence report counts), ``validate`` the first three. Submit with
``spark-submit`` on a cluster; without one, it runs on local cores.
"""

import argparse

from . import jobs, reporting
from .session import build_session
from .sources.delivered import read_delivered_lines
from .sources.tables import read_trade_lines, read_trade_records


REPORT_PARAMS = ("year", "country", "flow", "value")


def job_names() -> list:
    """Names of the jobs ``query`` can run: the functions defined in ``mercator.jobs``."""
    return sorted(
        name
        for name, value in vars(jobs).items()
        if not name.startswith("_") and callable(value) and getattr(value, "__module__", "") == jobs.__name__
    )


def _lines(spark, args):
    return read_delivered_lines(spark, args.lines) if args.text else read_trade_lines(spark, args.lines)


def _add_params(parser, *names) -> None:
    for name in names:
        parser.add_argument(f"--{name}", default=argparse.SUPPRESS)


def _params(args) -> dict:
    return {name: value for name, value in vars(args).items() if name in REPORT_PARAMS}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="mercator", description="Commodity trade reports on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("reports", "report", "ingest", "validate"):
        p = sub.add_parser(name)
        if name == "report":
            p.add_argument("name", choices=reporting.LINE_REPORTS)
            p.add_argument("--strict", action="store_true", help="fail on the first unreadable line")
        p.add_argument("--lines", required=True)
        p.add_argument("--text", action="store_true", help="read delivered text files instead of a table")
        p.add_argument("--out", required=True)
        if name != "ingest":
            _add_params(p, *REPORT_PARAMS[: 3 if name == "validate" else 4])
    p = sub.add_parser("typed-reports")
    _add_params(p, *REPORT_PARAMS)
    p.add_argument("--records", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("query")
    p.add_argument("name", choices=job_names(), metavar="NAME")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session("mercator-" + args.command)
    if args.command == "reports":
        reporting.run_line_reports(_lines(spark, args), args.out, **_params(args))
    elif args.command == "report":
        reporting.run_line_report(_lines(spark, args), args.name, args.out, strict=args.strict, **_params(args))
    elif args.command == "ingest":
        reporting.run_ingest(_lines(spark, args), args.out)
    elif args.command == "validate":
        reporting.run_validation(_lines(spark, args), args.out, **_params(args))
    elif args.command == "typed-reports":
        reporting.run_typed_reports(read_trade_records(spark, args.records), args.out, **_params(args))
    else:
        getattr(jobs, args.name)(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
