"""Run one job and store its result.

    python -m yieldframe.plans.run trend /data/tables /data/out/trend --format csv
    python -m yieldframe.plans.run trend /data/annual /data/out/milk --commodity Milk --from 1990 --to 2010 --stored
    spark-submit --py-files yieldframe.zip yieldframe/plans/run.py consolidate_annual /data/tables /data/out/annual

The session comes from the environment (spark-submit, cluster defaults); the
result is written to a path that must not exist yet.

The dashboard's views take a selection: years, commodities and states. What is not
given has the dashboard's defaults. With ``--stored`` the folder is a consolidated
table that ``consolidate_annual`` wrote, so a view reads only that small table.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from yieldframe.operators import dashboard as dash
from yieldframe.plans import jobs
from yieldframe.schemas import ANNUAL_SCHEMA
from yieldframe.sources.csv_io import write_csv

# The views that answer a user's selection from the consolidated table.
VIEWS = {
    "trend": dash.trend,
    "effective_year": dash.effective_year,
    "top_producers": dash.top_producers,
    "detail": dash.detail,
}


def job_names() -> list[str]:
    """Names of the jobs that take a session and a folder of tables."""
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    )


def run(
    spark: SparkSession, job: str, folder: str, out: str, fmt: str = "parquet",
    selection: dash.Selection | None = None, stored: bool = False,
) -> None:
    """Compute ``job`` over the tables in ``folder`` and write it to ``out``.

    With a ``selection`` the job is one of the dashboard's views; ``stored`` says that
    ``folder`` holds a consolidated table.
    """
    if selection or stored:
        if job not in VIEWS:
            raise ValueError(f"{job!r} takes no selection; choose one of {', '.join(VIEWS)}")
        annual = spark.read.schema(ANNUAL_SCHEMA).parquet(folder) if stored else jobs.annual_table(spark, folder)
        result = VIEWS[job](annual, selection or jobs.DEFAULT_SELECTION)
    elif job in job_names():
        result = getattr(jobs, job)(spark, folder)
    else:
        raise ValueError(f"unknown job {job!r}; choose one of {', '.join(job_names())}")
    if fmt == "csv":
        write_csv(result, out)
    else:
        result.write.mode("errorifexists").format(fmt).save(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one production-statistics job.")
    parser.add_argument("job", help="job name, for example consolidate_annual")
    parser.add_argument("folder", help="folder holding the source tables as <table>.parquet")
    parser.add_argument("out", help="where to write the result (must not exist)")
    parser.add_argument("--format", default="parquet", help="parquet (default), csv, json or orc")
    parser.add_argument("--from", type=int, dest="year_from", help="first year of a view")
    parser.add_argument("--to", type=int, dest="year_to", help="last year of a view")
    parser.add_argument("--commodity", action="append", help="commodity of a view; may be repeated")
    parser.add_argument("--state", action="append", help="state of a view; may be repeated")
    parser.add_argument("--stored", action="store_true", help="the folder is a stored consolidated table")
    args = parser.parse_args(argv)
    selection = None
    if args.commodity or args.state or args.year_from is not None or args.year_to is not None:
        default = jobs.DEFAULT_SELECTION
        selection = dash.Selection(
            year_from=default.year_from if args.year_from is None else args.year_from,
            year_to=default.year_to if args.year_to is None else args.year_to,
            commodities=tuple(args.commodity or ()), states=tuple(args.state or ()),
        )
    spark = SparkSession.builder.appName(f"yieldframe-{args.job}").getOrCreate()
    run(spark, args.job, args.folder, args.out, args.format, selection, args.stored)


if __name__ == "__main__":
    main()
