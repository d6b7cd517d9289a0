"""Run one analysis from the command line.

    python -m trialwise top_conditions /data/registry --show 10
    python -m trialwise run_registry_report /data/registry --output-root /data/reports
    python -m trialwise study_count /data/registry --snapshot-year 2022 --output /data/out/study_count
    python -m trialwise top_conditions /data/registry --sql --k 10
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from trialwise import jobs
from trialwise.plans import sql_surface
from trialwise.sources import tables
from trialwise.session import apply_settings, cluster_settings, local_session


#: What jobs call the folder in which they keep their tables or results.
FOLDER_PARAMETERS = {"output_root", "out_root", "tables_root", "table_root", "state_root", "history_root", "output_path", "path"}


def job_options(job, options: dict) -> dict:
    """The given options under the names of the job's parameters; raises ValueError for
    one that the job doesn't take."""
    params = inspect.signature(job).parameters
    folder = next((name for name in params if name in FOLDER_PARAMETERS), "output_root")
    named = {folder if k == "output_root" else k: v for k, v in options.items() if v is not None}
    unknown = [k.replace("_", "-") for k in named if k not in params]
    if unknown:
        raise ValueError(f"{job.__name__} takes no --{unknown[0]}")
    return named


def main() -> None:
    names = sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)
    parser = argparse.ArgumentParser(prog="python -m trialwise")
    parser.add_argument("analysis", choices=names, metavar="analysis", help="one of: " + ", ".join(names))
    parser.add_argument("tables_root", help="folder holding <table>.parquet datasets")
    parser.add_argument("--snapshot-year", type=int)
    parser.add_argument("--report-year", type=int)
    parser.add_argument("--output-root", help="folder of the tables or results that a job keeps; a stream stopped before goes on from there")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--sql", action="store_true", help="run the analysis through its Spark SQL form")
    parser.add_argument("--k", type=int, help="number of rows of a ranking")
    parser.add_argument("--master", default=None, help="'local' for a local session; otherwise the configured cluster")
    parser.add_argument("--executor-cores", type=int, default=None,
                        help="total executor cores; sizes shuffles from the input size when given")
    args = parser.parse_args()
    options = {name: getattr(args, name) for name in ("snapshot_year", "report_year", "output_root", "k")}
    job = getattr(jobs, args.analysis)
    if not args.sql:
        try:
            options = job_options(job, options)
        except ValueError as error:
            parser.error(str(error))

    spark = local_session() if args.master == "local" else SparkSession.builder.getOrCreate()
    if args.executor_cores:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(args.tables_root)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        size = fs.getContentSummary(path).getLength()
        apply_settings(spark, cluster_settings(size, args.executor_cores))
    if args.sql:
        if args.analysis not in sql_surface.STATEMENTS:
            parser.error(f"no SQL form for {args.analysis}; SQL forms: {', '.join(sorted(sql_surface.STATEMENTS))}")
        root = args.tables_root
        sql_surface.register_views(tables.trials(spark, root), tables.mesh(spark, root), tables.pharma(spark, root))
        result = sql_surface.run_sql(spark, args.analysis, **{k: v for k, v in options.items() if v is not None and k != "output_root"})
    else:
        result = job(spark, args.tables_root, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
