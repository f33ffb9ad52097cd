"""Run one job from the command line.

    python -m pagepulse page_engagement /data/site --output /data/out/page_engagement
    python -m pagepulse device_counts /data/site --show 20

The job is looked up by name in the plans modules; its result is written as
Parquet to ``--output`` or its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pagepulse.plans import crawl_jobs, index_jobs, loads, stream_jobs, traffic_jobs
from pagepulse.session import build_session
from pagepulse.sources.sinks import CODEC

JOB_MODULES = (traffic_jobs, loads, crawl_jobs, index_jobs, stream_jobs)


def _is_job(module, name: str, value) -> bool:
    """A public function of the module taking (spark, folder, ...): a job."""
    if not callable(value) or name.startswith("_") or getattr(value, "__module__", "") != module.__name__:
        return False
    try:
        params = list(inspect.signature(value).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "folder"]


def find_job(name: str):
    """The job function called ``name`` in the plans modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if _is_job(module, name, job):
            return job
    raise SystemExit(f"unknown job {name!r}")


def job_names() -> list[str]:
    """Every job the command line can run."""
    return sorted(name for module in JOB_MODULES for name, value in vars(module).items() if _is_job(module, name, value))


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job, and write or show its result."""
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["--list"]:
        print("\n".join(job_names()))
        return 0
    parser = argparse.ArgumentParser(
        prog="python -m pagepulse", description="Run one pagepulse job (--list prints the job names)."
    )
    parser.add_argument("job", help="job name, e.g. page_engagement")
    parser.add_argument("folder", help="folder holding the source tables as <name>.parquet")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="write the result as Parquet to this path")
    target.add_argument("--show", type=int, metavar="N", help="print the first N rows")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").option("compression", CODEC).parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
