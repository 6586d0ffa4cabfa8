"""Run one job and write its result as Parquet.

    spark-submit --py-files motorlens.zip -m motorlens \\
        reporting.compare_models /data/landed /data/out/compare_models

The job is named as ``<plans module>.<function>``; every job function
takes the session and the folder of landed tables.  The result replaces
the output folder.  ``listings.listing_etl`` writes its partitioned
dataset there; report jobs read that dataset when ``--curated`` names it.
The remaining options fill in the report form.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from motorlens.operators.criteria import ReportFilter
from motorlens.plans.reporting import DASHBOARD_FILTER
from motorlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="motorlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. reporting.compare_models")
    parser.add_argument("tables_dir", help="folder holding the landed tables")
    parser.add_argument("output", help="folder for the result (replaced)")
    parser.add_argument("--curated", help="stored dataset that a report reads instead of the landed tables")
    parser.add_argument("--producer", default=DASHBOARD_FILTER.producer)
    parser.add_argument("--model", default=DASHBOARD_FILTER.model)
    for name in ("min_year", "max_year", "min_price", "max_price"):
        parser.add_argument("--" + name.replace("_", "-"), type=int, default=getattr(DASHBOARD_FILTER, name))
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"motorlens.plans.{module_name}"), function_name)
    given = {
        "f": ReportFilter(args.producer, args.model, args.min_year, args.max_year,
                          args.min_price, args.max_price),
        "curated_path": args.curated,
        "output_path": args.output,
    }
    accepted = inspect.signature(job).parameters
    result = job(build_session(app_name=f"motorlens-{function_name}"), args.tables_dir,
                 **{name: value for name, value in given.items() if name in accepted})
    if "output_path" not in accepted:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
