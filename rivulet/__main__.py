"""Run one job from the command line and write its result.

    python -m rivulet listings.mart_listing_neighbourhood /data/inputs --out /data/out/dm --master local[8]

The job is ``<group>.<function>``, with a group of :data:`GROUPS`; it receives
the session and the input folder.
"""

from __future__ import annotations

import argparse
import importlib

from rivulet.session import build_session

GROUPS = {
    "listings": "rivulet.plans.listings.jobs",
    "refreshes": "rivulet.plans.listings.refreshes",
    "monitoring": "rivulet.plans.listings.monitoring",
    "trips": "rivulet.plans.trips.jobs",
    "videos": "rivulet.plans.videos.jobs",
    "trending": "rivulet.plans.videos.history",
    "reports": "rivulet.plans.videos.reports",
    "reviews": "rivulet.plans.reviews",
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<group>.<function>, e.g. trips.clean_trips_green")
    parser.add_argument("data_dir", help="folder holding the inputs as <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (default: print a sample)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    domain, _, name = args.job.partition(".")
    job = getattr(importlib.import_module(GROUPS[domain]), name)
    spark = build_session(args.master, f"rivulet {args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
