"""Run one batch job and write its result as Parquet.

    python -m linkpulse JOB BASE_DIR OUT_DIR [--master local[8]]
    python -m linkpulse --list

BASE_DIR holds the landed tables (feed_lines.parquet, relay_lines.parquet,
redirects.parquet, embed_replies.parquet, board_updates.parquet); OUT_DIR is
replaced by the job's result.
"""

from __future__ import annotations

import argparse
import sys

from linkpulse.plans import board, enrich, feed, feed_analytics, loads, relay
from linkpulse.session import build_session

MODULES = (feed, feed_analytics, enrich, board, relay, loads)


def jobs() -> dict:
    """Every public ``(spark, base_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "REFERENCE_SQL", {}):
            fn = getattr(module, name, None) or getattr(module, f"{name}_query", None)
            if fn is not None:
                found[name] = fn
    for name in ("approx_distinct_links", "approx_distinct_sharers", "approx_mention_quantiles", "approx_top_links",
                 "trend_forecast"):
        found[name] = getattr(feed_analytics, name)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m linkpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    if not (args.job and args.base_dir and args.out_dir) or args.job not in available:
        parser.print_usage()
        return 2
    spark = build_session(f"linkpulse-{args.job}", master=args.master)
    available[args.job](spark, args.base_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
