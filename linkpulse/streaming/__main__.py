"""Run live boards over a folder in which feed files land.

    python -m linkpulse.streaming FEED_DIR OUT_DIR [--board 'nfl: nfl; en; https'] [--seconds 5] [--once]

Each ``--board`` names a label, keywords, languages and link marker; without
one, the default board counts English posts about the tracked leagues. Boards are
printed as {label: [links]}, one line per board and interval, and kept in
OUT_DIR with the checkpoint, from which the next start goes on. ``--once`` takes in
what has landed, publishes the last interval too, and stops.
"""

from __future__ import annotations

import argparse
import sys

from linkpulse.functions.text import DEFAULT_KEYWORDS, DEFAULT_LANGUAGES
from linkpulse.functions.timecols import BATCH_SECONDS
from linkpulse.operators.ranking import DEFAULT_K
from linkpulse.session import build_session
from linkpulse.streaming.custom_boards import Board, finish_custom_boards, start_custom_boards
from linkpulse.streaming.sources import FEED_SCHEMA, read_stream


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m linkpulse.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("feed_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--board", action="append", type=Board.from_text, metavar="'LABEL: KEYWORDS; LANGUAGES; MARKER'")
    parser.add_argument("--seconds", type=int, default=BATCH_SECONDS, help="length of an interval")
    parser.add_argument("--top", type=int, default=DEFAULT_K, help="links on a board")
    parser.add_argument("--max-files", type=int, default=None, help="feed files taken in at once")
    parser.add_argument("--once", action="store_true", help="stop when all landed files are counted")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    boards = args.board or [Board("videos", DEFAULT_KEYWORDS, DEFAULT_LANGUAGES)]

    def publish(label: str, batch: int, payload: str) -> None:
        print(payload, flush=True)

    spark = build_session("linkpulse-boards", master=args.master)
    feed = read_stream(spark, args.feed_dir, FEED_SCHEMA, args.max_files)
    query = start_custom_boards(feed, boards, f"{args.out_dir}/boards", f"{args.out_dir}/checkpoint", args.seconds, args.top,
                                publish, {"availableNow": True} if args.once else None)
    query.awaitTermination()
    if args.once:
        finish_custom_boards(spark, boards, f"{args.out_dir}/boards", args.top, publish)
    return 0


if __name__ == "__main__":
    sys.exit(main())
