"""Run a streaming job from the command line.

    python -m keyfold.streaming.run category-totals <source> <table> <checkpoint> [--once]

``source`` is a folder where line-table parquet files land, ``table`` the
upserted result table and ``checkpoint`` the query's checkpoint folder; both
must be on storage the whole cluster shares. Without ``--once`` the job runs
until stopped and picks up new files as they land; with it, it processes what
is there and exits. Restarting with the same checkpoint resumes where the last
committed micro-batch ended.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from keyfold.streaming import category_totals, dictionary_upsert, token_counts

STARTERS = {
    "category-totals": category_totals.start_category_totals,
    "token-counts": token_counts.start_token_counts,
    "dictionary-upsert": dictionary_upsert.start_dictionary_upsert,
}


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="keyfold.streaming.run")
    parser.add_argument("job", choices=sorted(STARTERS))
    parser.add_argument("source")
    parser.add_argument("table")
    parser.add_argument("checkpoint")
    parser.add_argument("--once", action="store_true", help="process the files present, then stop")
    parser.add_argument("--glob", default=None, help="only read files whose name matches")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    return parser.parse_args(list(argv))


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    from keyfold.session import build_session

    spark = build_session()
    query = STARTERS[args.job](
        spark, args.source, args.table, args.checkpoint, args.glob, args.max_files, available_now=args.once
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
