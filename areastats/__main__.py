"""Run one named query: ``python -m areastats QUERY DATA_DIR [--show N] [--out PATH] [--shared-dir PATH]``.

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to PATH (replacing what is there).  Queries that publish tables need
``--shared-dir`` unless the Spark configuration names such a folder.
"""

from __future__ import annotations

import argparse

from areastats import queries
from areastats.session import CHECKPOINT_DIR_KEY, build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="areastats")
    names = sorted(n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
                   and getattr(getattr(queries, n), "__module__", "") == queries.__name__)
    parser.add_argument("query", choices=names)
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--shared-dir", help="folder that all machines share, for published tables and checkpoints")
    args = parser.parse_args(argv)
    conf = {CHECKPOINT_DIR_KEY: args.shared_dir} if args.shared_dir else {}
    spark = build_session(args.master, **conf)
    df = getattr(queries, args.query)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
