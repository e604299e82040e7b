"""Run one job: python -m changejoin JOB DATA_DIR [--out PATH] [--show N]
[--param NAME=VALUE ...].

DATA_DIR holds the tables as <name>.parquet. Without --out the first rows are
shown. --param sets a keyword argument of the job, such as the cut point
`as_of` of table_as_of_seq or the instant `at_micros` of user_table_at_time;
whole numbers are passed as integers and comma-separated whole numbers as a
list. Spark settings come from spark-submit or --conf KEY=VALUE;
spark.checkpoint.dir must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse

from changejoin.config import build_session
from changejoin.plans.registry import jobs


def _value(text: str):
    parts = text.split(",")
    if all(x.strip().lstrip("-").isdigit() for x in parts):
        nums = [int(x) for x in parts]
        return nums if "," in text else nums[0]
    return text


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    p = argparse.ArgumentParser(prog="changejoin", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=sorted(known))
    p.add_argument("data_dir")
    p.add_argument("--out", help="write the result as Parquet to this folder")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    p.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    a = p.parse_args(argv)
    conf = dict(c.split("=", 1) for c in a.conf)
    spark = build_session(f"changejoin-{a.job}", a.master, conf)
    params = {k: _value(v) for k, v in (x.split("=", 1) for x in a.param)}
    df = known[a.job](spark, a.data_dir, **params)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=80)


if __name__ == "__main__":
    main()
