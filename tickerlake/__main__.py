"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m tickerlake daily_price_changes /data/landed /data/out/quotes
    python -m tickerlake daily_stock_sentiment /data/landed /data/out/sentiment \\
        --param forum=stocks --param as_of=1735689600 --param days=30

Parameters are passed to the job as keyword arguments (numbers are parsed).
The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from tickerlake.plans import forum, messages, opinions, prices, streams
from tickerlake.session import build_session

JOB_MODULES = (prices, forum, opinions, messages, streams)


def jobs() -> dict:
    """Every public job ``(spark, data_dir, ...) -> DataFrame`` of the plans."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="tickerlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    kwargs = {}
    for item in args.param:
        key, _, value = item.partition("=")
        kwargs[key] = _value(value)
    spark = build_session(master=args.master, app_name=f"tickerlake-{args.job}")
    registry[args.job](spark, args.data_dir, **kwargs).write.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
