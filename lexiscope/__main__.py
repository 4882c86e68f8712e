"""Run one job from the command line and write its result as Parquet.

    python -m lexiscope <job> <tables_dir> <output_dir> [name=value ...]
    spark-submit --conf spark.checkpoint.dir=<shared folder> -m lexiscope ...

``name=value`` pairs set the job's parameters (integers are converted), for
example ``lexicon=afinn chunk_size=1500``.  ``python -m lexiscope --list``
prints the available jobs.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from lexiscope.jobs import (
    context,
    corpus,
    emotions,
    lexicons,
    models,
    reports,
    sentiment,
    stores,
    streaming,
)
from lexiscope.session import build_session

MODULES = [corpus, sentiment, context, emotions, lexicons, reports, stores, streaming, models]


def available_jobs() -> dict:
    """Public functions of the job modules whose first parameters are (spark, tables_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str]) -> int:
    jobs = available_jobs()
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(jobs)))
        return 0
    if len(argv) < 3 or argv[0] not in jobs:
        print(__doc__, file=sys.stderr)
        return 2
    name, tables_dir, output = argv[:3]
    params = dict(arg.split("=", 1) for arg in argv[3:])
    active = SparkSession.getActiveSession()
    spark = active or build_session(master=None)
    result = jobs[name](spark, tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
