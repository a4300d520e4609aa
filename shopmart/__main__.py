"""Run one plan from the command line: ``python -m shopmart <plan> <source_dir> [rows]``.

``<plan>`` is the name of a function in ``shopmart.plans`` (for example
``mart_revenue_by_customer`` or ``suite_staging``); ``python -m shopmart list`` prints
them all. The result is shown, up to ``rows`` rows (default 20). The exit status is 1 when
the result reports a failed check.
"""

from __future__ import annotations

import inspect
import sys

from shopmart.plans import analytics, checks, generation, history, jobs, models, sinks, updates

MODULES = (models, checks, analytics, jobs, updates, generation, sinks, history)


def available_plans() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and params[:2] == ["spark", "source_dir"]
            ):
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    plans = available_plans()
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "list":
        print("\n".join(sorted(plans)))
        return 0
    if len(argv) < 2 or argv[0] not in plans:
        print(f"usage: python -m shopmart <plan> <source_dir> [rows]; unknown plan {argv[0]!r}")
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shopmart {argv[0]}").getOrCreate()
    rows = int(argv[2]) if len(argv) > 2 else 20
    result = plans[argv[0]](spark, argv[1])
    result.show(rows, truncate=False)
    # Checks report failures as rows; a scheduler needs the exit status.
    failed = "outcome" in result.columns and not result.where("outcome = 'fail'").isEmpty()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
