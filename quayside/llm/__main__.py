"""Run a corpus plan over a folder of tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from quayside.llm.plans import PLANS
from quayside.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    plans = {plan.__name__: plan for plan in PLANS}
    parser = ArgumentParser(prog="python -m quayside.llm", description=__doc__)
    parser.add_argument("plan", choices=plans)
    parser.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet table for the result"
    )
    options = parser.parse_args(argv)
    spark = build_session(f"quayside {options.plan}")
    plans[options.plan](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
