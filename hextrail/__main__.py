"""Run preprocessing, training and evaluation from the command line, and print their metrics as JSON."""

import argparse
import json
import logging
from collections.abc import Sequence

from hextrail.functions.polylines import AXIS_ORDERS
from hextrail.jobs.runner import ALL, MODES, run
from hextrail.jobs.workspace import GRIDS, Settings, Workspace
from hextrail.models.store import TRAINABLE_KINDS
from hextrail.operators.sampling import EVAL, TEST
from hextrail.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hextrail",
        description=__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add = parser.add_argument
    add("directory", help="where the stages keep their results")
    add(
        "--mode",
        choices=MODES,
        default=ALL,
        help="one stage, or all that have not finished",
    )
    add(
        "--trips",
        help="a CSV file or folder of trips, if they are not in DIRECTORY/trips",
    )
    add(
        "--sequences",
        help="an existing folder of CSV sequences to train on, instead of preprocessing",
    )
    add(
        "--vocabulary",
        help="the existing JSON vocabulary of those sequences, under any file name",
    )
    add(
        "--holdout",
        help="an existing CSV file of sequences to evaluate on, instead of splitting",
    )
    add(
        "--model",
        choices=TRAINABLE_KINDS,
        default=Settings.model,
        help="the kind of model",
    )
    add(
        "--resolution",
        type=int,
        default=Settings.resolution,
        help="cell size, from 0 (largest) to 15",
    )
    add(
        "--seed",
        type=int,
        default=Settings.seed,
        help="decides the split, the masks and the first weights",
    )
    add(
        "--grid",
        choices=GRIDS,
        default=Settings.grid,
        help="a flat grid for one region, or the worldwide index",
    )
    add(
        "--lon-scale",
        type=float,
        default=Settings.lon_scale,
        help="cosine of the flat grid's latitude",
    )
    add(
        "--axis-order",
        choices=AXIS_ORDERS,
        default=Settings.axis_order,
        help="the order within a point",
    )
    add(
        "--strict",
        action="store_true",
        help="fail on an invalid polyline instead of counting it",
    )
    add(
        "--split",
        choices=(TEST, EVAL),
        default=Settings.split,
        help="the held-out split to evaluate on",
    )
    add(
        "--epochs",
        type=int,
        default=Settings.epochs,
        help="passes of a network over the train split",
    )
    add(
        "--steps",
        type=int,
        help="a network's steps per epoch; without it, more for more sequences",
    )
    add(
        "--loss-reports",
        type=int,
        default=Settings.loss_reports,
        help="the least number of losses per epoch",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    mode = options.pop("mode")
    paths = {
        name: options.pop(name)
        for name in ("directory", "trips", "sequences", "vocabulary", "holdout")
    }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hextrail").setLevel(logging.INFO)
    try:
        settings = Settings(**options)
        metrics = run(mode, Workspace(build_session(), **paths), settings)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"hextrail: {error}\n")
    print(json.dumps(metrics, indent=2))


if __name__ == "__main__":
    main()
