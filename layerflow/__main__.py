"""CLI entry point: ``python -m layerflow`` runs the flows defined in a control file."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from layerflow.errors import LayerflowError
from layerflow.plans.control import LAYERS
from layerflow.plans.runner import run
from layerflow.session import build_session
from layerflow.sinks import catalog
from layerflow.sinks.layout import Table

_BOOLEAN_VALUES = {
    "y": True,
    "yes": True,
    "true": True,
    "n": False,
    "no": False,
    "false": False,
}


def _parse_bool(answer: str) -> bool:
    if answer.lower() not in _BOOLEAN_VALUES:
        raise argparse.ArgumentTypeError(f"expected y or n, not {answer!r}")
    return _BOOLEAN_VALUES[answer.lower()]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="layerflow",
        description="Load the flows of a control file into raw and intg.",
    )

    def add_bool_option(name: str, default: str, description: str) -> None:
        help_text = f"{description} (default: {default})"
        parser.add_argument(
            name, type=_parse_bool, metavar="y|n", default=default, help=help_text
        )

    parser.add_argument(
        "--control_file_path", help="JSON control file, or a glob of several"
    )
    parser.add_argument(
        "--control_metadata_path", required=True, help="where the specs are kept"
    )
    parser.add_argument(
        "--env", default="dev", help="environment to resolve (default: dev)"
    )
    add_bool_option(
        "--reload_control_flow", "y", "rebuild the spec tables from the control file"
    )
    add_bool_option(
        "--overwrite", "y", "replace the targets instead of adding a delivery"
    )
    add_bool_option("--local_mode", "n", "run on this machine alone")
    add_bool_option("--preview", "n", "print the first rows of each loaded table")
    add_bool_option(
        "--describe", "n", "print the specs and the description of each loaded table"
    )
    parser.add_argument("--group", help="run only the flows of this group")
    parser.add_argument("--layer", choices=LAYERS, help="run only this layer")
    parser.add_argument("--delivery", help="name of the delivery when overwrite is off")
    parser.add_argument("--root", help="folder in which relative paths start")
    parser.add_argument(
        "--flows_at_once", type=int, default=1, help="concurrent flows per layer"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job, print one line per loaded table and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("layerflow").setLevel(logging.INFO)
    local_conf = {"spark.sql.shuffle.partitions": str(os.cpu_count() or 1)}
    spark = (
        build_session("local[*]", local_conf) if args.local_mode else build_session()
    )
    try:
        summary = run(
            spark,
            args.control_file_path,
            args.control_metadata_path,
            args.env,
            reload=args.reload_control_flow,
            group=args.group,
            layer=args.layer,
            overwrite=args.overwrite,
            delivery=args.delivery,
            root=args.root,
            flows_at_once=args.flows_at_once,
            describe=args.describe,
        )
    except LayerflowError as error:
        print(f"layerflow: {error}", file=sys.stderr)
        return 1
    for flow_id, layer, database, name, path, row_count, *_ in summary.collect():
        print(f"flow {flow_id}, {layer}: {database}.{name} has {row_count} rows")
        if args.preview:
            catalog.preview(spark, Table(database, name, path)).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
