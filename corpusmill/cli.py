"""CLI entry point: ``python -m corpusmill JOB DATA_DIR [--out DIR] [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from corpusmill.annotation.chat import ChatEndpoint
from corpusmill.annotation.task import AnnotationTask
from corpusmill.jobs import JOBS
from corpusmill.learning.experiment import Experiment
from corpusmill.operators.splits import ExampleColumns
from corpusmill.session import session_builder
from corpusmill.sources.specs import CollectionSettings
from corpusmill.storage.tables import VersionedTable
from corpusmill.storage.workspace import output_folder


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="corpusmill",
        description="Run one job, store its result as the table 'result' and show its first rows.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("--out", help="the output folder; by default a new one is made")
    parser.add_argument("--settings", type=Path, help="a YAML or JSON settings file")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job, such as preset=balanced or size=50",
    )
    return parser


def _read_settings(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError:
        raise ValueError(
            "Reading YAML settings needs PyYAML; a .json file does not."
        ) from None
    return yaml.safe_load(text) or {}


def _options_from_settings(settings: dict[str, Any]) -> dict[str, Any]:
    """Build job options from a parsed settings file."""
    options = {
        "settings": CollectionSettings.from_mapping(settings),
        "task": AnnotationTask.from_mapping(settings),
        "experiment": Experiment(**settings.get("active_learning") or {}),
    }
    for name in settings.keys() & {"columns", "train_columns", "test_columns"}:
        options[name] = ExampleColumns(**settings[name])
    if "datasets" in settings:
        options["datasets"] = settings["datasets"]
    if "language_model" in settings:
        options["model"] = ChatEndpoint(**settings["language_model"])
    return options


def _parse_option(assignment: str) -> tuple[str, Any]:
    name, _, value = assignment.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    signature = inspect.signature(job)
    try:
        file_options = (
            _options_from_settings(_read_settings(args.settings))
            if args.settings
            else {}
        )
        options = {
            name: value
            for name, value in file_options.items()
            if name in signature.parameters
        }
        options.update(map(_parse_option, args.set))
        signature.bind(None, args.data_dir, **options)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig()
    spark = session_builder(f"corpusmill {args.job}").getOrCreate()
    out = output_folder(spark, args.out, args.job)
    if "out_dir" in signature.parameters:
        options["out_dir"] = out.path
    result = job(spark, args.data_dir, **options)
    # Write local (in-memory) summaries to a single file to preserve row order.
    VersionedTable(out / "result").write(
        result.coalesce(1) if result.isLocal() else result
    ).show()
    print(f"The output is in {out.path}")
