"""Command-line interface: one subcommand per job, with an option for each job parameter."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from sitecat.errors import ConfigurationError, SitecatError
from sitecat.functions.geo import BoundingBox
from sitecat.jobs import JOBS
from sitecat.reporting import logger, log_metrics
from sitecat.session import build_session
from sitecat.sources.geocoders import providers_from_environment
from sitecat.sources.recordings import RecordedServer, recorded_providers
from sitecat.sources.reporting_server import ReportingServer
from sitecat.sources.storage import write_parquet
from sitecat.sources.tables import Inputs
from sitecat.sources.warehouse import publish
from sitecat.streaming.runner import StreamOptions

# Parameters that hold credentials are read from the environment to keep them out of process listings.
_ENV_FACTORIES = {
    "server": ReportingServer.from_environment,
    "providers": providers_from_environment,
}
_SHOW_DEFAULT = "default: %(default)s"


def instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def box(text: str) -> BoundingBox:
    return BoundingBox(*map(float, text.split(",")))


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name.strip(), value.strip()


_OPTION_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    datetime: {"type": instant, "metavar": "ISO_TIME"},
    BoundingBox: {"type": box, "metavar": "SOUTH,NORTH,WEST,EAST"},
    Sequence[str]: {"nargs": "*"},
}


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        type_kwargs = _OPTION_BY_TYPE.get(parameter.annotation, {})
        if name == "data":
            parser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            parser.add_argument(
                "--input",
                type=assignment,
                action="append",
                metavar="TABLE=PATH",
                help="a table that lies elsewhere",
            )
            parser.add_argument(
                "--database",
                help="a database of the catalog whose tables come before the folder's",
            )
        elif name == "output":
            parser.add_argument("--output", required=True, help="folder to write to")
        elif name == "into":
            parser.add_argument(
                "--into",
                required=True,
                metavar="DATABASE",
                help="database to publish in",
            )
        elif name == "now" and parameter.annotation == datetime | None:
            help_text = "default: the time of the unfinished run, or else the clock"
            parser.add_argument("--now", help=help_text, **_OPTION_BY_TYPE[datetime])
        elif name == "now":
            parser.add_argument(
                "--now",
                default=datetime.now(UTC),
                help="default: the clock",
                **type_kwargs,
            )
        elif name == "pace":
            parser.add_argument(
                "--files-per-batch",
                type=int,
                default=StreamOptions.files_per_batch,
                help=_SHOW_DEFAULT,
            )
            parser.add_argument(
                "--every-seconds",
                type=int,
                help="keep running, and look for files this often",
            )
        elif name in _ENV_FACTORIES:
            parser.add_argument(
                "--env-file",
                type=Path,
                help="NAME=VALUE lines that add to the environment",
            )
            if parameter.annotation is not ReportingServer:
                parser.add_argument(
                    "--replay",
                    metavar="FOLDER",
                    help="answer from these stored responses, offline",
                )
        elif name != "spark":
            is_required = parameter.default is parameter.empty
            default_kwargs = (
                {"required": True}
                if is_required
                else {"default": parameter.default, "help": _SHOW_DEFAULT}
            )
            parser.add_argument(
                "--" + name.replace("_", "-"), **default_kwargs, **type_kwargs
            )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of showing its first rows",
    )
    parser.add_argument(
        "--publish",
        metavar="DATABASE.TABLE",
        help="with --save, switch this name to the new result",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sitecat", description="Prepare care sites and their openings for a map."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _load_environment(env_file: Path | None) -> dict[str, str]:
    lines = env_file.read_text(encoding="utf-8").splitlines() if env_file else []
    pairs = [
        assignment(line)
        for line in lines
        if "=" in line and not line.lstrip().startswith("#")
    ]
    return {name: value.strip("\"'") for name, value in pairs} | dict(os.environ)


def _resolve_argument(name: str, args: argparse.Namespace) -> object:
    if name == "data":
        return Inputs(args.data, dict(args.input or []), args.database)
    if name == "pace":
        return StreamOptions(args.files_per_batch, args.every_seconds)
    if name in _ENV_FACTORIES:
        env = _load_environment(args.env_file)
        replay_dir = getattr(args, "replay", None)
        if replay_dir is None:
            return _ENV_FACTORIES[name](env)
        return (
            RecordedServer(replay_dir)
            if name == "server"
            else recorded_providers(replay_dir, env)
        )
    return getattr(args, name)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 1 if an input or setting is missing or invalid, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    job = JOBS[args.job]
    try:
        if args.publish and not args.save:
            raise ConfigurationError(
                "--publish needs --save, the folder in which the table's editions are kept"
            )
        job_kwargs = {
            name: _resolve_argument(name, args)
            for name in inspect.signature(job).parameters
            if name != "spark"
        }
        log_metrics(f"starting {args.job}", **job_kwargs)
        result_df = job(build_session(), **job_kwargs)
        if args.publish:
            publish(result_df, args.publish, args.save)
        elif args.save:
            write_parquet(result_df, args.save)
        else:
            result_df.show()
    except SitecatError as error:
        logger.error("%s failed: %s", args.job, error)
        return 1
    return 0
