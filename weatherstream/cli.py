"""The command line: one command per job, for any scheduler to call.

Locations and connections come from `WEATHERSTREAM_*` variables. A job that fails ends the
process with a non-zero status, and can be run again.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from weatherstream import commands
from weatherstream.deployment import Deployment
from weatherstream.models.next_hour import FORECASTERS
from weatherstream.queries.catalogue import all_queries
from weatherstream.session import build_session
from weatherstream.settings import Settings


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that `arguments` name, by default those of the process."""
    options = vars(_build_parser().parse_args(arguments))
    name = options.pop("command")
    run = options.pop("run")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    run(
        build_session(f"weatherstream {name}"),
        Deployment(Settings.from_env()),
        **options,
    )


def utc_moment(text: str) -> datetime:
    """An ISO time as UTC without zone; a time that names no offset is taken as it is."""
    moment = datetime.fromisoformat(text)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="weatherstream", description=__doc__)
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable[..., None], *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        own = choices.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        own.set_defaults(run=run)
        return own

    def option(flag: str, purpose: str, **details: object) -> ArgumentParser:
        holder = ArgumentParser(add_help=False)
        holder.add_argument(flag, help=purpose, **details)
        return holder

    runs = option(
        "--run-at", "UTC times; default: this quarter hour", type=utc_moment, nargs="+"
    )
    replay = option(
        "--replay", "a Parquet log of calls to use in place of the live service"
    )
    as_of = option("--as-of", "the time that stands for now", type=utc_moment)
    days = option(
        "--days", "local dates", type=date.fromisoformat, nargs="+", required=True
    )
    drain = option("--drain", "stop when the topic is worked off", action="store_true")
    database = option(
        "--from-database", "read the relational table", action="store_true"
    )
    output = option(
        "--output", "a new Parquet folder; without it the first rows are printed"
    )
    refresh = option(
        "--refresh", "also apply corrections to stored cities", action="store_true"
    )
    model = option("model", "what is predicted", choices=FORECASTERS)
    sink = option(
        "--into", "where readings go", choices=commands.SINKS, default="table"
    )

    command(commands.load_cities, refresh)
    command(commands.fetch, runs, replay)
    command(commands.publish, runs)
    command(commands.cycle, runs, replay)
    command(commands.consume, sink, drain)
    command(commands.dashboard, as_of, database)
    command(commands.chain, runs, replay)
    command(commands.live, drain).add_argument("job", choices=commands.LIVE_JOBS)
    command(commands.report, as_of, database, output).add_argument(
        "name", choices=commands.REPORTS
    )
    command(commands.train, model, as_of)
    command(commands.predict, model, as_of, output)
    command(commands.backfill, days)
    command(commands.compact, days)
    command(commands.archive, days)
    command(commands.import_bucket).add_argument(
        "bucket", help="the folder that holds landing/"
    )
    query = command(commands.query, output)
    query.add_argument("name", choices=all_queries())
    query.add_argument("data_dir", help="the folder of a recorded data set")
    return parser
