"""The command line: ``python -m tableprep JOB INPUT_DIR [--output-dir DIR] [options]``."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date

from tableprep.jobs import Job, all_jobs
from tableprep.session import build_session
from tableprep.streaming.runner import Pace

# argparse settings for a job's optional parameters, keyed by the type of the default value.
_OPTION_STYLES = {
    type(None): {},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    tuple: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the shop's jobs."""
    run_command(
        job_parser(
            "tableprep", "Clean, audit and normalize a shop's tables.", all_jobs()
        ),
        argv,
    )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments, run the selected job, and show or save the resulting DataFrame."""
    options = vars(parser.parse_args(argv))
    run, input_dir, master, result_dir, n_rows = map(
        options.pop, ("run", "input_dir", "master", "result_dir", "rows")
    )
    if set(Pace._fields) <= options.keys():
        options["pace"] = Pace(*map(options.pop, Pace._fields))
    result = run(build_session(master), input_dir, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(n_rows, truncate=60)


def job_parser(
    program: str, summary: str, jobs: Mapping[str, Job]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per optional job parameter."""
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, run in jobs.items():
        description = inspect.getdoc(run).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=run)
        subparser.add_argument("input_dir", help="the folder to read")
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit doesn't set it"
        )
        subparser.add_argument(
            "--result-dir",
            help="save the returned table to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show (default: 20)"
        )
        for option, default in _get_job_defaults(run).items():
            flag = f"--{option.replace('_', '-')}"
            help_text = None if default is None else "default: %(default)s"
            subparser.add_argument(
                flag, default=default, help=help_text, **_OPTION_STYLES[type(default)]
            )
    return parser


def _get_job_defaults(run: Job) -> dict[str, object]:
    _session, _input_dir, *optional_params = inspect.signature(run).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    trigger_config = defaults.pop("pace", None)
    return {**defaults, **(trigger_config._asdict() if trigger_config else {})}


if __name__ == "__main__":
    main()
