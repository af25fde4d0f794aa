"""Command-line interface: ``python -m textmood JOB DATA_DIR [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from textmood.operators.analysis import Settings
from textmood.plans import (
    analysis,
    classifier,
    estimates,
    features,
    hand_labels,
    incremental,
    ingest,
    languages,
    lexicon,
    reports,
    scores,
    text,
    words,
)
from textmood.session import build_session
from textmood.sources.scratch import scratch_scope
from textmood.streaming import runs

JOB_MODULES = (
    analysis,
    ingest,
    text,
    scores,
    reports,
    words,
    features,
    classifier,
    hand_labels,
    languages,
    lexicon,
    incremental,
    estimates,
    runs,
)

_OPTION_HELP = {
    "output": "folder for what the job stores; without it, nothing is kept",
    "upload_dir": "folder with a subfolder of CSV files per dataset, read instead of the csv_files table",
    "inbox": "folder of newly arrived files, streamed instead of the archived table",
    "delivery": "Parquet file or folder of newly received posts",
    "csv": "the CSV file, or a folder of files that share one header",
    "lexicon_xml": "XML file of scored word senses, such as en-sentiment.xml",
    "wordnet_dir": "WordNet database folder that holds index.noun and noun.exc",
    "since": "the instant from which posts count as new, such as 2025-04-27T00:00:00Z",
    "text_column": "the column that holds the texts; the first by default",
    "separator": "the character between fields",
    "escape": "the character that escapes a quote inside quotes; give a double quote if they are doubled",
    "multi_line": "let quoted fields span lines",
    "line_end": "the characters that end a record; if given, line breaks inside fields stay exactly as they are",
    "model_dir": "the output folder of the job that stored the model",
    "table": "the name of the table of texts in the data folder",
    "partitions": "how many partitions a new stream keeps its state in; the session's shuffle partitions by default",
    "keep_models": "how many of the newest models to keep, at least 2",
    "max_iterations": "how many iterations may pass before the fit fails",
    "topics": "how many topics to look for",
    "passes": "how often the fit passes over all records",
    "cleaning": "the cleaning rules: classic or tidy",
    "stop_words": "the words to leave out of word counts, instead of the default list",
    "top_words": "how many of the most frequent lemmas to list",
    "cloud_size": "how many terms a word cloud has",
    "training_gate": "a classifier is trained only on more non-neutral records than this",
    "test_fraction": "the share of records held out to evaluate the classifier",
    "seed": "the seed of the draw that holds records out",
    "max_terms": "the size of the classifier's vocabulary",
    "alpha": "the classifier's smoothing",
    "report_format": "parquet, json or csv",
}

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "*"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters after ``(spark, data_dir)``, expanding ``settings`` into one per field."""
    parameters = dict(inspect.signature(job).parameters)
    if parameters.pop("settings", None):
        parameters |= inspect.signature(Settings).parameters
    return list(parameters.values())[2:]


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="textmood", description="Opinion analysis of large text collections."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job_name, help=summary, description=description
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        for parameter in _get_job_options(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=_OPTION_HELP.get(parameter.name),
                **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )
        subparser.add_argument(
            "--save",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, then show its first rows or save its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    if overrides := {
        field: options.pop(field)
        for field in inspect.signature(Settings).parameters
        if field in options
    }:
        options["settings"] = Settings(**overrides)
    spark = build_session(f"textmood {job_name}")
    with scratch_scope(spark):
        result_df = discover_jobs(modules)[job_name](spark, **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(truncate=80)
