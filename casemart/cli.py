"""Command-line interface with one subcommand per job. Each reads from an input path."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from casemart import queries
from casemart.analytics import dashboard
from casemart.learning import classifier
from casemart.plans import (
    exports,
    merges,
    quarantine,
    stages,
    star_maintenance,
    star_store,
)
from casemart.session import build_session
from casemart.sources import catalog, dataset, files
from casemart.sources.landing import Landing
from casemart.sources.tables import read_table, replace_table
from casemart.streaming import ingestion, requests

Job = Callable[..., None]

_PARAMETER_TYPES = {
    "string": str,
    "int": int,
    "double": float,
    "date": date.fromisoformat,
    "timestamp": datetime.fromisoformat,
}


def _parameter(argument: str) -> tuple[str, object]:
    declaration, value = argument.split("=", 1)
    name, _, type_name = declaration.partition(":")
    if type_name and type_name not in _PARAMETER_TYPES:
        raise argparse.ArgumentTypeError(f"{type_name!r} is not a type of parameters")
    return name, _PARAMETER_TYPES[type_name or "string"](value)


_OPTIONS = {
    "input_path": {"required": True, "help": "folder to read"},
    "output_path": {"required": True, "help": "folder to write the job's tables into"},
    "quarantine_path": {"required": True, "help": "folder for what is set aside"},
    "model_path": {"required": True, "help": "output folder of an earlier training"},
    "router_path": {
        "required": True,
        "help": "output folder of an earlier train-router",
    },
    "at": {
        "type": datetime.fromisoformat,
        "help": "run instant, with offset (default: now)",
    },
    "strict": {"action": "store_true", "help": "fail if any file is refused"},
    "batch_id": {
        "required": True,
        "help": "name of this batch; a repeated name adds nothing",
    },
    "every": {
        "help": "keep running, e.g. every '1 minute' (default: take what is there and stop)"
    },
    "case_type": {"help": "drill down into this type (default: all types)"},
    "database": {
        "default": "casemart",
        "help": "catalog database of the star's tables",
    },
    "statement": {"required": True, "help": "SQL query, with :name for each parameter"},
    "parameters": {
        "nargs": "*",
        "type": _parameter,
        "default": [],
        "metavar": "NAME[:TYPE]=VALUE",
        "help": f"values of the parameters; a type is one of {', '.join(_PARAMETER_TYPES)}",
    },
    "start": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first instant that goes",
    },
    "end": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first instant that stays",
    },
    "name": {"required": True, "choices": list(queries.by_name()), "metavar": "QUERY"},
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    parser = argparse.ArgumentParser(
        prog="casemart", description="Jobs on citizens' cases."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("casemart").setLevel(logging.INFO)
    job, _ = _JOBS[args.pop("job")]
    job(spark or build_session(), **args)


def _register_job(*options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[job.__name__.strip("_").replace("_", "-")] = (
            job,
            ("input_path", *options),
        )
        return job

    return register


@_register_job("output_path", "at", "strict")
def _raw(spark, input_path, output_path, at, strict):
    """Load a CSV file or a landing directory into the raw layer."""
    stages.run_raw_stage(spark, input_path, output_path, at, strict=strict)


@_register_job("output_path", "at")
def _trusted(spark, input_path, output_path, at):
    """Clean the raw layer into the trusted layer and save a data quality report."""
    stages.run_trusted_stage(spark, input_path, output_path, at)


@_register_job("output_path")
def _refined(spark, input_path, output_path):
    """Rebuild the star schema from the trusted layer."""
    stages.run_refined_stage(spark, input_path, output_path)


@_register_job("output_path", "at", "strict")
def _workflow(spark, input_path, output_path, at, strict):
    """Run the raw, trusted and refined stages in order."""
    stages.run_workflow(spark, input_path, output_path, at, strict=strict)


@_register_job("output_path")
def _typed(spark, input_path, output_path):
    """Load a CSV file or a landing directory into a table with inferred column types."""
    stages.run_typed_load(spark, input_path, output_path)


@_register_job("output_path", "quarantine_path", "at")
def _salvage(spark, input_path, output_path, quarantine_path, at):
    """Load valid records from a landing directory and quarantine malformed ones."""
    uploads_df = Landing(spark, input_path).uploads()
    quarantine.load_valid_records(uploads_df, output_path, quarantine_path, at)


@_register_job("output_path", "quarantine_path", "at")
def _trusted_complete(spark, input_path, output_path, quarantine_path, at):
    """Write complete cases to the trusted layer and quarantine incomplete ones."""
    raw_df = _read_raw_layer(spark, input_path)
    quarantine.quarantine_incomplete(raw_df, output_path, quarantine_path, at)


@_register_job("output_path", "batch_id")
def _append_star(spark, input_path, output_path, batch_id):
    """Append cases from the trusted layer to the star schema, preserving existing keys."""
    cases_df = stages.read_star_input(spark, input_path)
    star_store.ensure_star(spark, output_path)
    star_store.append_to_star(cases_df, output_path, batch_id)


@_register_job()
def _unite_agencies(spark, input_path):
    """Deduplicate the agency dimension by merging spelling variants."""
    star_maintenance.deduplicate_agencies(spark, input_path)


@_register_job("output_path", "start", "end")
def _withdraw(spark, input_path, output_path, start, end):
    """Move the loads in a time range from the star schema to an archive."""
    star_maintenance.archive_loads(spark, input_path, output_path, start, end)


@_register_job("output_path")
def _merge_cases(spark, input_path, output_path):
    """Merge the raw layer into the current cases table."""
    merges.merge_cases(
        merges.current_cases(spark, output_path), _read_raw_layer(spark, input_path)
    )


@_register_job("output_path")
def _merge_files(spark, input_path, output_path):
    """Merge the raw layer into the table that holds each file's latest load."""
    merges.merge_file_loads(
        merges.latest_loads(spark, output_path), _read_raw_layer(spark, input_path)
    )


@_register_job("output_path", "every")
def _watch(spark, input_path, output_path, every):
    """Watch a landing directory and refresh the raw layer from its latest CSV file."""
    ingestion.ingest_on_arrival(
        spark, input_path, output_path, every
    ).awaitTermination()


@_register_job("output_path", "every")
def _watch_trusted(spark, input_path, output_path, every):
    """Append each CSV file in a landing directory to a trusted table exactly once."""
    source = Landing(spark, input_path)
    ingestion.append_to_trusted(source, output_path, every).awaitTermination()


@_register_job("output_path", "every")
def _mirror(spark, input_path, output_path, every):
    """Keep a raw table in sync with a landing directory whose files may be re-uploaded."""
    ingestion.mirror_uploads(
        Landing(spark, input_path), output_path, every
    ).awaitTermination()


@_register_job("output_path", "every")
def _load_requested(spark, input_path, output_path, every):
    """Load the uploads referenced by the notifications in a dataset directory."""
    events_df = dataset.read_table_stream(spark, input_path, "arrival_events")
    uploads = dataset.read_upload_archive(spark, input_path)
    requests.load_on_notification(
        events_df, uploads, output_path, every
    ).awaitTermination()


@_register_job("case_type")
def _dashboard(spark, input_path, case_type):
    """Print the dashboard for the star schema."""
    session = dashboard.DashboardSession(star_store.open_star(spark, input_path))
    session.opening_page().orderBy("panel", "position").show(200, truncate=False)
    session.top_agencies(case_type).show(truncate=False)
    session.cases(case_type).show(truncate=60)


@_register_job("output_path")
def _export(spark, input_path, output_path):
    """Export the star schema as a denormalized table, partitioned by year and month."""
    exports.export_wide_table(star_store.open_star(spark, input_path), output_path)


@_register_job("database")
def _catalog(spark, input_path, database):
    """Register the star schema's directories as catalog tables and describe them."""
    star_store.require_ready(spark, input_path)
    catalog.register_folders(spark, input_path, database)
    catalog.describe_database(spark, database).show(200, truncate=False)


@_register_job("output_path", "database", "statement", "parameters")
def _sql(spark, input_path, output_path, database, statement, parameters):
    """Run a SQL query against the star schema and save the result."""
    star_store.require_ready(spark, input_path)
    catalog.register_folders(spark, input_path, database)
    catalog.run_sql(spark, database, statement, dict(parameters), output_path).show()


@_register_job("output_path")
def _train_types(spark, input_path, output_path):
    """Train a case type classifier on the raw layer; save the model, predictions and accuracy."""
    classifier.classify_types(_read_raw_layer(spark, input_path), output_path)


@_register_job("output_path")
def _train_router(spark, input_path, output_path):
    """Train an agency router on the raw layer; save the model, predictions and accuracy."""
    classifier.route_to_agencies(_read_raw_layer(spark, input_path), output_path)


@_register_job("output_path", "model_path")
def _score(spark, input_path, output_path, model_path):
    """Score each row of the raw layer with a saved classifier."""
    model = classifier.TextClassifier.load(
        spark, files.child(model_path, classifier.MODEL_FOLDER)
    )
    scored_df = model.predict(_read_raw_layer(spark, input_path))
    replace_table(scored_df, output_path, classifier.PREDICTIONS_TABLE)


@_register_job("output_path", "model_path", "router_path")
def _suggest(spark, input_path, output_path, model_path, router_path):
    """Score each row of the raw layer with the saved case type classifier and agency router."""
    scored_df = classifier.suggest(
        _read_raw_layer(spark, input_path), model_path, router_path
    )
    replace_table(scored_df, output_path, classifier.PREDICTIONS_TABLE)


@_register_job("output_path", "name")
def _query(spark, input_path, output_path, name):
    """Run a named query on a dataset directory and save the result."""
    replace_table(
        queries.by_name()[name](spark, input_path), output_path, f"{name}.parquet"
    ).show()


def _read_raw_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, raw_dir, stages.RAW_TABLE)
