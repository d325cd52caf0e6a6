"""Rebuild, append to and safely read a star schema stored as five Parquet directories.

A rebuild reassigns surrogate keys, so new dimensions must never be read with the old fact table. A
state file marks the star as not ready before the first table is replaced and as ready after the
last; `open_star` raises in between. To protect readers that access the directories directly, the
old fact table is truncated before any dimension changes.

A rewrite derives new tables from the stored ones, so it cannot simply be rerun. It stages them
while the star is still readable, persists a plan of the remaining steps, and then copies them in.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.operators.reshape import empty_dataframe, union_all
from casemart.operators.star import (
    DIMENSIONS,
    FACT_TABLE,
    Dimension,
    Dimensions,
    StarSchema,
    build_dimensions,
    build_fact,
    empty_star,
    find_new_members,
)
from casemart.schema import (
    AGENCY,
    PROMPT_LABEL,
    RESPONSE_LABEL,
    INGESTED_AT_TEXT,
    SUBJECT,
    TYPE,
)
from casemart.session import run_concurrently
from casemart.sources import files
from casemart.sources.tables import (
    append_batch_idempotent,
    batch_name,
    has_batch,
    publish_batch,
    list_committed_batches,
    read_table,
    replace_table,
    table_path,
    write_batch,
)

STAR_INPUT_COLUMNS = (
    TYPE,
    AGENCY,
    PROMPT_LABEL,
    RESPONSE_LABEL,
    INGESTED_AT_TEXT,
    SUBJECT,
)

_STATE_FILE = "_state"
_STARTING = "starting"
_REPLACING = "replacing"
_READY = "ready"
_FACT_KEYS_FILE = f"{FACT_TABLE}/_largest_keys.json"
_FACT_BATCHES_FILE = f"{FACT_TABLE}/_earlier_batches.json"
_REWRITE = "_rewrite"


class StarNotReadyError(RuntimeError):
    """Raised when the star schema is being rebuilt or its last rebuild was interrupted."""


def open_star(spark: SparkSession, refined_dir: str) -> StarSchema:
    """Read the stored star schema. One written externally without a state file is assumed ready."""
    dimensions = _open_dimensions(spark, refined_dir)
    fact = read_table(spark, refined_dir, FACT_TABLE)
    # File listings are now resolved, so a rebuild that starts later causes reads to fail.
    require_ready(spark, refined_dir)
    return StarSchema(fact, dimensions)


def is_ready(spark: SparkSession, refined_dir: str) -> bool:
    """Return whether the directory contains a complete star schema."""
    if _read_rewrite_plan(spark, refined_dir):
        return False
    state = files.read_text(spark, files.child(refined_dir, _STATE_FILE))
    if state is None:
        return files.exists(spark, files.child(refined_dir, FACT_TABLE))
    return state == _READY


def require_ready(spark: SparkSession, refined_dir: str) -> None:
    """Raise `StarNotReadyError` unless the directory contains a complete star schema."""
    if not is_ready(spark, refined_dir):
        raise StarNotReadyError(
            f"{refined_dir} holds no finished star; rerun the job that stopped"
        )


def save_star(star: StarSchema, refined_dir: str) -> StarSchema:
    """Overwrite the stored star schema with `star`, dimensions first, and read it back."""
    _invalidate_star(star.fact.sparkSession, refined_dir)
    return _finalize_star(
        star.fact, _write_dimensions(star.dimensions, refined_dir), refined_dir
    )


def ensure_star(spark: SparkSession, refined_dir: str) -> None:
    """Initialize an empty star schema if the directory has never contained one."""
    state = files.read_text(spark, files.child(refined_dir, _STATE_FILE))
    has_fact = files.exists(spark, files.child(refined_dir, FACT_TABLE))
    if state == _STARTING or (
        state is None and not has_fact and not _read_rewrite_plan(spark, refined_dir)
    ):
        _set_state(spark, refined_dir, _STARTING)
        empty = empty_star(spark)
        _finalize_star(
            empty.fact, _write_dimensions(empty.dimensions, refined_dir), refined_dir
        )


def rebuild_star(cases: DataFrame, refined_dir: str) -> StarSchema:
    """Rebuild the stored star schema from `cases`. Safe to rerun after an interruption."""
    dimensions = rebuild_dimensions(cases, refined_dir)
    return _finalize_star(build_fact(cases, dimensions), dimensions, refined_dir)


def rebuild_dimensions(cases: DataFrame, refined_dir: str) -> Dimensions:
    """Rebuild the dimensions, leaving the star unreadable until the fact table is written."""
    dimensions = build_dimensions(cases)
    _invalidate_star(cases.sparkSession, refined_dir)
    return _write_dimensions(dimensions, refined_dir)


def rewrite_star(
    star: StarSchema,
    refined_dir: str,
    tables: Mapping[str, DataFrame],
    archive_dir: str | None = None,
    archived: Mapping[str, DataFrame] | None = None,
) -> StarSchema:
    """Atomically replace the fact table and other `tables`, and append rows to the archive.

    Returns the updated star schema. If interrupted, the star is either unchanged or unreadable
    until `finish_rewrite` has run.
    """
    spark, archived = star.fact.sparkSession, archived or {}
    staging_dir = files.child(refined_dir, _REWRITE)
    archive_batches = [
        (
            archive_dir,
            name,
            len(list_committed_batches(spark, table_path(archive_dir, name))),
        )
        for name in archived
    ]
    jobs = [
        partial(replace_table, df, staging_dir, name) for name, df in tables.items()
    ]
    jobs += [
        partial(write_batch, archived[batch[1]], *batch) for batch in archive_batches
    ]
    # Carry over max keys and batch history so removed keys aren't reused or batches reapplied.
    max_keys_job = partial(largest_keys, union_all(star.tables().values()), DIMENSIONS)
    max_keys = run_concurrently(spark, lambda job: job(), [*jobs, max_keys_job])[
        max_keys_job
    ]
    for key, saved_max in (_read_saved_max_keys(spark, refined_dir) or {}).items():
        max_keys[key] = max(saved_max, max_keys.get(key, saved_max))
    plan = {
        "schemas": {
            name: df.schema.toNullable().jsonValue() for name, df in tables.items()
        },
        "additions": archive_batches,
        "keys": max_keys,
        "batches": _earlier_batches(spark, refined_dir)
        + list_committed_batches(spark, table_path(refined_dir, FACT_TABLE)),
    }
    _write_rewrite_plan(spark, refined_dir, plan)
    finish_rewrite(spark, refined_dir)
    return open_star(spark, refined_dir)


def finish_rewrite(spark: SparkSession, refined_dir: str) -> None:
    """Apply the pending rewrite plan, if any."""
    staging_dir = files.child(refined_dir, _REWRITE)
    if not (plan := _read_rewrite_plan(spark, refined_dir)):
        return
    for batch in plan["additions"]:
        publish_batch(spark, *batch)
    schemas = {
        name: StructType.fromJson(schema) for name, schema in plan["schemas"].items()
    }
    # Truncate the fact table so direct readers never join old fact rows to new dimensions.
    replace_table(empty_dataframe(spark, schemas[FACT_TABLE]), refined_dir, FACT_TABLE)
    for name in sorted(schemas, key=lambda name: name == FACT_TABLE):
        replace_table(
            read_table(spark, staging_dir, name, schemas[name]), refined_dir, name
        )
    for file, content in (
        (_FACT_KEYS_FILE, plan["keys"]),
        (_FACT_BATCHES_FILE, plan["batches"]),
    ):
        files.write_text(spark, files.child(refined_dir, file), [json.dumps(content)])
    _write_rewrite_plan(spark, refined_dir, None)
    replace_table(empty_dataframe(spark, schemas[FACT_TABLE]), staging_dir, FACT_TABLE)


def append_to_star(cases: DataFrame, refined_dir: str, batch_id: int | str) -> None:
    """Append a batch of cases without changing existing surrogate keys or fact rows.

    Dimension members are written before their fact rows, so readers always see a consistent star.
    Idempotent per batch, even after an interruption. Concurrent writers are not supported.
    """
    spark = cases.sparkSession
    require_ready(spark, refined_dir)
    applied_before_rewrite = batch_name(batch_id) in _earlier_batches(
        spark, refined_dir
    )
    if applied_before_rewrite or has_batch(spark, refined_dir, FACT_TABLE, batch_id):
        return
    dimensions = _open_dimensions(spark, refined_dir)
    updated_dims = add_members(
        cases, dimensions, _get_max_fact_keys(spark, refined_dir), refined_dir
    )
    # Deduplicate on the natural key so duplicates in a published dimension don't fan out the join.
    deduplicated_dims = {
        dim: table.groupBy(*dim.natural).agg(F.min(dim.key).alias(dim.key))
        for dim, table in updated_dims.items()
    }
    append_batch_idempotent(
        build_fact(cases, deduplicated_dims), refined_dir, FACT_TABLE, batch_id
    )


def add_members(
    cases: DataFrame,
    dimensions: Dimensions,
    max_fact_keys: Mapping[str, int],
    refined_dir: str,
) -> Dimensions:
    """Append new members to the stored dimensions and return the updated dimensions.

    New keys start above both the dimension's maximum key and `max_fact_keys`, so that orphaned
    fact rows are never attributed to a new member.
    """
    spark = cases.sparkSession

    def get_max_key(dim: Dimension) -> int:
        key_sources = (largest_keys(dimensions[dim], [dim]), max_fact_keys)
        return max(
            (max_keys[dim.key] for max_keys in key_sources if dim.key in max_keys),
            default=0,
        )

    def append_new_members(dim: Dimension) -> DataFrame:
        if new_members[dim].isEmpty():
            return dimensions[dim]
        # New members are diffed against the stored ones, so each attempt gets its own batch ID.
        append_batch_idempotent(
            new_members[dim], refined_dir, dim.table, uuid.uuid4().hex
        )
        return read_table(spark, refined_dir, dim.table, dimensions[dim].schema)

    new_members = find_new_members(
        cases, dimensions, run_concurrently(spark, get_max_key, dimensions)
    )
    return run_concurrently(spark, append_new_members, dimensions)


def largest_keys(rows: DataFrame, dimensions: Iterable[Dimension]) -> dict[str, int]:
    """Return the maximum of each dimension's key column, omitting empty or all-null columns."""
    max_keys = (
        rows.agg(*(F.max(dim.key).alias(dim.key) for dim in dimensions))
        .first()
        .asDict()
    )
    return {key: value for key, value in max_keys.items() if value is not None}


def _open_dimensions(spark: SparkSession, refined_dir: str) -> Dimensions:
    require_ready(spark, refined_dir)
    return run_concurrently(
        spark, lambda dim: read_table(spark, refined_dir, dim.table), DIMENSIONS
    )


def _invalidate_star(spark: SparkSession, refined_dir: str) -> None:
    _set_state(spark, refined_dir, _REPLACING)
    if _read_rewrite_plan(spark, refined_dir):
        _write_rewrite_plan(spark, refined_dir, None)
    if files.exists(spark, files.child(refined_dir, FACT_TABLE)):
        replace_table(empty_star(spark).fact, refined_dir, FACT_TABLE)


def _write_dimensions(tables: Dimensions, refined_dir: str) -> Dimensions:
    def write_dimension(dim: Dimension) -> DataFrame:
        return replace_table(tables[dim], refined_dir, dim.table)

    return run_concurrently(
        next(iter(tables.values())).sparkSession, write_dimension, tables
    )


def _finalize_star(
    fact: DataFrame, dimensions: Dimensions, refined_dir: str
) -> StarSchema:
    stored_fact = replace_table(fact, refined_dir, FACT_TABLE)
    _set_state(fact.sparkSession, refined_dir, _READY)
    return StarSchema(stored_fact, dimensions)


def _get_max_fact_keys(spark: SparkSession, refined_dir: str) -> dict[str, int]:
    """Return the fact table's max keys, cached because later appends only use dimension keys."""
    max_keys = _read_saved_max_keys(spark, refined_dir)
    if max_keys is None:
        max_keys = largest_keys(read_table(spark, refined_dir, FACT_TABLE), DIMENSIONS)
        files.write_text(
            spark, files.child(refined_dir, _FACT_KEYS_FILE), [json.dumps(max_keys)]
        )
    return max_keys


def _read_saved_max_keys(
    spark: SparkSession, refined_dir: str
) -> dict[str, int] | None:
    try:
        return json.loads(
            files.read_text(spark, files.child(refined_dir, _FACT_KEYS_FILE)) or ""
        )
    except json.JSONDecodeError:
        return None


def _earlier_batches(spark: SparkSession, refined_dir: str) -> list[str]:
    """Return the names of the batches appended before the last fact table rewrite."""
    return json.loads(
        files.read_text(spark, files.child(refined_dir, _FACT_BATCHES_FILE)) or "[]"
    )


def _read_rewrite_plan(spark: SparkSession, refined_dir: str) -> dict | None:
    return files.read_latest_state(spark, files.child(refined_dir, _REWRITE)).get(
        "plan"
    )


def _write_rewrite_plan(
    spark: SparkSession, refined_dir: str, plan: dict | None
) -> None:
    path = files.child(refined_dir, _REWRITE)
    files.write_state(
        spark, path, files.read_latest_state(spark, path) | {"plan": plan}
    )


def _set_state(spark: SparkSession, refined_dir: str, state: str) -> None:
    files.write_text(spark, files.child(refined_dir, _STATE_FILE), [state])
