"""Data quality reports for the raw and trusted layers, as DataFrames and as JSON.

A report DataFrame has the columns `section`, `entry` and `amount`. Scalar metrics, such as the
row count, use the empty string as their entry.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from casemart.functions.text import is_flagged
from casemart.operators.profile import value_counts, missing_counts, null_counts
from casemart.operators.reshape import with_pushdown_barrier, stack, sum_if, union_all
from casemart.schema import AGENCY, PROMPT_LABEL, SOURCE_COLUMNS, TYPE
from casemart.sources import files
from casemart.workspace import checkpoint_eagerly

REPORT_FILE = "quality_report.json"

# Section names of the JSON report, and the key used for nulls in a distribution.
TOTAL_ROWS = "total_rows"
TOTAL_COLUMNS = "total_columns"
COLUMNS = "columns"
NULL_COUNTS = "null_counts"
TYPE_DIST = "tipo_manifestacao_dist"
PROMPT_LABEL_DIST = "safety_prompt_dist"
TOP_AGENCIES = "nome_orgao_top10"
NULL_ENTRY = "nan"

_RAW_DISTRIBUTIONS = {TYPE_DIST: TYPE, PROMPT_LABEL_DIST: PROMPT_LABEL}


@dataclass(frozen=True)
class Report:
    """A quality report: the profiled columns, the sections in output order, and their entries."""

    columns: list[str]
    sections: list[str]
    entries: DataFrame

    def save(self, output_dir: str, timestamp: str) -> "Report":
        """Overwrite the JSON report and return a checkpointed copy that avoids a second scan."""
        checkpointed = replace(self, entries=checkpoint_eagerly(self.entries))
        path = files.child(output_dir, REPORT_FILE)
        files.write_text(
            self.entries.sparkSession, path, checkpointed._json_chunks(timestamp)
        )
        return checkpointed

    def _json_chunks(self, timestamp: str) -> Iterator[str]:
        yield f'{{\n  "timestamp": {_json_string(timestamp)}'
        for section, entries in self._sorted_sections():
            yield f",\n  {_json_string(section)}: "
            if section in (TOTAL_ROWS, TOTAL_COLUMNS):
                yield str(next(entries).amount)
            elif section == COLUMNS:
                yield from _json_block(
                    "[]", (_json_string(row.entry) for row in entries)
                )
            else:
                pairs = (f"{_json_string(row.entry)}: {row.amount}" for row in entries)
                yield from _json_block("{}", pairs)
        yield "\n}\n"

    def _sorted_sections(self) -> Iterator[tuple[str, Iterator[Row]]]:
        """Yield each section with its sorted entries.

        Columns and null counts follow schema order; distributions are sorted by descending count.
        Spark sorts the rows and streams them to the driver one partition at a time, so a
        distribution of any size can be written to a single file.
        """
        section_order = array_position(lit(self.sections), col("section"))
        column_order = array_position(lit(self.columns), col("entry"))
        is_column_section = col("section").isin(COLUMNS, NULL_COUNTS)
        entry_order = when(is_column_section, column_order).otherwise(-col("amount"))
        rows = self.entries.orderBy(
            section_order, entry_order, "entry"
        ).toLocalIterator()

        section_groups = groupby(rows, lambda row: row.section)
        next_section, entries = next(section_groups)
        for section in self.sections:
            if section == next_section:
                yield section, entries
                next_section, entries = next(section_groups, (None, None))
            else:
                yield section, iter(())


def build_raw_report(raw_df: DataFrame) -> Report:
    """Report shape, columns, null counts, and type and prompt label distributions (with nulls)."""
    dist_columns = {
        section: name
        for section, name in _RAW_DISTRIBUTIONS.items()
        if name in raw_df.columns
    }
    section_dfs = [_common_sections(raw_df)]
    if dist_columns:
        unpivoted = stack(
            {"section": name, "entry": _entry_key(dist_columns[name])}
            for name in dist_columns
        )
        counts_df = raw_df.select(unpivoted).groupBy("section", "entry").count()
        section_dfs.append(counts_df.withColumnRenamed("count", "amount"))
    sections = [TOTAL_ROWS, TOTAL_COLUMNS, COLUMNS, NULL_COUNTS, *dist_columns]
    return Report(raw_df.columns, sections, union_all(section_dfs))


def build_trusted_report(trusted_df: DataFrame) -> Report:
    """Report row count, columns, null counts, type distribution and top ten agencies by cases."""

    def build_distribution(section: str, column: str) -> DataFrame:
        counts_df = with_pushdown_barrier(value_counts(trusted_df, column)).dropna()
        return counts_df.select(lit(section), column, "cases").toDF(
            "section", "entry", "amount"
        )

    section_dfs = {TYPE_DIST: build_distribution(TYPE_DIST, TYPE)}
    if AGENCY in trusted_df.columns:
        agencies_df = build_distribution(TOP_AGENCIES, AGENCY)
        section_dfs[TOP_AGENCIES] = agencies_df.orderBy(desc("amount"), "entry").limit(
            10
        )
    common_df = _common_sections(trusted_df).where(col("section") != TOTAL_COLUMNS)
    sections = [TOTAL_ROWS, COLUMNS, NULL_COUNTS, *section_dfs]
    return Report(
        trusted_df.columns, sections, union_all([common_df, *section_dfs.values()])
    )


def read_report_entries(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the JSON report saved in `report_dir` as a DataFrame of entries."""
    scalar_sections = (TOTAL_ROWS, TOTAL_COLUMNS)
    map_sections = (NULL_COUNTS, TYPE_DIST, PROMPT_LABEL_DIST, TOP_AGENCIES)
    schema = [
        *(f"{name} bigint" for name in scalar_sections),
        *(f"{name} map<string, bigint>" for name in map_sections),
        f"{COLUMNS} array<string>",
    ]
    report_df = spark.read.json(
        files.child(report_dir, REPORT_FILE), ", ".join(schema), multiLine=True
    )
    sections = {
        **{name: create_map(lit(""), col(name)) for name in scalar_sections},
        **{name: col(name) for name in map_sections},
        COLUMNS: map_from_arrays(COLUMNS, sequence(lit(1), size(COLUMNS))),
    }
    return (
        report_df.select(
            stack({"section": name, "entries": sections[name]} for name in sections)
        )
        .select("section", explode("entries").alias("entry", "amount"))
        .dropna()
    )


def raw_report_documents(
    raw_df: DataFrame, group_keys: Sequence[str], timestamp: Column
) -> DataFrame:
    """Return each group's raw quality report as `report_json`, along with its summary metrics."""
    null_aliases = [f"_nulls_{i}" for i in range(len(raw_df.columns))]
    is_type_group = col("_type").isNotNull()
    counts_df = (
        raw_df.withColumns(
            {"_type": _entry_key(TYPE), "_label": _entry_key(PROMPT_LABEL)}
        )
        .groupingSets(
            [[*group_keys, "_type"], [*group_keys, "_label"]],
            *group_keys,
            "_type",
            "_label",
        )
        .agg(
            F.count("*").alias("cases"),
            count_if(is_flagged(col(PROMPT_LABEL))).alias("flagged"),
            *(
                count.alias(name)
                for count, name in zip(missing_counts(raw_df), null_aliases)
            ),
        )
    )

    def collect_distribution(column: str) -> Column:
        ranked = struct(
            (-col("cases")).alias("rank"), struct(column, "cases").alias("pair")
        )
        collected = collect_list(when(col(column).isNotNull(), ranked))
        return map_from_entries(sort_array(collected)["pair"])

    null_totals = {
        column: sum_if(is_type_group, name)
        for column, name in zip(raw_df.columns, null_aliases)
    }
    report_struct = struct(
        timestamp.alias("timestamp"),
        sum_if(is_type_group).alias(TOTAL_ROWS),
        lit(len(raw_df.columns)).alias(TOTAL_COLUMNS),
        lit(raw_df.columns).alias(COLUMNS),
        map_from_arrays(lit(raw_df.columns), array(*null_totals.values())).alias(
            NULL_COUNTS
        ),
        collect_distribution("_type").alias(TYPE_DIST),
        collect_distribution("_label").alias(PROMPT_LABEL_DIST),
    )
    return counts_df.groupBy(*group_keys).agg(
        sum_if(is_type_group).alias(TOTAL_ROWS),
        sum(null_totals[name] for name in SOURCE_COLUMNS if name in null_totals).alias(
            "null_cells"
        ),
        sum_if(is_type_group, "flagged").alias("flagged_prompts"),
        to_json(report_struct).alias("report_json"),
    )


def _common_sections(df: DataFrame) -> DataFrame:
    """Build the sections shared by all reports. Totals are emitted once, with the first column."""
    column_name = col("column_name")
    total_entry = when(col("position") == 1, "")
    entries = [
        (TOTAL_ROWS, total_entry, col("row_count")),
        (TOTAL_COLUMNS, total_entry, len(df.columns)),
        (COLUMNS, column_name, col("position")),
        (NULL_COUNTS, column_name, col("nulls")),
    ]
    fields = ("section", "entry", "amount")
    return (
        null_counts(df)
        .select(stack(dict(zip(fields, entry)) for entry in entries))
        .dropna()
    )


def _entry_key(column: str) -> Column:
    return coalesce(column, lit(NULL_ENTRY))


def _json_string(text: str) -> str:
    return json.dumps(text, ensure_ascii=False)


def _json_block(brackets: str, items: Iterator[str]) -> Iterator[str]:
    yield brackets[0]
    separator = ""
    for item in items:
        yield f"{separator}\n    {item}"
        separator = ","
    yield f"\n  {brackets[1]}" if separator else brackets[1]
