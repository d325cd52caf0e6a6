"""Queries that build the star schema, store it and expose it through Spark SQL."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from casemart.operators import star as model
from casemart.operators.cleaning import (
    clean,
    count_cleaned_variants,
    with_parsed_timestamp,
)
from casemart.operators.ordering import number_rows
from casemart.operators.profile import value_counts, row_counts
from casemart.operators.star import (
    DIM_AGENCY,
    DIM_SAFETY,
    DIM_TIME,
    DIM_TYPE,
    Dimension,
)
from casemart.plans import star_store
from casemart.plans.exports import export_wide_table
from casemart.plans.stages import read_star_input, run_refined_stage, run_trusted_stage
from casemart.queries import TRANSFORMED_AT
from casemart.schema import (
    AGENCY,
    CASE_ID,
    ISSUES_TO_LABEL_COLUMN,
    LOAD_KEY,
    INGESTED_AT_TEXT,
    SUBJECT,
    TYPE,
    WRONGDOING,
)
from casemart.sources import catalog
from casemart.sources.dataset import published_paths, read_published_star, raw_cases
from casemart.workspace import checkpoint_eagerly, new_scratch_path

# Example end-user query against the catalog tables, run by `sql_over_star`.
MONTHLY_CASES_OF_TYPE_SQL = """
SELECT tempo.ano, tempo.mes, orgao.nome_orgao,
       count(*) AS cases,
       count_if(safety.prompt_safety_issues_clean <> 'none'
                OR safety.response_safety_issues_clean <> 'none') AS flagged_cases,
       count(DISTINCT fato.assunto) AS subjects
FROM fato_manifestacoes AS fato
JOIN dim_tipo AS tipo USING (sk_tipo)
LEFT JOIN dim_orgao AS orgao USING (sk_orgao)
LEFT JOIN dim_safety AS safety USING (sk_safety)
LEFT JOIN dim_tempo AS tempo USING (sk_tempo)
WHERE tipo.tipo_manifestacao = :tipo
GROUP BY tempo.ano, tempo.mes, orgao.nome_orgao
"""


def dim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the type dimension from cleaned case types."""
    return _build_dimension(spark, data_dir, DIM_TYPE, TYPE)


def dim_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agency dimension from cleaned agency names."""
    return _build_dimension(spark, data_dir, DIM_AGENCY, AGENCY)


def dim_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the safety dimension from the observed pairs of prompt and response labels."""
    return _build_dimension(spark, data_dir, DIM_SAFETY, *ISSUES_TO_LABEL_COLUMN)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from ingestion timestamps, with UTC calendar fields."""
    return _build_dimension(spark, data_dir, DIM_TIME, INGESTED_AT_TEXT)


def dim_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a high-cardinality dimension of cleaned subjects with dense keys and case counts."""
    subject_counts = value_counts(clean(raw_cases(spark, data_dir)), SUBJECT)
    return number_rows(subject_counts, [SUBJECT], "sk_assunto").select(
        "sk_assunto", SUBJECT, "cases"
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct members of all four dimensions in one scan, tagged by dimension."""
    return model.distinct_members(_cleaned_cases(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense surrogate keys to loads, ordered by the composite key (file, timestamp)."""
    loads = raw_cases(spark, data_dir).select(*LOAD_KEY).distinct()
    return number_rows(loads, LOAD_KEY, "sk_carga").select("sk_carga", *LOAD_KEY)


def sorted_dimension_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the type dimension in key order."""
    return model.preview_dimension(dim_type(spark, data_dir), DIM_TYPE)


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate keys for each row's type and agency."""
    dimensions = {
        DIM_TYPE: dim_type(spark, data_dir),
        DIM_AGENCY: dim_agency(spark, data_dir),
    }
    return _cases_with_keys(spark, data_dir, dimensions)


def composite_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key for each row's pair of safety labels."""
    return _cases_with_keys(spark, data_dir, {DIM_SAFETY: dim_safety(spark, data_dir)})


def time_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key for each row's ingestion timestamp."""
    return _cases_with_keys(spark, data_dir, {DIM_TIME: dim_time(spark, data_dir)})


def fact_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the cleaned cases without publishing a star schema."""
    cases = _cleaned_cases(spark, data_dir)
    return model.build_fact(cases, model.build_dimensions(cases))


def refined_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema from a trusted layer, then read back its fact table."""
    trusted_dir = _build_trusted_layer(spark, data_dir)
    return run_refined_stage(
        spark, trusted_dir, new_scratch_path(spark, "refined")
    ).fact


def star_rebuild_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt a rebuild of the published star before the fact write and rerun.

    Returns each table's row count before and after.
    """
    refined_dir = new_scratch_path(spark, "refined")
    trusted_dir = _build_trusted_layer(spark, data_dir)
    original_star = star_store.save_star(
        read_published_star(spark, data_dir), refined_dir
    )
    counts_before = checkpoint_eagerly(
        row_counts(original_star.tables()).toDF("table_name", "rows_before")
    )

    star_store.rebuild_dimensions(read_star_input(spark, trusted_dir), refined_dir)
    if star_store.is_ready(spark, refined_dir):
        raise RuntimeError("a half-rebuilt star is being served")

    rebuilt_star = run_refined_stage(spark, trusted_dir, refined_dir)
    return counts_before.join(
        row_counts(rebuilt_star.tables()).toDF("table_name", "rows_after"), "table_name"
    )


def star_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all five published tables and return each case with its keys and dimension values."""
    return read_published_star(spark, data_dir).keyed_cases()


def star_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published star to five directories, read it back and return the row counts."""
    return row_counts(
        star_store.open_star(spark, copy_published_star(spark, data_dir)).tables()
    )


def wide_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published star as a wide table partitioned by year and month, and read it back."""
    return export_wide_table(
        read_published_star(spark, data_dir), new_scratch_path(spark, "export")
    )


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star schema's directories as tables and return their catalog metadata."""
    refined_dir = copy_published_star(spark, data_dir)
    database = _database_name("refined", data_dir)
    catalog.register_folders(
        spark, refined_dir, database, new_scratch_path(spark, "database")
    )
    return catalog.describe_database(spark, database)


def sql_over_star(
    spark: SparkSession, data_dir: str, case_type: str = WRONGDOING
) -> DataFrame:
    """Query the published star in place with parameterized SQL and return the saved result."""
    paths = published_paths(data_dir)
    database = _database_name("published", data_dir)
    catalog.register_tables(spark, paths, database, new_scratch_path(spark, "database"))
    parameters = {"tipo": case_type}
    results_dir = new_scratch_path(spark, "results")
    return catalog.run_sql(
        spark, database, MONTHLY_CASES_OF_TYPE_SQL, parameters, results_dir
    )


def copy_published_star(spark: SparkSession, data_dir: str) -> str:
    """Copy the published star schema to a new refined directory and return its path."""
    refined_dir = new_scratch_path(spark, "refined")
    star_store.save_star(read_published_star(spark, data_dir), refined_dir)
    return refined_dir


def _database_name(prefix: str, data_dir: str) -> str:
    """Return a deterministic database name per dataset, so reruns don't accumulate databases."""
    return f"{prefix}_{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def _cleaned_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_parsed_timestamp(clean(raw_cases(spark, data_dir)))


def _build_dimension(
    spark: SparkSession, data_dir: str, dim: Dimension, *source_columns: str
) -> DataFrame:
    variant_counts = count_cleaned_variants(raw_cases(spark, data_dir), *source_columns)
    return model.build_dimensions(variant_counts, [dim])[dim]


def _cases_with_keys(
    spark: SparkSession, data_dir: str, dimensions: dict[Dimension, DataFrame]
) -> DataFrame:
    natural_keys = [name for dim in dimensions for name in dim.natural]
    return model.with_surrogate_keys(
        _cleaned_cases(spark, data_dir).select(CASE_ID, *natural_keys), dimensions
    )


def _build_trusted_layer(spark: SparkSession, data_dir: str) -> str:
    """Run the trusted stage on the dataset's raw layer and return the new output directory."""
    trusted_dir = new_scratch_path(spark, "trusted")
    run_trusted_stage(spark, data_dir, trusted_dir, TRANSFORMED_AT)
    return trusted_dir
