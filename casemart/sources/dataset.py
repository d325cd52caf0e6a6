"""Read a case dataset: a directory with the upload archive, raw cases and published star schema."""

from pyspark.sql import DataFrame, SparkSession

from casemart.operators.star import DIMENSIONS, FACT_TABLE, StarSchema
from casemart.schema import SOURCE_COLUMNS, SOURCE_FILE, INGESTED_AT_TEXT
from casemart.sources import files
from casemart.sources.tables import read_table

SCHEMAS = {
    "raw_cases": (
        "case_id bigint, "
        + ", ".join(
            f"{name} string"
            for name in (*SOURCE_COLUMNS, INGESTED_AT_TEXT, SOURCE_FILE)
        )
    ),
    "landing_files": (
        "upload_id bigint, bucket string, object_key string, uploaded_at timestamp_ltz, "
        "content binary"
    ),
    "arrival_events": "message_id bigint, received_at timestamp_ltz, payload string",
    "pub_fato": (
        "sk_tipo bigint, sk_orgao bigint, sk_safety bigint, sk_tempo bigint, assunto string, "
        "quantidade int"
    ),
    "pub_dim_tipo": "sk_tipo bigint, tipo_manifestacao string",
    "pub_dim_orgao": "sk_orgao bigint, nome_orgao string",
    "pub_dim_safety": (
        "sk_safety bigint, prompt_safety_issues_clean string, response_safety_issues_clean string"
    ),
    "pub_dim_tempo": (
        "sk_tempo bigint, ingested_at timestamp_ltz, ano int, mes int, dia int, dia_semana int"
    ),
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet`, which may be a single file or a directory."""
    return read_table(spark, data_dir, f"{name}.parquet", SCHEMAS[name])


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 256 << 30,
) -> DataFrame:
    """Read the table `<name>.parquet` as a file stream with size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # File streams accept a directory or glob but not a single file, so use braces to form a glob.
    return reader.parquet(
        files.child(files.literal_pattern(data_dir), f"{{{name}.parquet}}")
    )


def raw_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw cases with their lineage columns, before labeling and cleaning."""
    return table(spark, data_dir, "raw_cases")


def read_upload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploads to the landing area, including their binary content."""
    return table(spark, data_dir, "landing_files")


def read_published_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the published star schema, used by reports and as the baseline for merges."""
    dimensions = {dim: table(spark, data_dir, f"pub_{dim.table}") for dim in DIMENSIONS}
    return StarSchema(table(spark, data_dir, "pub_fato"), dimensions)


def published_paths(data_dir: str) -> dict[str, str]:
    """Map each SQL table name in the published star schema to its Parquet path."""
    file_stems = {dim.table: f"pub_{dim.table}" for dim in DIMENSIONS} | {
        FACT_TABLE: "pub_fato"
    }
    return {
        table: files.child(data_dir, f"{stem}.parquet")
        for table, stem in file_stems.items()
    }
