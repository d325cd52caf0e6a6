"""Column names of the case data (in Portuguese) and schema validation helpers."""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

CASE_ID = "case_id"
TYPE = "tipo_manifestacao"
AGENCY = "nome_orgao"
SUBJECT = "assunto"
PROMPT = "prompt"
REPLY = "completion"
PROMPT_ISSUES = "prompt_safety_issues"
RESPONSE_ISSUES = "response_safety_issues"
PROMPT_LABEL = "prompt_safety_issues_clean"
RESPONSE_LABEL = "response_safety_issues_clean"
MEASURE = "quantidade"

# Lineage columns. Timestamps are ISO-8601 strings, except the parsed INGESTED_AT_TS.
INGESTED_AT_TEXT = "_ingested_at"
SOURCE_FILE = "_source_file"
TRANSFORMED_AT = "_transformed_at"
INGESTED_AT_TS = "ingested_at"

# Expected header columns of an uploaded file, in order.
SOURCE_COLUMNS = (
    "enhanced_prompt",
    "enhanced_completion",
    SUBJECT,
    REPLY,
    AGENCY,
    PROMPT,
    TYPE,
    PROMPT_ISSUES,
    RESPONSE_ISSUES,
)
FREE_TEXT_COLUMNS = ("enhanced_prompt", "enhanced_completion", REPLY, PROMPT)
CATEGORY_COLUMNS = (SUBJECT, AGENCY, TYPE)
ISSUES_TO_LABEL_COLUMN = {PROMPT_ISSUES: PROMPT_LABEL, RESPONSE_ISSUES: RESPONSE_LABEL}

# Year, month, day and weekday in the time dimension.
CALENDAR_COLUMNS = ("ano", "mes", "dia", "dia_semana")

# A load is the set of rows ingested from one file in one run.
LOAD_KEY = (SOURCE_FILE, INGESTED_AT_TEXT)

RAW_COLUMNS = (
    "upload_id",
    *SOURCE_COLUMNS,
    INGESTED_AT_TEXT,
    SOURCE_FILE,
    PROMPT_LABEL,
    RESPONSE_LABEL,
)
RAW_SCHEMA = "upload_id bigint, " + ", ".join(
    f"{name} string" for name in RAW_COLUMNS[1:]
)

# The five official case types: report of wrongdoing, praise, complaint, request, suggestion.
CASE_TYPES = ("Denúncia", "Elogio", "Reclamação", "Solicitação", "Sugestão")
WRONGDOING, PRAISE, COMPLAINT = CASE_TYPES[:3]


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], purpose: str) -> None:
    """Fail fast, before anything is written, if `df` is missing a required column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{purpose} needs the missing column(s) {', '.join(missing)}"
        )


def unique_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to empty, reserved or duplicate column names (case-insensitive)."""
    seen = {"", *(name.lower() for name in reserved)}
    unique = []
    for name in names:
        candidates = (name if n == 1 else f"{name}_{n}" for n in count(1))
        unique.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique[-1].lower())
    return unique


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")
