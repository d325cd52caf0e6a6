"""Agency comparisons by case volume, type distribution, subjects and safety flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from casemart.analytics.dashboard import sum_cases_by
from casemart.functions.folding import fold_text
from casemart.functions.text import is_flagged
from casemart.operators.ordering import with_running_totals, top_rows
from casemart.operators.reshape import sum_if
from casemart.operators.star import StarSchema
from casemart.schema import (
    AGENCY,
    CASE_TYPES,
    PROMPT_LABEL,
    RESPONSE_LABEL,
    SUBJECT,
    TYPE,
)


def count_cases_by_agency_and_type(star: StarSchema) -> DataFrame:
    """Pivot case counts per agency by official type, with other, untyped and total columns."""
    case_type = col(TYPE)
    return (
        star.counts_by_key(AGENCY, TYPE)
        .dropna(subset=AGENCY)
        .groupBy(AGENCY)
        .agg(
            *(sum_if(case_type == name).alias(fold_text(name)) for name in CASE_TYPES),
            sum_if(~case_type.isin(*CASE_TYPES)).alias("other"),
            sum_if(case_type.isNull()).alias("untyped"),
            F.sum("cases").alias("total"),
        )
    )


def compute_agency_concentration(star: StarSchema) -> DataFrame:
    """Rank agencies by volume, with their individual and cumulative percentage of cases."""
    ranked = with_running_totals(
        sum_cases_by(star.counts_by_key(AGENCY), AGENCY),
        [desc("cases"), AGENCY],
        {"position": lit(1), "cases_so_far": col("cases")},
    )
    total = ranked.agg(F.sum("cases")).scalar()
    return ranked.select(
        col("position").cast("int"),
        AGENCY,
        "cases",
        (100.0 * col("cases") / total).alias("pct"),
        (100.0 * col("cases_so_far") / total).alias("cumulative_pct"),
    )


def subject_counts(star: StarSchema) -> DataFrame:
    """Count cases per agency and subject, excluding null agencies and null or empty subjects."""
    cases = star.wide(AGENCY).where(col(AGENCY).isNotNull() & (col(SUBJECT) != ""))
    return cases.groupBy(AGENCY, SUBJECT).agg(count("*").alias("cases"))


def top_subjects(star: StarSchema, k: int = 5) -> DataFrame:
    """Return each agency's top `k` subjects and their share of its cases that have a subject."""
    counts = subject_counts(star)
    # Use an aggregate to distribute the sum; a window would process a large agency in one task.
    totals = counts.groupBy(AGENCY).agg(F.sum("cases").alias("total"))
    top_k = top_rows(counts, [desc("cases"), SUBJECT], k, within=[AGENCY])
    pct = 100.0 * col("cases") / col("total")
    return top_k.join(totals, AGENCY).select(
        AGENCY, "position", SUBJECT, "cases", pct.alias("pct")
    )


def safety_rates(star: StarSchema) -> DataFrame:
    """Compute how often each agency's cases have safety flags on the prompt, response or both."""
    prompt_flagged = is_flagged(col(PROMPT_LABEL))
    response_flagged = is_flagged(col(RESPONSE_LABEL))
    return (
        star.counts_by_key(AGENCY, PROMPT_LABEL, RESPONSE_LABEL)
        .dropna(subset=PROMPT_LABEL)
        .groupBy(AGENCY)
        .agg(
            F.sum("cases").alias("cases"),
            sum_if(prompt_flagged & ~response_flagged).alias("prompt_only"),
            sum_if(~prompt_flagged & response_flagged).alias("response_only"),
            sum_if(prompt_flagged & response_flagged).alias("both_flagged"),
            (100.0 * sum_if(prompt_flagged | response_flagged) / F.sum("cases")).alias(
                "flagged_pct"
            ),
        )
    )
