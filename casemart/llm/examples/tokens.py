"""Labelled samples of random strings that resemble generated keys, and of ordinary identifiers."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from casemart.llm.examples import COMMON_WORDS
from casemart.llm.frames import literal_table

# Base62, Base64, URL-safe Base64, lowercase and uppercase Base36, and hexadecimal.
_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.digits + "abcdef",
)


def labelled_tokens(spark: SparkSession, count: int = 4000, seed: int = 0) -> DataFrame:
    """Generate (`sample`, `is_random`) rows: half random keys, half names, paths and numbers."""
    rng = random.Random(seed)

    def generate_key() -> str:
        return "".join(rng.choices(rng.choice(_ALPHABETS), k=rng.randint(20, 48)))

    def generate_identifier() -> str:
        words = rng.choices(COMMON_WORDS, k=rng.randint(3, 5))
        capitalized = [word.title() for word in words]
        variants = (
            "".join(words),
            "".join(words).title(),
            "".join(capitalized),
            "".join([words[0], *capitalized[1:]]),
            "_".join(words),
            "_".join(words).upper(),
            "-".join([*words, str(rng.randint(1990, 2030))]),
            "/".join(words),
            str(rng.randrange(10**15, 10**20)),
            "-".join(f"{rng.randrange(10_000):04}" for _ in range(4)),
        )
        return rng.choice(variants)

    rows = [
        (generate_key(), True) if i % 2 else (generate_identifier(), False)
        for i in range(count)
    ]
    return literal_table(spark, rows, "sample string, is_random boolean")
