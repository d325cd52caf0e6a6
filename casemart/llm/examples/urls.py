"""Labelled synthetic URLs for benign sites and sites typically excluded from a corpus."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from casemart.llm.examples import COMMON_WORDS
from casemart.llm.frames import literal_table

# Keywords for gambling, adult, drug-selling, advertising, spam and piracy sites, in that order.
BLOCKED_WORDS = """
    casino poker bets betting slots jackpot roulette lottery
    adult porn xxx escort nude camgirls
    pills viagra cialis steroids
    ads adserver banner popunder clicktrack
    spam linkfarm backlinks payday
    warez keygen torrent phishing
""".split()

_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "en.", "shop.")
_DOMAINS = ("com", "com", "net", "org", "info", "io", "de", "co.uk", "com.br")
_PATH_PREFIXES = ("", "", "en/", "de/", "fr/", "es/", "pt/", "posts/", "2024/05/")
_PATH_SUFFIXES = ("", "", "/", ".html", ".php")


def labelled_urls(spark: SparkSession, count: int = 6000, seed: int = 0) -> DataFrame:
    """Generate (`url`, `blocked`) rows. A third have a blocked keyword in the host or path."""
    rng = random.Random(seed)

    def generate_benign_word() -> str:
        """Return a word, a pseudo-word or random letters, so unseen names are not penalized."""
        words = rng.choices(COMMON_WORDS, k=rng.randint(1, 3))
        pseudo_word = "".join(word[: rng.randint(1, 4)] for word in words)
        letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 14)))
        return rng.choice((words[0], pseudo_word, letters))

    def generate_name(blocked: bool) -> str:
        words = [generate_benign_word() for _ in range(rng.randint(1, 2))]
        if blocked:
            words[rng.randrange(len(words))] = rng.choice(BLOCKED_WORDS)
        return rng.choice(("-", "-", "")).join(words)

    def generate_url(blocked: bool) -> str:
        path_blocked = blocked and rng.random() < 0.3
        parent_domain = rng.choice(("", "", f".{generate_benign_word()}"))
        host = f"{generate_name(blocked and not path_blocked)}{parent_domain}.{rng.choice(_DOMAINS)}"
        page = (
            generate_name(path_blocked)
            if path_blocked or rng.random() < 0.6
            else rng.randrange(100_000)
        )
        path = f"{rng.choice(_PATH_PREFIXES)}{page}{rng.choice(_PATH_SUFFIXES)}"
        return f"https://{rng.choice(_SUBDOMAINS)}{host}/{path}"

    rows = [(generate_url(i % 3 == 0), i % 3 == 0) for i in range(count)]
    return literal_table(spark, rows, "url string, blocked boolean")
