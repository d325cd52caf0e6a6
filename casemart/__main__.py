"""Entry point for `python -m casemart`; can also be passed to `spark-submit`."""

from casemart.cli import main

main()
