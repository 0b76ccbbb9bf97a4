"""Entry point for ``python -m lapsewise.llm``, which runs the corpus jobs from the command line."""

import sys

from lapsewise.cli import main
from lapsewise.llm import queries

JOBS = (
    queries.quality_scores,
    queries.text_likelihoods,
    queries.document_languages,
    queries.exact_duplicates,
    queries.near_duplicate_classes,
    queries.secret_findings,
    queries.license_findings,
    queries.source_mixture,
    queries.piece_tokens,
    queries.embedding_neighbours,
)
COMMANDS = {job.__name__: job for job in JOBS}

if __name__ == "__main__":
    sys.exit(main(jobs=COMMANDS))
