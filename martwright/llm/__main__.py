"""Command-line entry point for the corpus jobs: ``python -m martwright.llm``."""

from martwright.cli import main
from martwright.llm import queries

JOBS = (
    queries.secret_report,
    queries.rule_verdicts,
    queries.source_mix,
    queries.language_model_scores,
    queries.quality_scores,
    queries.nearest_vectors,
    queries.repeated_bytes_report,
    queries.near_duplicate_groups,
    queries.packed_pieces,
    queries.repeated_words_report,
)

if __name__ == "__main__":
    main(offered=JOBS)
