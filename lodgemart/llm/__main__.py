"""CLI for the corpus jobs: ``python -m lodgemart.llm <job> <folder> [options]``."""

from lodgemart.cli import main
from lodgemart.llm import jobs

COMMANDS = {
    job.__name__: job
    for job in (
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.likelihood_scores,
        jobs.url_verdicts,
        jobs.deduplicated_lines,
        jobs.near_duplicate_groups,
        jobs.benchmark_overlap,
        jobs.personal_data_spans,
        jobs.redacted_documents,
        jobs.source_mix,
        jobs.conversation_windows,
    )
}

if __name__ == "__main__":
    main(jobs=COMMANDS)
