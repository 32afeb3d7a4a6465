"""Command-line entry point for the corpus jobs: ``python -m cellkpi.llm JOB SOURCE [TARGET]``."""

from cellkpi.__main__ import main
from cellkpi.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.benchmark_contamination,
    jobs.secret_report,
    jobs.token_counts,
    jobs.export_token_ids,
    jobs.packing_plan,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
