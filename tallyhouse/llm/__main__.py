"""Command-line entry point for corpus jobs: ``python -m tallyhouse.llm <job> <data folder>``."""

import sys

from tallyhouse.cli import main
from tallyhouse.llm import jobs

JOBS_BY_AREA = {
    "Scoring": (jobs.lm_scores, jobs.toxicity_scores),
    "Deduplication": (jobs.line_dedup, jobs.simhash_groups),
    "Vector search": (jobs.forest_neighbours, jobs.threshold_top_k),
    "Tokens": (jobs.bpe_round_trip, jobs.retrieval_packing, jobs.training_shards),
}

if __name__ == "__main__":
    sys.exit(main(jobs_by_area=JOBS_BY_AREA))
