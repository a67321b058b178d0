"""``python -m kithgraph.llm JOB TABLES RESULT`` runs a corpus job and writes its result."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from kithgraph import cli
from kithgraph.llm import jobs

_JOBS = (
    jobs.page_texts,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.exact_copies,
    jobs.near_duplicate_classes,
    jobs.token_counts,
    jobs.sentence_piece_ids,
    jobs.packing_plan,
    jobs.formatted_chats,
    jobs.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="kithgraph.llm", description="Prepare a text corpus."
    )
    cli.add_job_commands(parser, {job.__name__: job for job in _JOBS})
    return cli.main(argv, parser)


if __name__ == "__main__":
    sys.exit(main())
