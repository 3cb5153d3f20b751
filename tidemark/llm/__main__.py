"""CLI entry point for text jobs: ``python -m tidemark.llm <job> <input folder> --result <new folder>``."""

import sys

from tidemark.cli import main
from tidemark.llm import queries

JOBS = {
    "filter": (
        queries.quality_rules,
        queries.url_filter,
        queries.personal_data,
        queries.decontamination,
    ),
    "deduplicate": (queries.line_dedup, queries.substring_dedup, queries.jaccard_join),
    "store": (queries.byte_bpe, queries.sharding, queries.warc_revisits),
}

if __name__ == "__main__":
    sys.exit(main(offered=JOBS))
