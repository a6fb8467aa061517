"""The training-text jobs on the command line: ``python -m deskmetrics.llm --help``."""

from deskmetrics.cli import main
from deskmetrics.llm.chat import formatted_conversations
from deskmetrics.llm.decontamination import benchmark_contamination
from deskmetrics.llm.line_dedup import shared_line_removal
from deskmetrics.llm.mixing import source_mix
from deskmetrics.llm.quality_classifier import quality_scores
from deskmetrics.llm.quality_rules import quality_verdicts
from deskmetrics.llm.simhash import near_duplicate_groups
from deskmetrics.llm.token_counts import token_length_histogram
from deskmetrics.llm.url_filter import url_verdicts
from deskmetrics.llm.warc import archive_round_trip

JOBS = (
    url_verdicts,
    archive_round_trip,
    quality_verdicts,
    quality_scores,
    shared_line_removal,
    near_duplicate_groups,
    benchmark_contamination,
    token_length_histogram,
    source_mix,
    formatted_conversations,
)

if __name__ == "__main__":
    main(jobs=JOBS)
