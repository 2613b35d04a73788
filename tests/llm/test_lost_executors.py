"""Test that corpus operators return the same rows when shuffle outputs are repeatedly lost."""

from ratemill.llm import queries
from tests import test_lost_executors
from tests.llm.test_packing import needs_tokenizers
from tests.support import collect_sorted_rows

losing_shuffles = test_lost_executors.losing_shuffles


@needs_tokenizers
def test_sharding_and_packing_are_deterministic_under_shuffle_loss(
    spark, sample_dir, request
):
    def collect_assignments() -> list:
        return [
            collect_sorted_rows(query(spark, sample_dir))
            for query in (queries.document_shards, queries.packed_pieces)
        ]

    baseline = collect_assignments()
    request.getfixturevalue("losing_shuffles")
    assert collect_assignments() == baseline
