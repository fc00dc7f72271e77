"""Test that operators with multiple shuffles return the same rows when all shuffle output is repeatedly lost."""

from __future__ import annotations

import random

import pytest

from reelkin.llm.packing import BucketPacker
from reelkin.llm.repeats import remove_repeats
from reelkin.llm.tokenizer import load_tokenizer
from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss

JOBS = {
    "repeats": remove_repeats,
    "packing": lambda docs: BucketPacker(load_tokenizer(), 64, 3, 256).pack(docs),
}


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unchanged_after_executor_loss(spark, name):
    docs = make_documents(
        spark, [generate_text(random.Random(i % 40), 30 + i) for i in range(100)]
    )
    expected = JOBS[name](docs).collect()
    with simulate_executor_loss(spark, name) as get_retries:
        for _ in range(10):
            assert_same_rows(JOBS[name](docs), expected)
            if get_retries():
                return
    pytest.fail("no stage had to run again")
