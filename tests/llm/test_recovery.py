"""Tests that task retries do not change results. All failures are simulated."""

import pytest
from pyspark import TaskContext

from genofeat.llm.curriculum import build_annealed_schedule, plan_curriculum
from genofeat.llm.minhash import near_duplicates
from genofeat.llm.packing import pack_documents
from genofeat.llm.repeats import remove_duplicate_substrings
from tests.llm.invented import Doc, documents, replace_random_words, generate_text

OPERATORS = {
    "curriculum": lambda docs, _: plan_curriculum(docs, build_annealed_schedule(docs)),
    "near_duplicates": lambda docs, _: near_duplicates(docs),
    "repeats": lambda docs, _: remove_duplicate_substrings(docs),
    "packing": lambda docs, tokenizer: pack_documents(
        docs, tokenizer, end_id=2, sequence_length=256
    ),
}


def inject_task_failure(df):
    """Return the same rows, but on each evaluation fail partition 0's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        context = TaskContext.get()
        if context.partitionId() == context.attemptNumber() == 0:
            raise OSError("the executor is gone")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_result(spark, tokenizer, name):
    docs = documents(
        spark,
        [
            Doc(
                n,
                replace_random_words(generate_text(150, n % 20), n // 20, n),
                f"source {n % 4}",
            )
            for n in range(30)
        ],
    )
    baseline, retried = (
        OPERATORS[name](input_df, tokenizer).collect()
        for input_df in (docs, inject_task_failure(docs))
    )
    assert len(baseline) >= 30 and sorted(retried) == sorted(baseline)
