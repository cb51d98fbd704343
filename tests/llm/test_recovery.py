"""Tests that operators return the same rows when executors lose their data mid-run."""

from threading import Event, Thread

import pytest

from fareword.llm import queries
from tests.support import assert_same_rows, rows
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.stored_tokens,
        queries.exact_copies,
        queries.near_duplicates,
        queries.document_shards,
    ],
)
def test_executor_loss_does_not_change_results(spark, small_dir, query):
    expected = rows(query(spark, small_dir))
    finished = Event()

    def inject_executor_losses():
        # Back off exponentially to stay within Spark's limit on consecutive failed stage attempts.
        delay = 0.2
        while not finished.wait(delay):
            simulate_executor_loss(spark)
            delay *= 3

    fault_injector = Thread(target=inject_executor_losses)
    fault_injector.start()
    try:
        actual = rows(query(spark, small_dir))
    finally:
        finished.set()
        fault_injector.join()
    assert_same_rows(actual, expected)
