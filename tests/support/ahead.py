"""Run the cases of a parametrized test concurrently.

Small Spark queries are dominated by single-threaded planning, so one machine can run several.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

WORKERS = 5


@contextmanager
def run_ahead(request, spark, test, check):
    """Submit ``check(session, **parameters)`` for each selected case of ``test``.

    Yields the futures keyed by test ID. Each case gets its own SparkSession to isolate its config.
    """
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(WORKERS)
    try:
        yield {
            case.nodeid: pool.submit(check, spark.newSession(), **case.callspec.params)
            for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
