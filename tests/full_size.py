"""Run queries on the largest sample tables in a separate process, concurrently with the other tests.

Training a boosted model mostly waits between small jobs, leaving cores free for other tests. It needs a separate
process because some of those tests inject storage failures.
"""

import os
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from cardsieve.plans import all_queries
from tests.support import create_local_session


def main(folder: str, *query_names: str) -> None:
    spark = create_local_session(Path(folder))
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

    def run_query(name: str) -> None:
        all_queries()[name](spark, data_dir).write.parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(4) as pool:
        futures = [pool.submit(run_query, name) for name in query_names]
    if failures := [future.exception() for future in futures if future.exception()]:
        raise ExceptionGroup("queries failed", failures)


if __name__ == "__main__":
    main(*sys.argv[1:])
