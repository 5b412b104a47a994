"""Run a module's queries concurrently, since one query on small tables leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor


class QueryResults:
    """Maps each query to its result as an Arrow table."""

    def __init__(self, spark, tables, queries):
        self._run = lambda query: query(spark, tables.path).toArrow()
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._futures = {
            query: self._pool.submit(self._run, query) for query in queries
        }

    def __getitem__(self, query):
        future = self._futures[query]
        return self._run(query) if future.cancel() else future.result()

    def close(self):
        self._pool.shutdown(cancel_futures=True)
