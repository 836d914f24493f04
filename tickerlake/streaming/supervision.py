"""Several streaming queries run as one job: they end together when one of them fails."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class _Wake(StreamingQueryListener):
    """Sets ``ended`` whenever a query of the session ends."""

    def __init__(self) -> None:
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.set()


def run_together(spark: SparkSession, *queries: StreamingQuery, look_again: float = 30.0) -> None:
    """Wait until all ``queries`` have ended; when one fails, stop the others and raise its error.

    A stopped query resumes from its checkpoint when it is started again.  Spark reports
    the end of a query at once; ``look_again`` is the time in seconds after which the
    queries are looked at anyway, in case a report was lost.
    """
    wake = _Wake()
    spark.streams.addListener(wake)
    try:
        while True:
            wake.ended.clear()
            running = [query for query in queries if query.isActive]
            for query in queries:
                if query not in running and query.exception() is not None:
                    raise query.exception()
            if not running:
                return
            wake.ended.wait(look_again)
    finally:
        spark.streams.removeListener(wake)
        for query in queries:
            if query.isActive:
                query.stop()
