"""Count rows that fail data quality checks while they are written, avoiding a second scan."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

_TIMEOUT_SECONDS = 60


class RowCheckObserver:
    """Count check failures in the rows matching the `among` predicate. Write `self.rows` once, then call `failures`.

    Metrics are collected in the write stage, where Spark counts each partition once even if its task is retried.
    """

    def __init__(self, rows: DataFrame, conditions: Sequence[str], among: str = "true"):
        self._conditions = list(conditions)
        self._observation = Observation()
        metrics = [
            F.expr(f"count_if({among} AND NOT ({condition})) AS n{index}")
            for index, condition in enumerate(conditions)
        ]
        self.rows = rows.observe(self._observation, *metrics) if metrics else rows

    def failures(self) -> dict[str, int]:
        """Return the number of rows for which each condition was false.

        Metrics arrive in a listener event. If Spark drops it, the wait times out and an empty dict is returned.
        """
        if not self._conditions:
            return {}
        metrics_future = self._observation._jo.future()
        deadline = time.monotonic() + _TIMEOUT_SECONDS
        while not metrics_future.isCompleted():
            if time.monotonic() > deadline:
                return {}
            time.sleep(0.005)
        return dict(zip(self._conditions, self._observation.get.values()))
