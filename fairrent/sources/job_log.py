"""Event log of job attempts, using the ``job_events`` table schema."""

import json
import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.functions.times import utc_now
from fairrent.operators.alerts import JOB_FAILURE
from fairrent.operators.events import logged_failures
from fairrent.schema import TABLE_TYPES
from fairrent.sources.stores import RecordStore

logger = logging.getLogger(__name__)

# An event id packs the random attempt id (high bits) and a counter (low bits) into 63 bits.
_ATTEMPT_BITS, _COUNTER_BITS = 51, 12


class JobAttempt:
    """A single job attempt. ``results`` becomes the payload of its success event."""

    def __init__(self, events: RecordStore, job_type: str):
        self.attempt_id = secrets.randbits(_ATTEMPT_BITS)
        self.results: dict[str, Any] = {}
        self._events, self._job_type = events, job_type
        self._event_ids = count(self.attempt_id << _COUNTER_BITS)

    def log(self, kind: str, **payload: Any) -> None:
        """Persist an event immediately so that it survives a crash."""
        event = {
            "event_id": next(self._event_ids),
            "attempt_id": self.attempt_id,
            "job_type": self._job_type,
            "kind": kind,
            "logged_at": utc_now(),
            "payload": json.dumps(payload, default=str),
        }
        logger.info("%s %s: %s", self._job_type, kind, event["payload"])
        self._events.put(str(event["event_id"]), [event])


class JobLog:
    """A file-based event log, from which ``operators.events`` derives outcomes and metric points.

    Failures are also recorded in the ``alerts`` table.
    """

    def __init__(self, spark: SparkSession, folder: str, alerts: RecordStore):
        self._events = RecordStore(spark, folder, TABLE_TYPES["job_events"])
        self._alerts = alerts

    @contextmanager
    def attempt(
        self, job_type: str, source: str = "manual", as_of: datetime | None = None
    ) -> Iterator[JobAttempt]:
        """Log the start of the wrapped block and its success or failure.

        On failure, record an alert timestamped ``as_of`` (default: now) and re-raise the exception.
        """
        attempt = JobAttempt(self._events, job_type)
        attempt.log("start", source=source)
        try:
            yield attempt
        except Exception as error:
            error_type = type(error).__name__
            attempt.log("failure", error=f"{error_type}: {error}")
            context = {
                "attempt_id": attempt.attempt_id,
                "source": source,
                "error_type": error_type,
            }
            alert = {
                "recorded_at": as_of or utc_now(),
                "subject": job_type,
                "issue": JOB_FAILURE,
                "error_text": str(error),
                "context": json.dumps(context | attempt.results, default=str),
            }
            self._alerts.put(f"failure-{attempt.attempt_id}", [alert])
            raise
        attempt.log("success", **attempt.results)

    def file_failures(self, events: DataFrame) -> None:
        """Record an alert for each failure in an external log that does not already have one."""
        alerted_ids = self._alerts.read().select("event_id").dropna()
        new_failures = logged_failures(events).join(
            alerted_ids, "event_id", "left_anti"
        )
        alerts = new_failures.select(
            F.col("logged_at").alias("recorded_at"),
            F.col("job_type").alias("subject"),
            F.lit(JOB_FAILURE).alias("issue"),
            "event_id",
            "error_text",
            F.to_json(F.struct("attempt_id")).alias("context"),
        )
        self._alerts.add(alerts)

    def read(self) -> DataFrame:
        """Return all logged events."""
        return self._events.read()
