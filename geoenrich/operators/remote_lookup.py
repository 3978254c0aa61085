"""Conversion through a remote grid-to-WGS84 service.

Two forms share one judging rule (``functions.lookup_response``):

* :class:`RecordedLookupConverter` resolves coordinates from a table of recorded answers, as a
  Spark join: attempt ``k`` of a coordinate is answered by the recorded row with that
  coordinate and attempt and the smallest ``response_id``; no row means the attempt timed out.
  The first good attempt wins and later ones are never used.
* :class:`HttpLookupConverter` calls a live service from inside tasks (``mapInPandas``), one GET
  per attempt with ``easting`` and ``northing`` parameters, a per-request timeout, waits of
  1 s, 2 s, ... between attempts of one coordinate, and at least a pause after each request. Keys are
  spread over ``concurrency`` tasks and each task pauses ``concurrency * pause_s``, so the
  overall request rate stays near ``1 / pause_s`` however many executors there are. Tasks that
  are retried repeat their GETs, which is harmless for a read-only lookup.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lookup_response import judge_answers, judge_response
from ..storage import fingerprint

LOOKUP_SCHEMA = ("easting bigint, northing bigint, latitude double, longitude double, error string, "
                 "attempts int")
NO_ANSWER = "no answer (timed out)"


def judged_attempts(responses: DataFrame, first_attempt: int = 1, attempts: int = 3) -> DataFrame:
    """One judged answer per (easting, northing, attempt) within the attempt window."""
    last = first_attempt + attempts - 1
    window = responses.where(F.col("attempt").between(first_attempt, last))
    judged = judge_answers(window.select("response_id", "easting", "northing", "attempt", "http_status", "body"))
    verdict = F.struct("ok", "latitude", "longitude", "error")
    return (judged.groupBy("easting", "northing", "attempt")
            .agg(F.min_by(verdict, "response_id").alias("a"))
            .select("easting", "northing", "attempt", "a.*"))


def recorded_outcomes(keys: DataFrame, responses: DataFrame, first_attempt: int = 1,
                      attempts: int = 3) -> DataFrame:
    """For each key: the first good recorded attempt in the window, else the last error.

    Output: ``easting, northing, latitude, longitude, error, attempts`` where ``attempts`` is
    the number of attempts used (window-relative) and ``error`` is null on success.
    """
    last = first_attempt + attempts - 1
    # Bodies are long and slow to parse, so only answers to these keys are looked at.
    wanted = responses.join(keys.select("easting", "northing"), ["easting", "northing"], "left_semi")
    per_attempt = judged_attempts(wanted, first_attempt, attempts)
    per_key = per_attempt.groupBy("easting", "northing").agg(
        F.min(F.when(F.col("ok"), F.struct("attempt", "latitude", "longitude"))).alias("win"),
        F.max(F.when(F.col("attempt") == last, F.col("error"))).alias("last_error"),
    )
    joined = keys.select("easting", "northing").join(per_key, ["easting", "northing"], "left")
    won = F.col("win").isNotNull()
    return joined.select(
        "easting", "northing",
        F.col("win.latitude").alias("latitude"), F.col("win.longitude").alias("longitude"),
        F.when(won, F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("last_error"), F.lit(NO_ANSWER))).alias("error"),
        F.when(won, F.col("win.attempt") - F.lit(first_attempt) + 1).otherwise(F.lit(attempts))
        .cast("int").alias("attempts"),
    )


class RecordedLookupConverter:
    """A converter that replays a table of recorded service answers (see module docs)."""

    def __init__(self, responses: DataFrame, first_attempt: int = 1, attempts: int = 3,
                 identity: str | None = None) -> None:
        if attempts < 1:
            raise ValueError("attempts must be at least 1")
        self.responses = responses
        self.first_attempt = first_attempt
        self.attempts = attempts
        self._identity = identity

    @property
    def identity(self) -> str:
        """Names the answers too, so a run's progress is not reused with others."""
        return self._identity or f"recorded-lookup:{self.first_attempt}+{self.attempts}:{fingerprint(self.responses)}"

    def narrowed(self, part: Column) -> RecordedLookupConverter:
        return RecordedLookupConverter(self.responses.where(part), self.first_attempt, self.attempts, self._identity)

    def convert(self, keys: DataFrame) -> DataFrame:
        out = recorded_outcomes(keys, self.responses, self.first_attempt, self.attempts)
        return out.drop("attempts")


class LookupClient:
    """One coordinate at a time against a service, with retries, backoff and a pause."""

    def __init__(self, session: Any, url: str, timeout: float = 10.0, pause_s: float = 0.1,
                 max_retries: int = 3, sleep: Callable[[float], None] = time.sleep) -> None:
        if max_retries < 1:
            raise ValueError("max_retries must be at least 1")
        self.session = session
        self.url = url
        self.timeout = timeout
        self.pause_s = pause_s
        self.max_retries = max_retries
        self.sleep = sleep

    def lookup(self, easting: int, northing: int) -> tuple[float | None, float | None, str | None, int]:
        """``(latitude, longitude, error, attempts)``; error is None on success."""
        error = None
        used = 0
        for attempt in range(self.max_retries):
            used = attempt + 1
            try:
                resp = self.session.get(self.url, params={"easting": easting, "northing": northing},
                                        timeout=self.timeout)
                lat, lon, error = judge_response(int(resp.status_code), resp.text)
            except Exception as exc:  # timeouts and connection errors are retried like bad answers
                lat, lon, error = None, None, f"{type(exc).__name__}: {exc}"
            if error is None:
                break
            if attempt < self.max_retries - 1:
                self.sleep(max(2 ** attempt, self.pause_s))
        if self.pause_s > 0:
            self.sleep(self.pause_s)
        if error is None:
            return lat, lon, None, used
        return None, None, error, used


def _default_session() -> Any:
    import requests

    return requests.Session()


class HttpLookupConverter:
    """Convert keys by calling a live service from Python tasks (see module docs).

    ``session_factory`` builds one HTTP session per task (default: ``requests.Session``).
    ``session_for_batch``, when given, builds the session from each input batch instead; it is
    how recorded answers carried in the key rows are replayed through the same client.
    """

    def __init__(self, url: str, session_factory: Callable[[], Any] | None = None, timeout: float = 10.0,
                 pause_s: float = 0.1, max_retries: int = 3, concurrency: int = 4,
                 sleep: Callable[[float], None] = time.sleep,
                 session_for_batch: Callable[[pd.DataFrame], Any] | None = None) -> None:
        if max_retries < 1:
            raise ValueError("max_retries must be at least 1")
        if concurrency < 1:
            raise ValueError("concurrency must be at least 1")
        self.url = url
        self.session_factory = session_factory or _default_session
        self.session_for_batch = session_for_batch
        self.timeout = timeout
        self.pause_s = pause_s
        self.max_retries = max_retries
        self.concurrency = concurrency
        self.sleep = sleep
        self.identity = f"http-lookup:{url}:{max_retries}"

    def lookup(self, keys: DataFrame) -> DataFrame:
        """One row per key with ``latitude, longitude, error, attempts``."""
        url, timeout, retries, sleep = self.url, self.timeout, self.max_retries, self.sleep
        pause = self.pause_s * self.concurrency
        factory, per_batch = self.session_factory, self.session_for_batch

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            task_session = None
            for pdf in batches:
                if per_batch is not None:
                    session = per_batch(pdf)
                else:
                    if task_session is None:
                        task_session = factory()
                    session = task_session
                client = LookupClient(session, url, timeout, pause, retries, sleep)
                rows = [client.lookup(int(e), int(n)) for e, n in zip(pdf["easting"], pdf["northing"])]
                yield pd.DataFrame({
                    "easting": pdf["easting"].astype("int64"),
                    "northing": pdf["northing"].astype("int64"),
                    "latitude": pd.Series([r[0] for r in rows], dtype="float64"),
                    "longitude": pd.Series([r[1] for r in rows], dtype="float64"),
                    "error": pd.Series([r[2] for r in rows], dtype="object"),
                    "attempts": pd.Series([r[3] for r in rows], dtype="int32"),
                })

        return keys.repartition(self.concurrency).mapInPandas(run, LOOKUP_SCHEMA)

    def convert(self, keys: DataFrame) -> DataFrame:
        return self.lookup(keys).drop("attempts")


class _Answer:
    def __init__(self, status_code: int, text: str) -> None:
        self.status_code = status_code
        self.text = text


class ReplaySession:
    """An HTTP session stand-in answering from recorded answers, in attempt order.

    ``answers`` maps ``(easting, northing)`` to ``{attempt: (http_status, body)}``; an attempt
    with no recorded answer raises ``TimeoutError``, as a request that timed out would.
    """

    def __init__(self, answers: dict[tuple[int, int], dict[int, tuple[int, str]]]) -> None:
        self.answers = answers
        self.calls: dict[tuple[int, int], int] = {}

    def get(self, url: str, params: dict, timeout: float) -> _Answer:
        key = (int(params["easting"]), int(params["northing"]))
        attempt = self.calls.get(key, 0) + 1
        self.calls[key] = attempt
        recorded = self.answers.get(key, {}).get(attempt)
        if recorded is None:
            raise TimeoutError(f"no answer within {timeout} s")
        return _Answer(*recorded)

    @classmethod
    def from_batch(cls, pdf: pd.DataFrame) -> ReplaySession:
        """Build from a batch whose ``answers`` column holds (attempt, http_status, body) rows."""
        table: dict[tuple[int, int], dict[int, tuple[int, str]]] = {}
        for e, n, answers in zip(pdf["easting"], pdf["northing"], pdf["answers"]):
            table[(int(e), int(n))] = {int(a["attempt"]): (int(a["http_status"]), a["body"])
                                       for a in (answers if answers is not None else [])}
        return cls(table)


def keys_with_recorded_answers(keys: DataFrame, responses: DataFrame, attempts: int) -> DataFrame:
    """Attach to each key its recorded answers for attempts 1..``attempts`` (at most that many)."""
    # Dealt out by coordinate once, so that the long bodies aren't moved again for each grouping.
    first = (responses.where(F.col("attempt").between(1, attempts)).repartition("easting", "northing")
             .groupBy("easting", "northing", "attempt")
             .agg(F.min_by(F.struct("http_status", "body"), "response_id").alias("a")))
    per_key = first.groupBy("easting", "northing").agg(
        F.collect_list(F.struct("attempt", "a.http_status", "a.body")).alias("answers"))
    return keys.select("easting", "northing").join(per_key, ["easting", "northing"], "left")


class ReplayedLookupConverter:
    """The live client, answered from recorded answers by a :class:`ReplaySession` per batch of keys."""

    def __init__(self, client: HttpLookupConverter, responses: DataFrame, identity: str | None = None) -> None:
        self.client = client
        self.responses = responses
        self.identity = identity or f"{client.identity}:{fingerprint(responses)}"

    def narrowed(self, part: Column) -> ReplayedLookupConverter:
        return ReplayedLookupConverter(self.client, self.responses.where(part), self.identity)

    def convert(self, keys: DataFrame) -> DataFrame:
        return self.client.convert(keys_with_recorded_answers(keys, self.responses, self.client.max_retries))
