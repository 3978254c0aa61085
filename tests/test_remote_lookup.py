from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from geoenrich.functions.lookup_response import judge_answers, judge_response
from geoenrich.operators.remote_lookup import (HttpLookupConverter, LookupClient, RecordedLookupConverter,
                                               ReplaySession, keys_with_recorded_answers, recorded_outcomes)


class Service:
    """A made-up conversion service: answers (status, body) in turn, then times out."""

    def __init__(self, *answers):
        self.answers, self.asked = iter(answers), []

    def get(self, url, params, timeout):
        self.asked.append((params["easting"], params["northing"]))
        for status, body in self.answers:
            return SimpleNamespace(status_code=status, text=body)
        raise TimeoutError("no answer")


GOOD = '{"longitude": "-2.75", "status": "ok", "latitude": 53.125}'
BUSY, REFUSED, PAGE = (503, "try later"), (200, '{"status":"error","error":"off the grid"}'), (200, "<p>maintenance</p>")


@pytest.mark.parametrize("answers,attempts,expected,waits", [
    ([(200, GOOD)], 3, (53.125, -2.75, None, 1), []),
    ([BUSY, (200, GOOD)], 3, (53.125, -2.75, None, 2), [1]),
    ([BUSY, PAGE, (200, GOOD)], 3, (53.125, -2.75, None, 3), [1, 2]),
    ([BUSY, PAGE, REFUSED, (200, GOOD)], 3, (None, None, "service status error: off the grid", 3), [1, 2]),
    ([REFUSED], 1, (None, None, "service status error: off the grid", 1), []),
    ([PAGE], 1, (None, None, "invalid json", 1), []),
    ([BUSY], 1, (None, None, "http status 503", 1), []),
    ([], 2, (None, None, "TimeoutError: no answer", 2), [1]),
])
def test_client_asks_again_after_failures_and_waits_longer_each_time(answers, attempts, expected, waits):
    service, slept = Service(*answers), []
    client = LookupClient(service, "https://grid.invalid", pause_s=0.0, max_retries=attempts, sleep=slept.append)
    assert client.lookup(347110, 402560) == expected
    assert service.asked == [(347110, 402560)] * expected[3] and slept == waits


def test_exceptions_are_retried_and_pause_follows_every_coordinate():
    class Boom:
        def get(self, url, params, timeout):
            raise TimeoutError("slow")

    sleeps = []
    client = LookupClient(Boom(), "u", pause_s=0.5, max_retries=2, sleep=sleeps.append)
    assert client.lookup(1, 2)[2].startswith("TimeoutError")
    assert sleeps == [1, 0.5]
    sleeps.clear()
    LookupClient(Boom(), "u", pause_s=1.5, max_retries=3, sleep=sleeps.append).lookup(3, 4)
    assert sleeps == [1.5, 2, 1.5]  # no request follows another sooner than the pause


def test_zero_attempts_rejected():
    with pytest.raises(ValueError):
        LookupClient(Service(), "u", max_retries=0)


@pytest.mark.parametrize("status,body,ok", [
    (200, '{"status":"ok","latitude":51.5,"longitude":-0.1}', True),
    (200, '{ "longitude": "-1.5", "latitude": "52.25", "status": "ok" }', True),
    (200, '{"status":"ok","easting":1,"latitude":51.5,"longitude":-0.1,"note":"x"}', True),
    (200, '{"status":"ok","latitude":51.5', False),
    (200, '{"status":"ok","latitude":"NaN","longitude":1.0}', False),
    (200, '{"status":"OK","latitude":1,"longitude":3}', False),
    (200, '{"status":"ok","latitude":true,"longitude":3}', False),
    (500, '{"status":"ok","latitude":1,"longitude":3}', False),
    (200, "", False),
    (200, "[1, 2]", False),
    (200, '\n\t{"status":"ok","latitude":1,"longitude":3}', True),
    (200, '{"status":"ok","latitude":1,"longitude":3} x', False),
    (200, '{"status":"ok","latitude":1,"longitude":3},{}', False),
    (200, '{"status":"ok","latitude":1,"longitude":3}],[', False),
    (200, "{'status':'ok','latitude':1,'longitude':3}", False),
    (200, '{"status":"ok","latitude":"51.5d","longitude":3}', False),
    (200, '{"status":"ok","latitude":"0x1p3","longitude":3}', False),
    (200, '{"status":"ok","latitude":"1_0","longitude":3}', False),
])
def test_spark_and_python_judges_agree(spark, status, body, ok):
    lat, lon, error = judge_response(status, body)
    assert (error is None) == ok
    df = spark.createDataFrame([(status, body)], "http_status int, body string")
    row = judge_answers(df).first()
    assert row.ok == ok
    if ok:
        assert (row.latitude, row.longitude) == (lat, lon)


def test_judges_agree_on_every_recorded_body(spark, data_root):
    responses = spark.read.parquet(os.path.join(data_root, "sf0.01", "lookup_responses.parquet"))
    judged = judge_answers(responses.select("http_status", "body"))
    mismatches = 0
    for r in judged.toLocalIterator():
        lat, lon, error = judge_response(r.http_status, r.body)
        if (error is None) != r.ok or (r.ok and (lat, lon) != (r.latitude, r.longitude)):
            mismatches += 1
    assert mismatches == 0


def _responses(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, easting bigint, northing bigint, attempt int, "
                                       "http_status int, body string")


OK = '{"status":"ok","latitude":%s,"longitude":%s}'


def test_recorded_outcomes_first_good_attempt_and_smallest_response_id(spark):
    rows = [
        (1, 10, 20, 1, 500, ""), (2, 10, 20, 2, 200, OK % (1.5, 2.5)), (3, 10, 20, 3, 200, OK % (9, 9)),
        (4, 30, 40, 1, 200, OK % (3, 4)), (5, 30, 40, 1, 200, OK % (8, 8)),
        (6, 50, 60, 1, 429, "{}"), (7, 50, 60, 2, 429, "{}"),
        (8, 70, 80, 4, 200, OK % (7, 7)),
    ]
    keys = spark.createDataFrame([(10, 20), (30, 40), (50, 60), (70, 80), (90, 90)], "easting bigint, northing bigint")
    out = {(r.easting, r.northing): r for r in recorded_outcomes(keys, _responses(spark, rows)).collect()}
    assert (out[(10, 20)].latitude, out[(10, 20)].attempts, out[(10, 20)].error) == (1.5, 2, None)
    assert (out[(30, 40)].latitude, out[(30, 40)].attempts) == (3.0, 1)
    assert out[(50, 60)].error == "no answer (timed out)" and out[(50, 60)].attempts == 3
    assert out[(70, 80)].error is not None  # attempt 4 lies outside a three-attempt window
    assert out[(90, 90)].error == "no answer (timed out)"
    second_round = {(r.easting, r.northing): r for r in
                    recorded_outcomes(keys, _responses(spark, rows), first_attempt=4).collect()}
    assert second_round[(70, 80)].latitude == 7.0 and second_round[(70, 80)].attempts == 1


def test_http_client_replaying_recorded_answers_equals_the_spark_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    responses = spark.read.parquet(os.path.join(folder, "lookup_responses.parquet"))
    keys = responses.select("easting", "northing").distinct()
    calls = spark.sparkContext.accumulator(0)

    def counting_replay(pdf):
        session = ReplaySession.from_batch(pdf)
        original = session.get

        def get(url, params, timeout):
            calls.add(1)
            return original(url, params, timeout)

        session.get = get
        return session

    client = HttpLookupConverter("replay://recorded", max_retries=3, pause_s=0.0, sleep=lambda s: None,
                                 session_for_batch=counting_replay, concurrency=4)
    live = {(r.easting, r.northing): r for r in client.lookup(
        keys_with_recorded_answers(keys, responses, 3)).collect()}
    spark_side = {(r.easting, r.northing): r for r in recorded_outcomes(keys, responses).collect()}
    assert live.keys() == spark_side.keys()
    for k, r in spark_side.items():
        assert (live[k].error is None) == (r.error is None)
        assert (live[k].latitude, live[k].longitude, live[k].attempts) == (r.latitude, r.longitude, r.attempts)
    assert calls.value == sum(r.attempts for r in spark_side.values())


def test_recorded_converter_identity_and_validation(spark):
    responses = _responses(spark, [(1, 1, 1, 1, 200, OK % (1, 1))])
    assert RecordedLookupConverter(responses).identity != RecordedLookupConverter(responses, first_attempt=4).identity
    with pytest.raises(ValueError):
        RecordedLookupConverter(responses, attempts=0)
