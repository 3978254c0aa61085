"""Batches of coordinates against the tables that converters look them up in. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from geoenrich import storage
from geoenrich.operators import remote_lookup
from geoenrich.operators.converters import GridConverter
from geoenrich.plans import conversion_cache, enrichment

ROWS = 40


def _converter(spark, kind):
    answers = spark.createDataFrame([(i, 1000 + i, 2000, 1, 200, f'{{"status": "ok", "latitude": {i}, "longitude": 1}}') for i in range(ROWS)],
                                    "response_id bigint, easting int, northing int, attempt int, http_status int, body string")
    if kind == "recorded":
        return remote_lookup.RecordedLookupConverter(answers)
    if kind == "replayed":
        client = remote_lookup.HttpLookupConverter("replay://made-up", pause_s=0, sleep=lambda s: None, concurrency=2,
                                                   session_for_batch=remote_lookup.ReplaySession.from_batch)
        return remote_lookup.ReplayedLookupConverter(client, answers)
    cache = spark.createDataFrame([(1000 + i, 2000, float(i), 1.0) for i in range(ROWS)], conversion_cache.CACHE_SCHEMA)
    return conversion_cache.CachedConverter(GridConverter(), cache)


@pytest.mark.parametrize("kind", ["recorded", "replayed", "cached"])
def test_each_batch_looks_at_its_own_rows_only(spark, scratch, monkeypatch, kind):
    converter, looked_at = _converter(spark, kind), []
    convert = type(converter).convert

    def counted(self, keys):
        looked_at.append((self.cache if kind == "cached" else self.responses).count())
        return convert(self, keys)

    monkeypatch.setattr(type(converter), "convert", counted)
    captures = spark.createDataFrame([(i, 1, 1000 + i, 2000, None, None) for i in range(ROWS)], enrichment.ENRICHED_SCHEMA)
    result = enrichment.run_enrichment(captures, converter, storage.join(scratch, "out"), storage.join(scratch, "work"), batches=3)
    assert len(looked_at) == 3 and sum(looked_at) == ROWS
    assert sorted((r.id, r.latitude) for r in enrichment.read_enriched(spark, result.output_path).collect()) == [(i, float(i)) for i in range(ROWS)]


def test_the_grid_conversion_moves_no_rows(spark):
    keys = spark.createDataFrame([(530000, 180000, 3), (None, 1, 2)], "easting bigint, northing bigint, pending_rows bigint")
    found = enrichment.convert_keys(keys, GridConverter())
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.pending_rows, r.error) for r in found.collect()) == [(2, "null coordinate"), (3, None)]
