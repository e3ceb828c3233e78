"""Paged fetching against an in-process fake API, and incremental file pickup."""
import json
from itertools import count

import pytest
from pyspark.sql import functions as F
from twinbook.sources import landing
from twinbook.streaming import land_new_responses


def _fake_api(pages, busy_first=False):
    """A made-up API: returns the given pages in order; optionally 'busy' once."""
    calls = []

    def call(tool, args):
        calls.append(dict(args))
        if busy_first and len(calls) == 1:
            return json.dumps({"code": 0, "data": None, "success": False, "msg": "server busy"})
        n = args.get("page", 1) - 1
        return json.dumps(pages[n] if n < len(pages) else [])
    return call, calls


BATCH = {"request_id": "r1", "user_key": "u", "tool_name": "t", "arguments": "{}",
         "shop_values": ["1"]}


REQUESTS = ("request_id BIGINT, user_key STRING, tool_name STRING, arguments STRING, page_mode STRING, page_start INT, "
            "page_size INT, max_pages INT, timeout_seconds INT")
REPLIES = "request_id BIGINT, page_value INT, attempt INT, status STRING, payload STRING, millis BIGINT"
# Recorded replies made up for the test: (batch, page, attempt, records or None, milliseconds).
RECORDED = ([(1, p, 1, [p, p], 10) for p in range(0, 20, 2)] + [(1, 20, 1, [1], 10)]      # ends with a short page
            + [(2, 1, 1, [1, 2], 10), (2, 2, 2, [3, 4], 10), (2, 3, 1, [5, 6], 10)]       # page 2 answers at last
            + [(3, 1, 1, [1, 2], 10), (3, 2, 1, None, 10)]                                # page 2 never does
            + [(4, 1, 1, [1, 2], 600), (4, 2, 1, [], 401)]                                # too slow
            + [(5, 1, 1, [1, 2], 600), (5, 2, 1, [], 400)])                               # just in time


@pytest.fixture(scope="module")
def recorded(spark):
    requests = [(1, "u", "t", "{}", "offset", 0, 2, 99, None), (2, "u", "t", None, "page", 1, 2, 3, 60),
                (3, "u", "t", "{}", "page", 1, 2, 9, None), (4, "u", "t", "{}", "page", 1, 2, 9, 1),
                (5, "u", "t", "{}", "page", 1, 2, 9, 1), (6, "u", "t", "{}", "page", 1, 2, 9, 1)]
    replies = [(b, p, a, "ok" if r is not None else "failed", None if r is None else json.dumps(r), ms)
               for b, p, a, r, ms in RECORDED]
    return spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(replies, REPLIES)


def test_stream_pickup_is_exactly_once(spark, tmp_path):
    schema = ("response_id BIGINT, request_id STRING, user_key STRING, tool_name STRING, "
              "arguments STRING, shop_values ARRAY<STRING>, page_no INT, page_value INT, "
              "attempt INT, status STRING, payload STRING, seconds DOUBLE, fetched_at TIMESTAMP")
    src = tmp_path / "incoming"
    rows = [(i, f"q{i}", "u", "t", "{}", [], 1, 1, 1, "ok", json.dumps([{"i": i}, {"i": -i}]),
             0.1, None) for i in range(1, 5)]
    df = spark.createDataFrame(rows, schema)
    df.where(F.col("response_id") <= 2).write.parquet(str(src / "part1"))
    target = str(tmp_path / "landed")
    st = df.schema
    land_new_responses(spark, str(src / "*"), target, st)
    df.where(F.col("response_id") > 2).write.parquet(str(src / "part2"))
    land_new_responses(spark, str(src / "*"), target, st)
    land_new_responses(spark, str(src / "*"), target, st)
    got = sorted((r["response_id"], r["record_ord"]) for r in landing.landed_records(spark, target).collect())
    assert got == [(i, o) for i in range(1, 5) for o in (0, 1)]
