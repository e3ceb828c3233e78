"""Decoding landed responses: status classes, record lists, totals, field text."""
import json

import pyarrow as pa
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from twinbook.sources import envelope, landing, schema, versions

SCHEMA = ("response_id BIGINT, request_id STRING, user_key STRING, tool_name STRING, "
          "arguments STRING, shop_values ARRAY<STRING>, page_no INT, page_value INT, "
          "attempt INT, status STRING, payload STRING, seconds DOUBLE, fetched_at TIMESTAMP")

# Payload shapes made up for the test; ids and values are invented.
PAYLOADS = {
    1: '[{"a": 1}, {"a": 2}]',
    2: '{"data": [{"a": 1}]}',
    3: '{"data": {"list": [{"a": 1}, {"a": 2}]}}',
    4: '{"data": {"data": {"total": 4, "list": [{"a": 1}]}}}',
    5: '{"data": {"recordsFiltered": 3, "data": [{"a": 1}]}, "total": 0}',
    6: '{"code": 0, "data": {"code": 1, "data": [{"a": 1}], "success": true}}',
    7: '{"code": 0, "data": null, "success": false, "msg": "服务器繁忙"}',
    8: '{"code": 102, "data": null, "error_details": ["token expired", "retry later"]}',
    9: 'not json at all',
    10: '{"data": []}',
    11: '{"msg": "ok", "info": {"x": 1}}',
    12: '{"code": 0, "data": null, "success": false, "message": "Server Busy, retry"}',
    13: '{"data": {"rows": [{"id": 4182627698033383, "v": 1791.0, "s": " 1.20 "}]}, "total": 9}',
}


def _responses(spark, extra=()):
    rows = [(i, f"r{i}", "u1", "t", "{}", [], 1, 1, 1, "ok", p, 0.1, None)
            for i, p in PAYLOADS.items()]
    rows.append((99, "r99", "u1", "t", "{}", [], 1, 1, 1, "failed", None, 0.1, None))
    rows.extend(extra)
    return spark.createDataFrame(rows, SCHEMA)


def test_status_classes(spark):
    out = {r["response_id"]: r for r in envelope.envelope_status(_responses(spark)).collect()}
    assert out[6]["outcome"] == "ok"
    assert out[7]["outcome"] == "transient" and "msg=服务器繁忙" in out[7]["diagnostic"]
    assert out[12]["outcome"] == "transient"
    assert out[8]["outcome"] == "error"
    assert out[8]["diagnostic"] == "code=102, error_details=token expired; retry later"
    assert out[9]["outcome"] == "error" and out[9]["diagnostic"] == "invalid json"
    assert out[99]["outcome"] == "no_answer" and out[99]["diagnostic"] is None
    assert out[1]["outcome"] == "ok" and out[1]["diagnostic"] is None


def test_record_lists(spark):
    recs = envelope.envelope_records(_responses(spark)).collect()
    per = {}
    for r in recs:
        per.setdefault(r["response_id"], []).append((r["record_ord"], json.loads(r["record"])))
    assert per[1] == [(0, {"a": 1}), (1, {"a": 2})]
    assert [x for _, x in per[3]] == [{"a": 1}, {"a": 2}]
    for i in (2, 4, 5, 6, 13):
        assert len(per[i]) == 1
    for i in (7, 8, 9, 10, 11, 99):
        assert i not in per
    # Numbers keep their written digits.
    assert '4182627698033383' in per[13][0][1].__repr__() or per[13][0][1]["id"] == 4182627698033383


def test_declared_totals(spark):
    out = {r["response_id"]: r["declared_total"]
           for r in envelope.envelope_total(_responses(spark)).collect()}
    assert out[4] == 4 and out[5] == 3 and out[13] == 9
    assert out[1] is None and out[3] is None


def test_field_text_keeps_literals(spark):
    recs = envelope.record_fields(envelope.explode_records(envelope.decode(_responses(spark))), ["id", "v", "s"])
    row = recs.where(F.col("response_id") == 13).collect()[0]
    assert (row["id"], row["v"], row["s"]) == ("4182627698033383", "1791.0", " 1.20 ")


def test_rejects_and_supersession(spark):
    # Page 1 of r50 fails once and then answers.
    extra = [(50, "r50", "u1", "t", "{}", [], 1, 1, 1, "ok", PAYLOADS[7], 0.1, None),
             (51, "r50", "u1", "t", "{}", [], 1, 1, 2, "ok", PAYLOADS[1], 0.1, None)]
    out = {r["response_id"]: r for r in envelope.response_rejects(_responses(spark, extra)).collect()}
    assert out[50]["reason"] == "transient" and out[50]["superseded"] is True
    assert out[11]["reason"] == "no_list"
    assert 10 not in out and 51 not in out
    assert out[99]["reason"] == "no_answer" and out[99]["superseded"] is False


def test_page_audit_and_timeouts(spark):
    full = '[{"a": 1}, {"a": 2}]'
    rows = [
        (1, "q", "u", "t", '{"length": 2}', ["1"], 1, 1, 1, "ok", full, 1.0, None),
        (2, "q", "u", "t", '{"length": 2}', ["1"], 2, 2, 1, "ok", full, 2.0, None),
        (3, "z", "u", "t", '{"length": 2}', ["1", "2"], 1, 1, 1, "ok", full, 1.0, None),
        (4, "z", "u", "t", '{"length": 2}', ["1", "2"], 2, 2, 1, "timeout", None, 1.0, None),
    ]
    r = spark.createDataFrame(rows, SCHEMA)
    audit = {x["request_id"]: x for x in landing.page_audit(r, max_pages=2).collect()}
    assert audit["q"]["records"] == 4 and audit["q"]["max_pages_reached"] is True
    assert audit["z"]["timed_out"] is True and audit["z"]["failed_pages"] == 1
    skipped = landing.skipped_batches(r).collect()
    assert [(s["request_id"], s["pages_landed"], s["records_lost"]) for s in skipped] == [("z", 1, 2)]


def test_landing_is_restartable(spark, tmp_path):
    r = _responses(spark)
    target = str(tmp_path / "landed")
    half = r.where(F.col("response_id") <= 4)
    landing.land_responses(half, target)
    landing.land_responses(r, target)
    landing.land_responses(r, target)
    once = str(tmp_path / "once")
    landing.land_responses(r, once)
    a = sorted((x["response_id"], x["record_ord"]) for x in landing.landed_records(spark, target).collect())
    b = sorted((x["response_id"], x["record_ord"]) for x in landing.landed_records(spark, once).collect())
    assert a == b and len(a) == len(set(a))


# Made-up bodies, each with its outcome, the text of its records and its declared total.
BODIES = [
    ('{"data":{"data":{"data":{"list":[{"v":1.10}]}}}}', "ok", ['{"v":1.10}'], None),
    ('{"data":{"rows":{"list":{"items":{"records":{"data":{"data":{"rows":[1e3]}}}},"total":7}}}}', "ok", ["1e3"], 7),
    ('[12345678901234567.89, "123", "{x", null, true, [1.0, {"a": "\u00e9"}]]', "ok",
     ["12345678901234567.89", '"123"', '"{x"', "null", "true", '[1.0,{"a":"é"}]'], None),
    ('{"data": {"info": 1}, "rows": [], "list": [1]}', "ok", [], None),
    ('{"data": null, "error_details": "oops"}', "ok", None, None),
    ('{"data": null, "error_details": []}', "ok", None, None),
    ('{"code": "1", "data": null}', "ok", None, None),
    ('{"code": 2, "data": null, "total": 3}', "error", None, 3),
    ('{"success": false, "data": [1], "msg": "", "message": "SERVER BUSY"}', "transient", None, None),
    ('{"total": 12.0, "data": [1]}', "ok", ["1"], None),
    ('{"total": " 12 ", "recordsTotal": "12", "data": [1]}', "ok", ["1"], 12),
    ('{"recordsFiltered": "+12", "total": 0, "data": [1]}', "ok", ["1"], None),
    ('{"total": 9, "data": {"total": 4, "list": []}}', "ok", [], 4),
    ('{"total": 9, "data": {"note": "x"}, "rows": {"total": 2}}', "ok", None, 2),
    ("[NaN]", "error", None, None),
    ("[" * 100000, "error", None, None),
]


def test_bodies_keep_their_text():
    for body, outcome, records, total in BODIES:
        page = envelope.read_page(body)
        assert (page.outcome, page.total) == (outcome, total), body
        assert (page.records and [*map(envelope.written, page.records)]) == (records or page.records), body
        assert (page.records is None) == (records is None), body


def test_landing_in_parts_equals_landing_at_once(spark, tmp_path):
    """A later attempt replaces its page; a timeout takes back its whole batch."""
    def call(number, request, page, attempt, status, payload):
        return number, request, "u", "t", "{}", [], page, page, attempt, status, payload, 0.1, None
    rows = [call(1, "a", 1, 1, "ok", "[1, 2]"), call(2, "b", 1, 1, "ok", "[3]"), call(3, "c", 1, 1, "ok", "[]"),
            call(4, "a", 1, 2, "ok", "[5]"), call(5, "b", 2, 1, "timeout", None)]
    target = str(tmp_path / "parts")
    for part in (rows[:3], rows, rows):
        landing.land_responses(spark.createDataFrame(part, SCHEMA), target)
    assert [(r.response_id, r.record) for r in landing.landed_records(spark, target).collect()] == [(4, "5")]
    assert landing.landed_calls(spark, target).count() == 5


def test_deeply_nested_pages(spark):
    """Depth is no reason to stop: such a page gives its records, or is rejected where no parser follows."""
    rows = []
    for depth in (1500, 5000):
        inner = '{"x":' * depth + "1.10" + "}" * depth
        rows += [f'{{"total": 3, "data": [{inner}]}}', '{"data":' * depth + "[7]" + "}" * depth]
    rows.append('{"data":' * 200_000 + "[7]" + "}" * 200_000)
    calls = spark.createDataFrame([(i, f"r{i}", "u", "t", "{}", [], 1, 1, 1, "ok", p, 0.1, None)
                                   for i, p in enumerate(rows)], SCHEMA)
    found = {r.response_id: r.record for r in envelope.envelope_records(calls).collect()}
    assert found == {0: rows[0][len('{"total": 3, "data": ['):-2], 1: "7", 2: rows[2][len('{"total": 3, "data": ['):-2], 3: "7"}
    assert {r.response_id: r.declared_total for r in envelope.envelope_total(calls).collect()} == {
        0: 3, 1: None, 2: 3, 3: None, 4: None}
    assert [(r.response_id, r.reason) for r in envelope.response_rejects(calls).collect()] == [(4, "error")]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3), max_leaves=12)


@given(json_values)
def test_written_json_reads_back_equal(value):
    assert json.loads(envelope.written(envelope.parse(json.dumps(value)))) == value


def test_dotted_fields_reach_into_objects(spark):
    body = '[{"a": {"b": {"c": 1.10}, "list": [1, {"d": 2}]}, "a.b": null, "e.f": "own", "e": {"f": "inner", "g": {}}}]'
    calls = spark.createDataFrame([(1, "r", "u", "t", "{}", [], 1, 1, 1, "ok", body, 0.1, None)], SCHEMA)
    names = ["a.b.c", "a.list", "e.f", "e.g", "a", "a.b"]
    row = envelope.record_fields(envelope.explode_records(envelope.decode(calls)), names).collect()[0]
    assert [row[n] for n in names] == [
        "1.10", '[1,{"d":2}]', "own", None, '{"b":{"c":1.10},"list":[1,{"d":2}]}', None]


def test_record_schema(spark):
    pages = [("{\"start_date\": \"2026-03-01\"}", '[{"a": {"b": "1.5"}, "c": [1], "d": {}}, {"a": {"b": "x"}, "c": null}, 5]'),
             ("{\"start_date\": \"2026-03-01\"}", '{"data": [{"a": {"b": 7, "B": true}}]}'), ("{}", '[{"a": 1}]')]
    calls = spark.createDataFrame([(i, f"r{i}", "u", "t", a, [], 1, 1, 1, "ok", p, 0.1, None)
                                   for i, (a, p) in enumerate(pages)], SCHEMA)
    assert {tuple(map(str, r)) for r in schema.record_schema(calls).collect()} == {tuple(map(str, r)) for r in [
        ("t", "2026-03", "a.b", 4, 3, 2, ["number", "string"]), ("t", "2026-03", "a.B", 4, 1, 0, ["boolean"]),
        ("t", "2026-03", "c", 4, 1, 0, ["array", "null"]), ("t", None, "a", 1, 1, 1, ["number"])]}


def test_calls_without_ids_land_once(spark, tmp_path):
    def call(page, payload):
        return None, "r", "u", "t", "{}", [], page, page, 1, "ok", payload, 0.1, None
    calls = spark.createDataFrame([call(1, "[1, 2]"), call(2, "[3]"), call(2, "[3]")], SCHEMA)
    for _ in range(2):
        landing.land_responses(calls, str(tmp_path))
    assert sorted(r.record for r in landing.landed_records(spark, str(tmp_path)).collect()) == ["1", "2", "3"]


def test_landing_publishes_its_four_tables_together(spark, tmp_path):
    lost = [(60, "z", "u", "t", "{}", ["1"], 1, 1, 1, "ok", "[1]", 0.1, None),
            (61, "z", "u", "t", "{}", ["1"], 2, 2, 1, "timeout", None, 0.1, None)]
    path = str(tmp_path)
    for calls in (_responses(spark), _responses(spark, lost), _responses(spark, lost)):
        landing.land_responses(calls, path)
        landing.publish_tables(spark, path)
    tables = {n: versions.current(spark, f"{path}/tables", n) for n in (
        "records", "response_rejects", "page_audit", "skipped_batches")}
    assert tables["records"].count() == envelope.envelope_records(_responses(spark)).count()
    assert {r.response_id for r in tables["response_rejects"].collect()} == {7, 8, 9, 11, 12, 61, 99}
    assert tables["page_audit"].count() == len(PAYLOADS) + 2
    assert [r.request_id for r in tables["skipped_batches"].collect()] == ["z"]


def test_pages_are_parsed_in_portions_of_bounded_size():
    size = envelope.PORTION // 4 + 1
    texts = ["x" * size, None, "é" * size, "x" * size, "x" * (3 * size), "x" * (5 * size), None, "x"]
    batch = pa.RecordBatch.from_pydict({"payload": texts})
    portions = [p.column("payload").to_pylist() for p in envelope._portions(batch)]
    assert sum(portions, []) == texts
    assert all(len(p) == 1 or sum(len((t or "").encode()) for t in p) <= envelope.PORTION for p in portions)


def test_counting_calls_makes_no_records(spark):
    calls = _responses(spark)
    counted = envelope.count_records(calls)
    assert "items" not in counted.columns
    decoded = envelope.with_counts(envelope.decode(calls))
    assert sorted(map(str, counted.collect())) == sorted(map(str, decoded.drop("items").collect()))
    plan = landing.skipped_batches(calls)._jdf.queryExecution().optimizedPlan().toString()
    assert "items" not in plan and "n_records" in plan
