"""Decoding landed API responses: status, record list, declared total, fields.

A landed call is one row of a responses table (``request_id``, ``page_no``,
``attempt``, ``status``, ``payload`` ...).  The payload is JSON text: a bare list
of records, or an envelope object that holds the list at any depth below the keys
``data``, ``rows``, ``list``, ``items`` or ``records``.

Each payload is parsed once, in Arrow batches, with every number kept as the text
it was written in: a 16-digit id is never rounded, ``1.10`` keeps its zero and
``1e3`` its exponent.  Spark's own JSON functions rewrite such numbers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from json.encoder import encode_basestring as quoted
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Keys below which the record list is searched, in this order and depth first.
LIST_KEYS = ("data", "rows", "list", "items", "records")
# Keys that may declare the total row count of a paged request, in this order.
TOTAL_KEYS = ("recordsFiltered", "total", "recordsTotal")
# What the API says when it is only busy, in lower case.
BUSY = ("服务器繁忙", "server busy")
# Fields of an error envelope that its diagnostic text repeats.
DIAGNOSTIC_KEYS = ("code", "message", "msg", "traceId", "request_id")

ITEMS = "array<struct<record: string, fields: map<string, string>, nested: map<string, string>>>"
LARGEST = 2 ** 63 - 1
# Bytes of payload text that a task parses at a time.
PORTION = 2 ** 20


class Number(str):
    """Text that stands in JSON as it is: a number as it was written, or punctuation."""


#: How values that hold no others are written.
SCALARS = {str: quoted, Number: str, bool: {True: "true", False: "false"}.get, type(None): lambda _: "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse(payload: str) -> object:
    """The value of a JSON text, its numbers as ``Number``; ValueError if it is none."""
    try:
        return json.loads(payload, parse_int=Number, parse_float=Number, parse_constant=_no_constant)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def _parts(value: dict | list) -> Iterator[object]:
    """A container's JSON text in pieces, with the containers inside it left as values."""
    named = isinstance(value, dict)
    text = ["{" if named else "["]
    for entry in value.items() if named else value:
        name, inner = (f"{quoted(entry[0])}:", entry[1]) if named else ("", entry)
        write = SCALARS.get(type(inner))
        if write:
            text.append(f"{name}{write(inner)},")
        else:
            yield Number("".join([*text, name]))
            yield inner
            text = [","]
    end = "".join(text).removesuffix(",") if value else text[0]
    yield Number(end + ("}" if named else "]"))


def written(value: object) -> str:
    """A parsed value as JSON text, however deeply it is nested."""
    done, waiting = [], [value]
    while waiting:
        node = waiting.pop()
        write = SCALARS.get(type(node))
        if write:
            done.append(write(node))
        else:
            waiting += reversed([*_parts(node)])
    return "".join(done)


def field_text(value: object) -> str | None:
    """A field's value as text: a string's content, else its JSON text; None for null."""
    if value is None:
        return None
    return str(value) if isinstance(value, str) else written(value)


class Page(NamedTuple):
    """What one response body says."""
    outcome: str
    diagnostic: str | None = None
    records: list | None = None
    total: int | None = None


def _containers(top: object) -> Iterator[object]:
    """The payload and what stands below its list keys, in search order; lists are not entered."""
    waiting = [top]
    while waiting:
        node = waiting.pop()
        yield node
        if isinstance(node, dict):
            waiting += [node[k] for k in reversed(LIST_KEYS) if k in node]


def _claims(top: dict) -> Iterator[int | None]:
    """The totals that an object and those below it state for the list, the best first."""
    waiting = [top]
    while waiting:
        level = waiting.pop()
        if not isinstance(level, dict):                        # what a level above states, after those below it
            yield level
            continue
        stated = (level.get(k) for k in TOTAL_KEYS)
        counts = (int(v) for v in stated if isinstance(v, str) and re.fullmatch("[0-9]{1,19}", v))
        own = next((n for n in counts if 0 < n <= LARGEST), None)
        inner = [level.get(k) for k in LIST_KEYS]
        waiting.append(own)
        waiting += [own if isinstance(v, list) else v for v in reversed(inner) if isinstance(v, (dict, list))]


def _complaint(top: dict) -> Page | None:
    """The error that an envelope reports, if it does."""
    details = top.get("error_details")
    details = details if isinstance(details, list) else []
    refused = top.get("success") is False
    if not refused and (top.get("data") is not None or not details and top.get("code") in (None, "1")):
        return None
    notes = [(k, field_text(top.get(k))) for k in DIAGNOSTIC_KEYS]
    notes.append(("error_details", "; ".join(field_text(d) or "" for d in details)))
    message = (field_text(top.get("msg")) or field_text(top.get("message")) or "").lower()
    return Page("transient" if any(b in message for b in BUSY) else "error",
                ", ".join(f"{k}={text}" for k, text in notes if text))


def read_page(payload: str | None) -> Page:
    """Class a response body and find its records and declared total."""
    if payload is None:
        return Page("no_answer")
    try:
        top = parse(payload)
    except ValueError:
        return Page("error", "invalid json")
    total = next(filter(None, _claims(top)), None) if isinstance(top, dict) else None
    complaint = _complaint(top) if isinstance(top, dict) else None
    if complaint:
        return complaint._replace(total=total)
    return Page("ok", None, next((n for n in _containers(top) if isinstance(n, list)), None), total)


def paths(record: dict) -> dict[str, object]:
    """A record's values by name: an object is replaced by its own fields, 'object.field', at any depth."""
    found, waiting = {}, [("", record)]
    while waiting:
        prefix, node = waiting.pop()
        for name, value in node.items():
            if isinstance(value, dict):
                waiting.append((f"{prefix}{name}.", value))
            else:
                found[prefix + name] = value
    return found


def _maps(rows: Iterable[dict], kind: pa.DataType) -> pa.Array:
    """Each row's values by name, as ``field_text`` gives them."""
    ends, names, texts = [0], [], []
    for row in rows:
        names += row
        texts += [v if v is None or isinstance(v, str) else written(v) for v in row.values()]
        ends.append(len(names))
    return pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names, kind.key_type),
                                   pa.array(texts, kind.item_type), type=kind)


def _items(lists: list[list | None], kind: pa.DataType) -> pa.Array:
    """The record lists of some pages in the form of ``ITEMS``."""
    records = [r for found in lists for r in found or ()]
    rows = [r if isinstance(r, dict) else {} for r in records]
    make = {"record": lambda t: pa.array([written(r) for r in records], t),
            "fields": lambda t: _maps(rows, t),
            "nested": lambda t: _maps((paths({k: v for k, v in r.items() if isinstance(v, dict)}) for r in rows), t)}
    parts = [*kind.value_type]
    ends = [0, *accumulate(len(found or ()) for found in lists)]
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.StructArray.from_arrays([make[f.name](f.type) for f in parts], fields=parts),
        type=kind, mask=pa.array([found is None for found in lists]))


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of at most ``PORTION`` bytes of payload, or of one call that has more."""
    start = held = 0
    for i, size in enumerate(pc.binary_length(batch.column("payload")).to_pylist()):
        if i > start and held + (size or 0) > PORTION:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    yield batch.slice(start)


def _with_pages(responses: DataFrame, found: str, values: Callable[[list[Page], pa.DataType], pa.Array]) -> DataFrame:
    """Every call without its payload, but with what the payload says and a column ``found`` made from its records.

    A parsed page takes many times the memory of its text, so only a portion of a
    batch is parsed at a time, however full the pages are.
    """
    added = StructType.fromDDL(f"outcome string, diagnostic string, declared_total bigint, {found}")
    kept = responses.drop("payload", "items", "n_records", *added.names)
    source = responses.select(*kept.columns, F.when(F.col("status") == "ok", F.col("payload")).alias("payload"))
    schema = StructType([*kept.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        target = to_arrow_schema(schema)
        *plain, last = target.types[-4:]
        for batch in batches:
            for part in _portions(batch):
                pages = [read_page(p.as_py()) for p in part.column("payload")]
                made = [p.outcome for p in pages], [p.diagnostic for p in pages], [p.total for p in pages]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(m, t) for m, t in zip(made, plain)), values(pages, last)],
                    names=target.names)

    return source.mapInArrow(run, schema)


def decode(responses: DataFrame, record_text: bool = True) -> DataFrame:
    """Every landed call without its payload, but with what the payload says.

    ``outcome`` is 'ok', 'transient', 'error' or 'no_answer'.  ``items`` holds
    each record's JSON text, its fields as text and the values inside its objects
    under dotted names; it is null when the call is not 'ok' or holds no record list.  ``declared_total`` is the total that the
    level nearest to the list states.  Without ``record_text`` the items hold only
    the fields and the values inside objects.
    """
    items = ITEMS if record_text else ITEMS.replace("record: string, ", "")
    return _with_pages(responses, f"items {items}", lambda pages, kind: _items([p.records for p in pages], kind))


def count_records(responses: DataFrame) -> DataFrame:
    """As ``decode``, with the number of records, ``n_records``, in place of the records themselves."""
    return _with_pages(responses, "n_records int", lambda pages, kind: pa.array(
        [None if p.records is None else len(p.records) for p in pages], kind))


def with_counts(decoded: DataFrame) -> DataFrame:
    """Decoded calls with ``n_records`` beside ``items``, null where there is no list.

    Stored with the calls, it spares readers that only count from reading the records.
    """
    if "n_records" in decoded.columns:
        return decoded
    return decoded.withColumn("n_records", F.when(F.col("items").isNotNull(), F.size("items")))


def envelope_status(responses: DataFrame) -> DataFrame:
    """One row per landed call: outcome and diagnostic text."""
    return decode(responses).select("response_id", "request_id", "outcome", "diagnostic")


def envelope_total(responses: DataFrame) -> DataFrame:
    """Declared total row count of every answered call (inner level wins)."""
    return decode(responses).where("outcome <> 'no_answer'").select(
        "response_id", "request_id", "declared_total")


RECORD_COLUMNS = ("response_id", "request_id", "user_key", "tool_name",
                  "page_no", "attempt")


def explode_records(decoded: DataFrame, keep: Iterable[str] = RECORD_COLUMNS) -> DataFrame:
    """One row per record of a decoded call: 0-based ``record_ord``, ``record`` text, ``fields`` and ``nested``."""
    return decoded.select(*keep, F.posexplode("items").alias("record_ord", "_item")).select(
        *keep, "record_ord", "_item.*")


def envelope_records(responses: DataFrame) -> DataFrame:
    """One row per record of every usable call; repeated pages all stay."""
    return explode_records(decode(responses)).drop("fields", "nested")


def record_fields(records: DataFrame, names: Sequence[str], keep_map: bool = False) -> DataFrame:
    """Add one text column per declared field of exploded records.

    Strings give their content, numbers their literal, objects and arrays their
    JSON text; null or a missing field gives null.  A dotted name that is no field
    itself gives the value inside an object, at any depth.  The map ``fields``
    goes unless ``keep_map`` is set.
    """
    named = records.withColumns({
        n: F.coalesce(F.col("fields").getItem(n), F.col("nested").getItem(n)) if "." in n else F.col("fields").getItem(n)
        for n in names}).drop("nested")
    return named if keep_map else named.drop("fields")


def timed_out_requests(responses: DataFrame) -> DataFrame:
    """Request batches with a 'timeout' row: all their pages are lost."""
    return responses.where(F.col("status") == "timeout").select("request_id").distinct()


def without_timeouts(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Drop every row whose request batch timed out."""
    return df.join(timed_out_requests(responses), "request_id", "left_anti")


def response_rejects(responses: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Calls that carry no usable records, with the reason.

    A reject is superseded when a later attempt of the same page is 'ok'.
    ``decoded`` may pass calls already decoded (and stored) by ``decode``.
    """
    reason = (F.when(F.col("outcome") != "ok", F.col("outcome"))
              .when(F.col("n_records").isNull(), F.lit("no_list")))
    counted = count_records(responses) if decoded is None else with_counts(decoded)
    calls = counted.withColumn("reason", reason).drop("items")
    last_ok = calls.where("outcome = 'ok'").groupBy("request_id", "page_no").agg(F.max("attempt").alias("_last_ok"))
    return calls.where(F.col("reason").isNotNull()).join(last_ok, ["request_id", "page_no"], "left").select(
        "response_id", "request_id", "tool_name", "user_key", "page_no", "attempt", "status", "reason",
        "diagnostic", F.coalesce(F.col("_last_ok") > F.col("attempt"), F.lit(False)).alias("superseded"))
