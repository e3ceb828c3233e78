"""Which fields an API returns: every path of its records per tool and month, with types and fill."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinbook.functions.text import is_numeral
from twinbook.sources.envelope import Number, field_text, paths, read_page

#: JSON types by the types of parsed values; objects are entered and have no type here.
TYPES = {list: "array", bool: "boolean", type(None): "null", Number: "number", str: "string"}


def page_paths(payload: str) -> Counter:
    """How many records of a page have a value at a path, by the value's type and, if a number may be in it, its text.

    All records together are counted at the path None.
    """
    found = Counter()
    for record in read_page(payload).records or ():
        found[None, None, None] += 1
        for path, value in paths(record).items() if isinstance(record, dict) else ():
            kind = TYPES[type(value)]
            found[path, kind, field_text(value) if kind == "string" else None] += 1
    return found


def record_schema(responses: DataFrame) -> DataFrame:
    """Every path found per tool and month of the request's start, nested fields as 'object.field'.

    ``records`` counts all records of the tool and month, ``present`` those with a
    value at the path, ``numeric`` those whose value is a number or text that reads
    as one.  ``types`` lists the JSON types found.  Equal values of a page are
    counted before anything is shuffled.
    """
    month = F.regexp_extract(F.get_json_object("arguments", "$.start_date"), "^[0-9]{4}-[0-9]{2}", 0)
    calls = responses.where("status = 'ok'").select("tool_name", F.nullif(month, F.lit("")).alias("month"), "payload")
    schema = StructType.fromDDL("tool_name STRING, month STRING, path STRING, type STRING, text STRING, n BIGINT")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):         # payloads are large
                counts = Counter()
                for call in batch.slice(start, 64).to_pylist():
                    for key, n in page_paths(call["payload"]).items():
                        counts[call["tool_name"], call["month"], *key] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*((*k, n) for k, n in counts.items())), target.types)]
                    if counts else [pa.array([], t) for t in target.types], names=target.names)

    number = (F.col("type") == "number") | (F.col("type") == "string") & is_numeral(F.col("text"))
    totals = calls.mapInArrow(run, schema).groupBy("tool_name", "month", "path").agg(
        F.sum("n").alias("found"), F.sum(F.when(F.col("type") != "null", F.col("n")).otherwise(0)).alias("present"),
        F.sum(F.when(number, F.col("n")).otherwise(0)).alias("numeric"),
        F.sort_array(F.collect_set("type")).alias("types"))
    records = F.max(F.when(F.col("path").isNull(), F.col("found"))).over(Window.partitionBy("tool_name", "month"))
    return totals.withColumn("records", records).where("path IS NOT NULL").select(
        "tool_name", "month", "path", "records", "present", "numeric", "types")
