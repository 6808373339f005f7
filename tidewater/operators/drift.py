"""What raw archive lines hold beyond or against the event contract."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schema import EVENT_SCHEMA
from tidewater.sources.archive import is_json_object

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def declared_kinds(schema: T.StructType = EVENT_SCHEMA, above: str = "") -> dict[str, str]:
    """The JSON type of every field and record of a schema, by path."""
    found = {}
    for field in schema.fields:
        path = above + field.name
        if isinstance(field.dataType, T.StructType):
            found |= {path: "object"} | declared_kinds(field.dataType, path + ".")
        else:
            found[path] = {T.StringType: "string", T.BooleanType: "boolean"}.get(type(field.dataType), "number")
    return found


def _values(line: dict) -> set[tuple[str, str]]:
    """Path and JSON type of everything inside an object."""
    found, rest = set(), [("", line)]
    while rest:
        above, value = rest.pop()
        inner = [(f"{above}[]", v) for v in value] if isinstance(value, list) else [(f"{above}.{k}" if above else k, v) for k, v in value.items()]
        for path, one in inner:
            found.add((path, KINDS[type(one)]))
            if isinstance(one, (dict, list)):
                rest.append((path, one))
    return found


def schema_drift(lines: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Every path and JSON type in lines that are one JSON object: in how many lines, and a verdict.

    ``undeclared`` paths are not in the contract, ``conflict`` marks a value of
    another type than declared, the rest is ``declared``.  Tasks count by path
    before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(found for line in batch.column("line").to_pylist() for found in _values(json.loads(line)))
            paths, kinds = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(kinds, pa.string()), pa.array(counts.values(), pa.int64())], ["path", "json_type", "lines"])

    counted = lines.filter(is_json_object(F.col("line"))).select("line").mapInArrow(count, "path string, json_type string, lines long")
    total = counted.groupBy("path", "json_type").agg(F.sum("lines").alias("lines"))
    kinds = F.create_map(*(F.lit(text) for item in declared_kinds(schema).items() for text in item))
    declared = F.try_element_at(kinds, F.col("path"))
    verdict = F.when(declared.isNull(), "undeclared").when((F.col("json_type") == "null") | (F.col("json_type") == declared), "declared").otherwise("conflict")
    return total.withColumn("verdict", verdict)
