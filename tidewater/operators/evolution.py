"""Schema enforcement and evolution.

Only two changes are accepted without a rebuild: a new nullable field (at any
depth) and widening int to bigint.  Anything else - a removal, a rename (seen
as one removal plus one addition), a struct turned scalar, a narrowing - is
refused, and the table must be rebuilt from raw data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schema import BATCH_COMMIT_COL, COMMIT_COL, leaf_paths

#: Columns that record bookkeeping, not event content; schema checks ignore them.
BOOKKEEPING = (COMMIT_COL, BATCH_COMMIT_COL)

WIDENINGS = {("int", "bigint")}


class SchemaChangeRefused(ValueError):
    """An incoming schema differs from the stored one in a way that needs a rebuild."""


def _conform_field(col: Column, source: T.DataType | None, target: T.DataType) -> Column:
    if source is None:
        return F.lit(None).cast(target)
    if source == target:
        return col
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            raise SchemaChangeRefused(f"cannot read {source.simpleString()} as {target.simpleString()}")
        have = {f.name: f.dataType for f in source.fields}
        fields = [_conform_field(col.getField(f.name), have.get(f.name), f.dataType).alias(f.name) for f in target.fields]
        return F.when(col.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    return col.cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reshape ``df`` to ``schema`` at every depth: drop undeclared fields, null-fill absent ones, widen types.

    Columns are reordered to the schema's order, so frames conformed to one
    schema can be combined with ``unionByName``.
    """
    if df.schema == schema:
        return df
    have = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[_conform_field(F.col(f.name), have.get(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _content(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in BOOKKEEPING])


def schema_changes(stored: T.StructType, incoming: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Classify every leaf path of either schema: ``same``, ``added``, ``widened`` or ``refused``."""
    old = {p: (t.simpleString(), n) for p, t, n in leaf_paths(_content(stored))}
    new = {p: (t.simpleString(), n) for p, t, n in leaf_paths(_content(incoming))}
    rows = []
    for path in list(old) + [p for p in new if p not in old]:
        s = old.get(path, (None, None))[0]
        i, nullable = new.get(path, (None, None))
        if s == i:
            verdict = "same"
        elif s is None:
            verdict = "added" if nullable else "refused"
        elif (s, i) in WIDENINGS:
            verdict = "widened"
        else:
            verdict = "refused"
        rows.append((path, s, i, verdict))
    return rows


def schema_change_report(spark: SparkSession, stored: T.StructType, incoming: T.StructType) -> DataFrame:
    """The leaf classification as a DataFrame: path, stored_type, incoming_type, verdict."""
    schema = "path string, stored_type string, incoming_type string, verdict string"
    return spark.createDataFrame(schema_changes(stored, incoming), schema)


def _merge_type(old: T.DataType, new: T.DataType, path: str) -> T.DataType:
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        fields = []
        new_fields = {f.name: f for f in new.fields}
        for f in old.fields:
            if f.name not in new_fields:
                fields.append(f)  # incoming rows simply lack it; they read null
            else:
                fields.append(T.StructField(f.name, _merge_type(f.dataType, new_fields[f.name].dataType, f"{path}{f.name}."), True))
        old_names = {f.name for f in old.fields}
        fields.extend(T.StructField(f.name, f.dataType, True) for f in new.fields if f.name not in old_names)
        return T.StructType(fields)
    if old == new:
        return old
    if (old.simpleString(), new.simpleString()) in WIDENINGS:
        return new
    raise SchemaChangeRefused(f"{path.rstrip('.')}: {old.simpleString()} -> {new.simpleString()} needs a rebuild")


def evolve_schema(stored: T.StructType, incoming: T.StructType) -> T.StructType:
    """The stored schema extended by an incoming one, or :class:`SchemaChangeRefused`.

    New nullable fields are appended where they appear and int widens to
    bigint; removals, renames and other type changes are refused.
    """
    require_compatible(stored, incoming)
    return _merge_type(_content(stored), _content(incoming), "")


def require_compatible(stored: T.StructType, incoming: T.StructType) -> None:
    """Raise unless every leaf of the two schemas is same, added or widened (removals refused too)."""
    refused = [r for r in schema_changes(stored, incoming) if r[3] == "refused"]
    if refused:
        raise SchemaChangeRefused("; ".join(f"{p}: {s} -> {i}" for p, s, i, _ in refused))
