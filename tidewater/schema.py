"""The event contract.

Every event is one nested record; ``type`` decides which ``payload`` fields are
filled.  The contract is declared, never inferred: JSON fields that it does not
name are dropped on read and absent ones become null.  Every field is nullable,
the key included.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACTOR = _struct(("id", L), ("login", S), ("display_login", S), ("gravatar_id", S), ("url", S), ("avatar_url", S))
REPO = _struct(("id", L), ("name", S), ("url", S))
ORG = _struct(("id", L), ("login", S), ("gravatar_id", S), ("url", S), ("avatar_url", S))
ISSUE = _struct(("id", L), ("number", L), ("title", S), ("state", S), ("html_url", S))
BRANCH = _struct(("ref", S), ("sha", S))
PULL_REQUEST = _struct(("id", L), ("number", L), ("url", S), ("head", BRANCH), ("base", BRANCH))
COMMENT = _struct(("id", L), ("body", S), ("html_url", S))
RELEASE = _struct(("id", L), ("tag_name", S), ("name", S), ("html_url", S))
PAYLOAD = _struct(
    ("action", S), ("ref", S), ("ref_type", S), ("master_branch", S), ("description", S),
    ("pusher_type", S), ("push_id", L), ("head", S), ("before", S), ("number", L),
    ("repository_id", L), ("issue", ISSUE), ("pull_request", PULL_REQUEST),
    ("comment", COMMENT), ("release", RELEASE),
)

#: The event contract: 8 top-level fields, nested records below ``actor``,
#: ``repo``, ``org`` and ``payload``.
EVENT_SCHEMA = _struct(
    ("id", S), ("type", S), ("actor", ACTOR), ("repo", REPO), ("payload", PAYLOAD),
    ("public", T.BooleanType()), ("created_at", S), ("org", ORG),
)

#: Event field names in contract order.
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

#: Column stamped on every stored row: the commit instant that last wrote it,
#: 17-digit ``yyyyMMddHHmmssSSS`` UTC text, so text order is time order.
COMMIT_COL = "commit_time"

#: Column naming the commit instant at which an incoming batch row is to be written.
BATCH_COMMIT_COL = "batch_commit"

#: Record key, ordering field and default partition column of the stored table.
KEY = "id"
ORDERING = "created_at"
PARTITION = "type"

#: Column of the change history that tells versions from delete markers.
OP = "op"

#: Partition column of tables kept by UTC event day, derived from ``created_at``.
EVENT_DATE = "event_date"

#: Format of commit instants.
COMMIT_FORMAT = "yyyyMMddHHmmssSSS"


def stored_schema(event_schema: T.StructType = EVENT_SCHEMA) -> T.StructType:
    """Schema of the stored table: the event fields followed by ``commit_time``."""
    return T.StructType(list(event_schema.fields) + [T.StructField(COMMIT_COL, S, True)])


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType, bool]]:
    """Every leaf of a schema as (dotted path, type, nullable), in schema order."""
    out: list[tuple[str, T.DataType, bool]] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_paths(f.dataType, path + "."))
        else:
            out.append((path, f.dataType, f.nullable))
    return out
