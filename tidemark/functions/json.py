"""JSON message envelopes with a header and a body object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_envelope(header: Column, body: Column, keep_nulls: bool) -> Column:
    """Render ``{"header": ..., "body": ...}``.

    With ``keep_nulls`` a null member is written as ``null``; otherwise it is
    left out.  Both header and body must be structs.
    """
    msg = F.struct(header.alias("header"), body.alias("body"))
    return F.to_json(msg, {"ignoreNullFields": "false" if keep_nulls else "true"})
