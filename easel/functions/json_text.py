"""JSON text of unknown document keys, written the way the stored catalogue writes it.

Stored ``extra`` values are JSON text with ``", "`` and ``": "`` separators and ASCII
escapes (``41.0``, ``"text"``, ``["a", "b"]``).  Spark's own JSON writer is compact,
so this one column is produced by an Arrow-batched pandas UDF over each element's
JSON text; everything else stays in Spark expressions.  The UDF body is
self-contained, so executors need only pandas and the standard library.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType


def extra_text(elem: Column, known: list[str]) -> Column:
    """Map of each top-level key outside ``known`` to its JSON text, in document order.

    A JSON null gives a null entry; text that is not a JSON object, or an object
    without such keys, gives a null map.
    """
    keys = frozenset(known)

    def extras(texts: pd.Series) -> pd.Series:
        import json

        def one(text):
            if text is None:
                return None
            try:
                doc = json.loads(text)
            except ValueError:
                return None
            if not isinstance(doc, dict):
                return None
            out = {k: None if v is None else json.dumps(v) for k, v in doc.items() if k not in keys}
            return out or None

        return texts.map(one)

    return F.pandas_udf(extras, MapType(StringType(), StringType()))(elem)
