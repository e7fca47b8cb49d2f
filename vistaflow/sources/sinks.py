"""Parquet and CSV sinks.

Each sink writes in parallel from the executors, one file per partition, and replaces
the target folder.  Array and vector columns cannot go into CSV, so they are written as one
JSON-array cell each; JSON keeps the shortest round-trip form of every double, so reading
the cell back gives the same values.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..errors import UnsafeLocation


def _norm(path: str) -> str:
    return path.rstrip("/") + "/"


def check_disjoint(inputs, outputs) -> None:
    """Reject outputs that equal, contain or lie inside an input (or each other), before
    anything is overwritten."""
    inputs = [p for p in inputs if p]
    outputs = [p for p in outputs if p]
    for i, out in enumerate(outputs):
        for other in list(inputs) + outputs[i + 1 :]:
            a, b = _norm(out), _norm(other)
            if a.startswith(b) or b.startswith(a):
                raise UnsafeLocation(f"locations overlap: {out} and {other}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing ``path``."""
    df.write.mode("overwrite").parquet(path)


def cells_as_json(df: DataFrame) -> DataFrame:
    """Turn array and vector columns into JSON-array text cells; scalar columns stay."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, VectorUDT):
            cols.append(F.to_json(vector_to_array(c)).alias(field.name))
        elif isinstance(field.dataType, ArrayType):
            cols.append(F.to_json(c.cast("array<double>")).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


# Blanks around a value belong to it.  An empty cell is an empty text; NULL is written as \\N.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header row, replacing ``path``.

    Fields holding a comma, quote or line break are quoted, with quotes doubled, so labels
    such as ``Mûre, "sauvage"`` survive a round trip.  ``single_file`` funnels the rows
    through one task; use it only for outputs of a bounded size (a sample).
    """
    out = cells_as_json(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read a CSV written by :func:`write_csv` with an explicit schema."""
    return (
        spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)
    )
