"""DataFrame-to-DataFrame building blocks shared by the jobs."""

from lineforge.operators.joins import join_checked
from lineforge.operators.schema import apply_schema_spec, parse_schema_spec, pad_to_columns
from lineforge.operators.sketches import heavy_hitters

__all__ = [
    "apply_schema_spec",
    "heavy_hitters",
    "join_checked",
    "pad_to_columns",
    "parse_schema_spec",
]
