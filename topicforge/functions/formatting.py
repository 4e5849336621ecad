"""Number formatting for text reports.

Report lines print doubles the way the JVM's ``Double.toString`` does in
current Java versions: the shortest decimal that reads back to the same
value, with at least one fractional digit, in plain notation for magnitudes
in [0.001, 10^7) and as ``d.dddE[-]x`` otherwise.  Reports are model-sized
(a few lines per topic), so an Arrow-batched pandas UDF does the formatting.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def double_text(x: float) -> str:
    """Shortest round-trip decimal of ``x`` in Java notation."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    dec = Decimal(repr(abs(x))).normalize()
    if 1e-3 <= abs(x) < 1e7:
        plain = format(dec, "f")
        if "." not in plain:
            plain += ".0"
        return sign + plain
    digits = "".join(str(d) for d in dec.as_tuple().digits).lstrip("0") or "0"
    exponent = dec.as_tuple().exponent + len(digits) - 1
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{exponent}"


@pandas_udf(StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) and not isinstance(v, float) else double_text(float(v)))


def java_double(col: Column) -> Column:
    """Column version of :func:`double_text`."""
    return _double_text_udf(col.cast("double"))
