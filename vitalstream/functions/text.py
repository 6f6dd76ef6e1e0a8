"""Display texts and JSON payloads of board rows.

Everything is built from JVM expressions (no Python per row), so the
serialisation runs inside generated code next to the aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.time import micros_to_ntz, ts_to_micros


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_to_text(ts: Column | str, sep: str = "T") -> Column:
    """ISO-8601 text of an instant in UTC, without offset.

    The fraction is written with six digits only when it is not zero.
    ``sep`` separates date and time ('T', or ' ' for the relay).
    """
    micros = ts_to_micros(ts)
    wall = micros_to_ntz(micros)
    base = F.date_format(wall, f"yyyy-MM-dd'{sep}'HH:mm:ss")
    frac = F.pmod(micros, F.lit(1_000_000))
    return F.when(frac == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    )


def one_decimal(c: Column | str) -> Column:
    """Text of a float rounded to one decimal, ties to even, null for null."""
    return F.bround(_c(c).cast("double"), 1).cast("decimal(20,1)").cast("string")


def format_vitals(df: DataFrame) -> DataFrame:
    """Adds the board's display texts; a text is null when a value it shows is null."""
    return df.withColumns(
        {
            "temperature_text": F.concat(one_decimal("temperature"), F.lit("°C")),
            "bp_text": F.concat(
                F.col("systolic_bp").cast("string"),
                F.lit("/"),
                F.col("diastolic_bp").cast("string"),
                F.lit(" mmHg"),
            ),
            "hr_text": F.concat(F.col("heart_rate").cast("string"), F.lit(" bpm")),
            "oxygen_text": F.concat(one_decimal("oxygen_saturation"), F.lit("%")),
            "battery_text": F.concat(F.col("device_battery_level").cast("string"), F.lit("%")),
        }
    )


def row_to_json(cols: list[str], ts_cols: list[str] = (), sep: str = "T") -> Column:
    """One JSON object per row with every column, nulls written as null.

    Instants in ``ts_cols`` are written as UTC ISO text by ``ts_to_text``;
    floats keep their short form (36.6, not 36.599998474121094).
    """
    fields = [ts_to_text(c, sep).alias(c) if c in ts_cols else F.col(c) for c in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
