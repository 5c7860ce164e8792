"""Record layouts of meter exchange files, as data.

The prefix of a file name (text before the first '_') names its record type, and the
type decides where each value sits in a ';'-separated line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Layout:
    time: int            # 0-based field of the wall-clock time
    flag: int            # field of the summer flag (1 = summer time)
    energy_in: int       # field of the energy drawn from the grid
    energy_out: int      # field of the energy fed into the grid
    dcm: int | None      # field of the quality rank (lower is better), if any
    with_seconds: bool   # time text carries ':ss'
    in_unit_per_kwh: float  # energy_in units per kWh (1000 for Wh)


# Field positions per record type: A5D, B5D, F5D and RF5D share one layout in Wh;
# P5D has no quality rank; F1, P1 and P1D carry seconds and kWh.
LAYOUTS: dict[str, Layout] = {
    "A5D": Layout(1, 2, 3, 4, 9, False, 1000.0),
    "B5D": Layout(1, 2, 3, 4, 9, False, 1000.0),
    "F5D": Layout(1, 2, 3, 4, 9, False, 1000.0),
    "RF5D": Layout(1, 2, 3, 4, 9, False, 1000.0),
    "P5D": Layout(1, 2, 3, 4, None, False, 1000.0),
    "F1": Layout(2, 3, 4, 5, 12, True, 1.0),
    "P1": Layout(2, 3, 4, 6, 20, True, 1.0),
    "P1D": Layout(2, 3, 4, 6, 20, True, 1.0),
}

# A delivered file is an exchange file when its whole name is a record type, an
# underscore, any text, a dot and a numeric version.
EXCHANGE_FILE_PATTERN = r"^(A5D|B5D|F5D|P5D|RF5D|F1|P1|P1D)_.*\.[0-9]+$"


def layout_table(spark: SparkSession) -> DataFrame:
    """The layouts as an 8-row table, one row per record type."""
    rows = [(name, lay.time, lay.flag, lay.energy_in, lay.energy_out, lay.dcm,
             lay.with_seconds, lay.in_unit_per_kwh) for name, lay in LAYOUTS.items()]
    schema = ("type string, _ti int, _fi int, _ii int, _oi int, _di int, _sec boolean, "
              "_unit double")
    return spark.createDataFrame(rows, schema)
