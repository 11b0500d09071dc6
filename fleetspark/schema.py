"""Column names, schemas and the domain constants every job shares."""

from __future__ import annotations

from pyspark.sql import types as T

UNIT = "unit_id"
CYCLE = "cycle"

# Operating settings and sensor channels of the telemetry, in positional order.
SETTINGS = ["op_setting_1", "op_setting_2", "op_setting_3"]
SENSORS = [f"s{i}" for i in range(1, 22)]
MEASUREMENTS = SETTINGS + SENSORS

# Labelling and feature constants of the failure model.
HORIZON = 30  # a cycle is "imminent failure" when its remaining life is <= 30
WINDOW = 20  # rolling features use the current row and the 19 before it
MIN_PERIODS = 1
VARIANCE_THRESHOLD = 1e-5  # sensors with sample variance strictly below this are dropped

# Status text shown for the failure label.
STATUS_HEALTHY = "Healthy (RUL > 30)"
STATUS_FAILING = "Imminent Failure (RUL <= 30)"

# Risk bands of a failure probability: below 0.30 nominal, below 0.70 caution, else critical.
BAND_LOW = 0.30
BAND_HIGH = 0.70
BAND_NOMINAL = "nominal"
BAND_CAUTION = "caution"
BAND_CRITICAL = "critical"

DEFAULT_SEED = 42

ENGINE_CYCLES_SCHEMA = T.StructType(
    [
        T.StructField(UNIT, T.LongType()),
        T.StructField(CYCLE, T.IntegerType()),
        *[T.StructField(c, T.DoubleType()) for c in MEASUREMENTS],
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

TELEMETRY_COLUMNS = [UNIT, CYCLE] + MEASUREMENTS


def roll_mean(sensor: str) -> str:
    return f"roll_mean_{sensor}"


def roll_std(sensor: str) -> str:
    return f"roll_std_{sensor}"


def sensor_number(sensor: str) -> int:
    return int(sensor[1:])


def feature_names(kept_sensors: list[str]) -> list[str]:
    """Model features in their fixed order: cycle, settings, rolling means, rolling stds."""
    ordered = sorted(kept_sensors, key=sensor_number)
    return [CYCLE, *SETTINGS, *[roll_mean(s) for s in ordered], *[roll_std(s) for s in ordered]]
