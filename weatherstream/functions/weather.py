"""Labels, ranges and unit conversions for weather measurements."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, floor, get, lit, when

# WMO weather codes, grouped by their label in the conditions pie chart.
CONDITION_CODES = {
    "Clear Sky": (0,),
    "Partly Cloudy": range(1, 4),
    "Foggy": (45, 48),
    "Rainy": range(51, 68),
    "Snowy": range(71, 78),
    "Stormy": range(80, 100),
}
OTHER_CONDITION = "Other"

CELSIUS = "°C"
FAHRENHEIT = "°F"
KMH = "km/h"

# Minimum and maximum plausible air temperatures, in °C.
PLAUSIBLE_CELSIUS = (-90, 60)

# Conversion factors to km/h for each wind speed unit the service uses.
KMH_PER_UNIT = {KMH: 1.0, "m/s": 3.6, "mp/h": 1.609344, "kn": 1.852}

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def condition_label() -> Column:
    """Map a reading's `weathercode` to its label. Unknown and null codes map to `Other`."""
    when_clauses = " ".join(
        f"WHEN weathercode IN ({', '.join(map(str, codes))}) THEN '{label}'"
        for label, codes in CONDITION_CODES.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{OTHER_CONDITION}' END")


def temperature_band(temperature: Column) -> Column:
    """Return the gauge band for a temperature, or null if it is outside the gauge's range."""
    return (
        when((temperature >= -10) & (temperature < 15), "Cold")
        .when((temperature >= 15) & (temperature < 30), "Moderate")
        .when(temperature.between(30, 50), "Hot")
    )


def validated_celsius() -> Column:
    """Return `temperature_2m` if it is in °C and within the plausible range, otherwise null."""
    temperature = col("temperature_2m")
    is_celsius = col("temperature_unit") == CELSIUS
    return when(is_celsius & temperature.between(*PLAUSIBLE_CELSIUS), temperature)


def to_celsius(temperature: Column) -> Column:
    """Convert a temperature from the reading's `temperature_unit` to °C; null for unknown units."""
    unit = col("temperature_unit")
    return when(unit == CELSIUS, temperature).when(
        unit == FAHRENHEIT, (temperature - 32) / 1.8
    )


def to_kmh(speed: Column) -> Column:
    """Convert a speed from the reading's `wind_speed_unit` to km/h; null for unknown units."""
    unit = col("wind_speed_unit")
    return speed * coalesce(
        *[when(unit == name, factor) for name, factor in KMH_PER_UNIT.items()]
    )


def compass_point(degrees: Column) -> Column:
    """Map a direction from 0 to 360 degrees to the nearest of the eight compass points."""
    sector = floor(degrees / 45 + 0.5).cast("int") % len(COMPASS_POINTS)
    return get(lit(list(COMPASS_POINTS)), sector)
