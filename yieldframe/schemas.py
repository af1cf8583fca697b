"""Schemas and domain constants of the commodity production data.

Every read names its schema explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five commodities and the table each one is delivered in.
COMMODITY_TABLES: dict[str, str] = {
    "Milk": "milk_production",
    "Cheese": "cheese_production",
    "Honey": "honey_production",
    "Coffee": "coffee_production",
    "Yogurt": "yogurt_production",
}

# The commodity names in ascending order, as the dashboard lists them.
COMMODITIES: tuple[str, ...] = tuple(sorted(COMMODITY_TABLES))

# Commodities reported per month; their YEAR lines repeat the months and are
# left out of the consolidated table.
MONTHLY_COMMODITIES: tuple[str, ...] = ("Milk", "Cheese")

# Commodity tables that carry a Domain column.
TABLES_WITH_DOMAIN: frozenset[str] = frozenset({"Milk", "Cheese", "Yogurt"})

# Month codes of the Period column, in calendar order, and the annual code.
MONTHS: tuple[str, ...] = (
    "JAN", "FEB", "MAR", "APR", "MAY", "JUN",
    "JUL", "AUG", "SEP", "OCT", "NOV", "DEC",
)
ANNUAL_PERIOD = "YEAR"

STATE_LOOKUP_TABLE = "state_lookup"
REQUESTS_TABLE = "dashboard_requests"


def raw_schema(commodity: str) -> T.StructType:
    """Column layout of one raw commodity table, in table order."""
    fields = [
        T.StructField("record_id", T.LongType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Period", T.StringType()),
        T.StructField("Geo_Level", T.StringType()),
        T.StructField("State_ANSI", T.IntegerType()),
        T.StructField("Commodity_ID", T.IntegerType()),
    ]
    if commodity in TABLES_WITH_DOMAIN:
        fields.append(T.StructField("Domain", T.StringType()))
    fields += [
        T.StructField("Value", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
    return T.StructType(fields)


# All raw lines of the five tables in one frame, tagged with their commodity.
RAW_COLUMNS: tuple[str, ...] = (
    "commodity", "record_id", "Year", "Period", "Geo_Level", "State_ANSI",
    "Commodity_ID", "Domain", "Value", "loaded_at",
)

# The cleaned production table: Value is the amount, value_code keeps markers.
PRODUCTION_SCHEMA = T.StructType([
    T.StructField("commodity", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Period", T.StringType()),
    T.StructField("Geo_Level", T.StringType()),
    T.StructField("State_ANSI", T.IntegerType()),
    T.StructField("Commodity_ID", T.IntegerType()),
    T.StructField("Domain", T.StringType()),
    T.StructField("Value", T.LongType()),
    T.StructField("value_code", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
PRODUCTION_COLUMNS: tuple[str, ...] = tuple(PRODUCTION_SCHEMA.fieldNames())

STATES_SCHEMA = T.StructType([
    T.StructField("State", T.StringType()),
    T.StructField("State_ANSI", T.IntegerType()),
])

# The consolidated table: one row per State, Year and commodity.
ANNUAL_SCHEMA = T.StructType([
    T.StructField("State", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("total_production", T.LongType()),
])
ANNUAL_COLUMNS: tuple[str, ...] = tuple(ANNUAL_SCHEMA.fieldNames())
ANNUAL_KEY: tuple[str, ...] = ("State", "Year", "commodity")

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("year_from", T.IntegerType()),
    T.StructField("year_to", T.IntegerType()),
    T.StructField("commodities", T.ArrayType(T.StringType())),
    T.StructField("states", T.ArrayType(T.StringType())),
    T.StructField("n_clicks", T.IntegerType()),
])
