"""Column lists of the flight lake.

Only this module knows the flight schema; operators take column names as
arguments.
"""

from __future__ import annotations

# Raw flight columns, in the canonical order of a complete upload header.
FLIGHT_COLUMNS = [
    "fl_date", "airline", "airline_code", "dot_code", "fl_number",
    "origin", "origin_city", "dest", "dest_city",
    "crs_dep_time", "dep_time", "dep_delay", "taxi_out", "wheels_off",
    "wheels_on", "taxi_in", "crs_arr_time", "arr_time", "arr_delay",
    "cancelled", "cancellation_code", "diverted",
    "crs_elapsed_time", "elapsed_time", "air_time", "distance",
    "delay_due_carrier", "delay_due_weather", "delay_due_nas",
    "delay_due_security", "delay_due_late_aircraft",
]

# Optional free-text column some uploads add after the flight columns.
NOTE_COLUMN = "note"

# Every raw flight column a reader binds by name.
RAW_COLUMNS = FLIGHT_COLUMNS + [NOTE_COLUMN]

# Upload-folder parts discovered from raw paths (ingestion date).
UPLOAD_PARTS = ["year", "month", "day"]

# The 23 raw columns typed as 32-bit floats in silver.
NUMERIC_COLUMNS = [
    "dot_code", "fl_number", "crs_dep_time", "dep_time", "dep_delay",
    "taxi_out", "wheels_off", "wheels_on", "taxi_in",
    "crs_arr_time", "arr_time", "arr_delay",
    "cancelled", "diverted",
    "crs_elapsed_time", "elapsed_time", "air_time", "distance",
    "delay_due_carrier", "delay_due_weather",
    "delay_due_nas", "delay_due_security",
    "delay_due_late_aircraft",
]

# Business key of a flight in silver.
FLIGHT_KEY = ["fl_date", "airline", "fl_number", "origin", "dest"]

# Key of the carrier-code variant of deduplication.
CODE_KEY = ["fl_date", "airline_code", "fl_number", "origin", "dest"]

# Flags whose missing values mean "no".
FLAG_DEFAULTS = {"cancelled": 0.0, "diverted": 0.0}

# Constant lineage label written into silver.
DATA_SOURCE = "flights_2023_csv"

# Delay-cause columns and their display labels, in column order.
DELAY_CAUSES = [
    ("delay_due_carrier", "Carrier"),
    ("delay_due_weather", "Weather"),
    ("delay_due_nas", "NAS"),
    ("delay_due_security", "Security"),
    ("delay_due_late_aircraft", "Late Aircraft"),
]

# Silver partition columns, derived from the flight date.
SILVER_PARTITIONS = ["year", "month", "day"]

# Silver data columns in table order (partition columns last).
SILVER_COLUMNS = RAW_COLUMNS + ["ingestion_timestamp", "data_source"] + SILVER_PARTITIONS

# Silver columns the catalog table exposes (it leaves out fl_number and the
# columns gold never reads).
CATALOG_SILVER_COLUMNS = [
    ("fl_date", "DATE"), ("airline", "STRING"), ("airline_code", "STRING"),
    ("origin", "STRING"), ("dest", "STRING"),
    ("dep_delay", "FLOAT"), ("arr_delay", "FLOAT"), ("cancelled", "FLOAT"),
    ("distance", "FLOAT"),
    ("delay_due_carrier", "FLOAT"), ("delay_due_weather", "FLOAT"),
    ("delay_due_nas", "FLOAT"), ("delay_due_security", "FLOAT"),
    ("delay_due_late_aircraft", "FLOAT"),
    ("ingestion_timestamp", "TIMESTAMP"), ("data_source", "STRING"),
]
