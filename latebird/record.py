"""Flight record schema: the 29 columns, grouped by role."""

# The columns of an airline on-time file, in file order.
COLUMNS = (
    "year",
    "month",
    "dayofmonth",
    "dayofweek",
    "deptime",
    "crsdeptime",
    "arrtime",
    "crsarrtime",
    "uniquecarrier",
    "flightnum",
    "tailnum",
    "actualelapsedtime",
    "crselapsedtime",
    "airtime",
    "arrdelay",
    "depdelay",
    "origin",
    "dest",
    "distance",
    "taxiin",
    "taxiout",
    "cancelled",
    "cancellationcode",
    "diverted",
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
)

# Categorical codes remain strings; all other columns are integers.
CATEGORICAL_COLUMNS = ("uniquecarrier", "tailnum", "origin", "dest", "cancellationcode")
NUMERIC_COLUMNS = tuple(name for name in COLUMNS if name not in CATEGORICAL_COLUMNS)

# Known only after landing, so using them as features would cause target leakage.
LEAKAGE_COLUMNS = (
    "arrtime",
    "actualelapsedtime",
    "airtime",
    "taxiin",
    "diverted",
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
)
PERMITTED_COLUMNS = tuple(name for name in COLUMNS if name not in LEAKAGE_COLUMNS)

# Numeric columns that a training file must contain.
REQUIRED_COLUMNS = (
    "year",
    "month",
    "dayofmonth",
    "dayofweek",
    "deptime",
    "crsdeptime",
    "crsarrtime",
    "arrdelay",
    "depdelay",
    "distance",
    "taxiout",
    "cancelled",
)

# Columns that remain relevant after cancelled flights are filtered out.
DESCRIPTIVE_COLUMNS = tuple(
    name for name in PERMITTED_COLUMNS if name not in ("cancelled", "cancellationcode")
)
DESCRIPTIVE_CATEGORICAL_COLUMNS = tuple(
    name for name in DESCRIPTIVE_COLUMNS if name in CATEGORICAL_COLUMNS
)
DESCRIPTIVE_NUMERIC_COLUMNS = tuple(
    name for name in DESCRIPTIVE_COLUMNS if name in NUMERIC_COLUMNS
)

# Natural key of a flight, since records have no ID. It is not guaranteed to be unique or non-null.
FLIGHT_KEY = (
    "year",
    "month",
    "dayofmonth",
    "uniquecarrier",
    "flightnum",
    "origin",
    "dest",
)

# Model label and feature columns.
LABEL = "arrdelay"
FEATURES = ("depdelay", "taxiout", "deptime", "crsarrtime")

# A column or row is sparse when strictly more than this percentage of it is null.
TRAINING_NULL_THRESHOLD_PCT = 80
ANALYSIS_NULL_THRESHOLD_PCT = 90

RAW_SCHEMA = ", ".join(f"{name} string" for name in COLUMNS)


def typed_schema(columns: tuple[str, ...]) -> str:
    """Return the DDL schema for the given flight columns, with numeric columns typed as integers."""
    return ", ".join(
        f"{name} {'string' if name in CATEGORICAL_COLUMNS else 'int'}"
        for name in columns
    )
