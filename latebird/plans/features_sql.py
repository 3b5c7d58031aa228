"""DuckDB SQL equivalents of the ``features`` jobs."""

from latebird.plans.preparation_sql import COMPLETED
from latebird.plans.processing_sql import MODEL_ROWS, PROCESSED_FLIGHTS, format_each
from latebird.record import DESCRIPTIVE_CATEGORICAL_COLUMNS

_INDEXES = """(
SELECT {}, (row_number() OVER (ORDER BY count(*) DESC, {}) - 1)::INTEGER AS {}_idx
FROM chosen WHERE {} IS NOT NULL GROUP BY 1)"""

CATEGORY_INDEXES = f"""
WITH chosen AS {COMPLETED}
SELECT {format_each("{}", DESCRIPTIVE_CATEGORICAL_COLUMNS)}, {format_each("{}_idx", DESCRIPTIVE_CATEGORICAL_COLUMNS)}
FROM chosen {format_each("LEFT JOIN " + _INDEXES + " USING ({})", DESCRIPTIVE_CATEGORICAL_COLUMNS, " ")}"""

_FLAGS = "[({} = code)::DOUBLE FOR code IN range((SELECT max({}) FROM coded))]"

ONE_HOT_VECTORS = f"""
WITH chosen AS (
    SELECT * FROM ({PROCESSED_FLIGHTS})
    WHERE depdelay IS NOT NULL AND procdeptime BETWEEN 0 AND 24 AND procarrtime BETWEEN 0 AND 24),
coded AS (SELECT * FROM chosen JOIN {format_each(_INDEXES, ["uniquecarrier"])} USING (uniquecarrier)),
dense AS (
    SELECT *, [depdelay::DOUBLE, taxiout]
              || {format_each(_FLAGS, ["procdeptime", "procarrtime", "uniquecarrier_idx"], " || ")} AS vector
    FROM coded)
SELECT arrdelay, uniquecarrier, procdeptime, procarrtime, len(vector)::INTEGER AS vector_size,
       [place::INTEGER FOR place IN range(len(vector)) IF vector[place + 1] != 0] AS vector_indices,
       [entry FOR entry IN vector IF entry != 0] AS vector_values
FROM dense"""

NUMERIC_FEATURES = f"""
SELECT [depdelay, taxiout, deptime, crsarrtime]::DOUBLE[] AS features, arrdelay::DOUBLE AS label FROM {MODEL_ROWS}"""
