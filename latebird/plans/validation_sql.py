"""DuckDB SQL equivalent of the baseline error metrics in ``validation``."""

from latebird.plans.processing_sql import MODEL_ROWS, union

_ERRORS = """
SELECT '{}' AS predictor, count(*) AS n_rows, sqrt(avg((y - {}) ^ 2)) AS rmse, avg(abs(y - {})) AS mae,
       1 - avg((y - {}) ^ 2) / NULLIF(avg((y - overall_mean) ^ 2), 0) AS r2
FROM predicted"""

BASELINE_ERRORS = f"""
WITH predicted AS (
    SELECT arrdelay::DOUBLE AS y, 0 AS on_time, avg(arrdelay) OVER () AS overall_mean, depdelay AS departure_delay,
           depdelay + avg(arrdelay::BIGINT - depdelay) OVER (PARTITION BY uniquecarrier) AS carrier_residual
    FROM {MODEL_ROWS})
SELECT * FROM ({union(_ERRORS, ["on_time", "overall_mean", "departure_delay", "carrier_residual"])})"""
