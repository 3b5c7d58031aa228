"""DuckDB SQL equivalents of the exact (non-approximate) ``profiles`` plans."""

from latebird.plans.preparation_sql import COMPLETED, PREPARED_FLIGHTS
from latebird.plans.processing_sql import format_each, typed_subquery, union
from latebird.record import DESCRIPTIVE_COLUMNS, DESCRIPTIVE_NUMERIC_COLUMNS

_CARDINALITY = """
SELECT '{}' AS column_name, count({}) AS n_known,
       count(DISTINCT {}) + (count({}) < count(*))::INTEGER AS n_distinct FROM prepared"""

COLUMN_CARDINALITY = f"""
WITH prepared AS ({PREPARED_FLIGHTS})
SELECT * FROM ({union(_CARDINALITY, [*DESCRIPTIVE_COLUMNS, "depts", "csrdepts"])})"""

_SUMMARY = """
SELECT '{}' AS column_name, count({}) AS n, avg({}) AS mean, stddev_samp({}) AS stddev, min({}) AS min_value,
       quantile_cont({}::DOUBLE, 0.25) AS q1, quantile_cont({}::DOUBLE, 0.5) AS median,
       quantile_cont({}::DOUBLE, 0.75) AS q3, max({}) AS max_value FROM completed"""

NUMERIC_SUMMARY = f"WITH completed AS {COMPLETED} SELECT * FROM ({union(_SUMMARY, DESCRIPTIVE_NUMERIC_COLUMNS)})"


def _correlations_with(target_col: str, table: str) -> str:
    stats_template = f"""struct_pack(column_name := '{{}}', n_pairs := regr_count({{}}, {target_col})::BIGINT,
                              correlation := NULLIF(corr({{}}, {target_col}), 'NaN'::DOUBLE))"""
    return f"(SELECT unnest([{format_each(stats_template, DESCRIPTIVE_NUMERIC_COLUMNS)}], recursive := true) FROM {table})"


CORRELATION_MATRIX = f"WITH completed AS {COMPLETED} " + " UNION ALL ".join(
    f"SELECT column_name AS column_a, '{name}' AS column_b, n_pairs, correlation "
    f"FROM {_correlations_with(name, 'completed')}"
    for name in DESCRIPTIVE_NUMERIC_COLUMNS
)

TARGET_CORRELATION_RANKING = f"""
SELECT *, (row_number() OVER (ORDER BY round(correlation, 9) NULLS LAST, column_name))::INTEGER AS row_position
FROM {_correlations_with("arrdelay", COMPLETED)}"""

TARGET_CORRELATION_COMPARISON = f"""
SELECT column_name, p.correlation AS corr_prepared, f.correlation AS corr_full,
       round(f.correlation - p.correlation, 9) AS difference
FROM {_correlations_with("arrdelay", COMPLETED)} p
JOIN {_correlations_with("arrdelay", typed_subquery("flights"))} f USING (column_name)"""

SHARED_FLIGHT_NUMBERS = f"""
SELECT flightnum, count(DISTINCT uniquecarrier) AS n_carriers,
       count(DISTINCT [origin, dest]) FILTER (origin IS NOT NULL AND dest IS NOT NULL) AS n_routes,
       count(*) AS n_rows, first(uniquecarrier ORDER BY carrier_rows DESC, uniquecarrier) AS main_carrier
FROM (SELECT *, count(*) OVER (PARTITION BY flightnum, uniquecarrier) AS carrier_rows FROM {typed_subquery("flights")})
WHERE flightnum IS NOT NULL AND uniquecarrier IS NOT NULL
GROUP BY 1 HAVING n_carriers >= 2"""
