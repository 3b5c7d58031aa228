"""DuckDB SQL equivalents of the ``delays`` jobs that have exact results."""

from latebird.plans.preparation_sql import COMPLETED
from latebird.plans.processing_sql import format_each, union
from latebird.record import FLIGHT_KEY

_FACTORS = (
    "dayofweek",
    "month",
    "dayofmonth",
    "uniquecarrier",
    "origin",
    "dest",
    "dephour",
    "arrhour",
)

_WITH_MEASURES = f"""
WITH completed AS (
    SELECT *, arrdelay::BIGINT - depdelay AS resdelay,
           floor(crsdeptime / 100)::BIGINT AS dephour, floor(crsarrtime / 100)::BIGINT AS arrhour
    FROM {COMPLETED}),
measured AS ({union("SELECT *, '{}' AS measure, {} AS y FROM completed", ["arrdelay", "resdelay"])}),
levels AS (
    {union("SELECT '{}' AS factor, {}::VARCHAR AS level, measure, y FROM measured WHERE {} IS NOT NULL", _FACTORS)})"""

_MEANS = "count(y) AS n, avg(y) AS mean, stddev_samp(y) AS stddev, stddev_samp(y) / sqrt(count(y)) AS std_error"

DELAY_BY_FACTOR = (
    f"{_WITH_MEASURES} SELECT factor, level, measure, {_MEANS} FROM levels GROUP BY ALL"
)

DELAY_BY_CARRIER_WEEKDAY = f"""{_WITH_MEASURES}
SELECT uniquecarrier, dayofweek, measure, {_MEANS} FROM measured
WHERE uniquecarrier IS NOT NULL AND dayofweek IS NOT NULL GROUP BY ALL"""

DELAY_BY_ROUTE = f"""{_WITH_MEASURES}
SELECT origin, dest, measure, {_MEANS}, max(origin_mean) AS origin_mean
FROM (SELECT *, avg(y) OVER (PARTITION BY origin, measure) AS origin_mean FROM measured
      WHERE origin IS NOT NULL AND dest IS NOT NULL)
GROUP BY ALL"""

FACTOR_STRENGTH = f"""{_WITH_MEASURES},
gaps AS (
    SELECT *, avg(y) OVER (PARTITION BY factor, measure) AS overall,
           avg(y) OVER (PARTITION BY factor, measure, level) AS of_level
    FROM levels WHERE y IS NOT NULL),
pairs AS ({union("SELECT '{}' AS factor, unnest(['arrdelay', 'resdelay']) AS measure", _FACTORS)})
SELECT factor, measure, count(y) AS n, count(DISTINCT level) AS n_levels,
       sum((of_level - overall) ^ 2) / NULLIF(sum((y - overall) ^ 2), 0) AS explained_share
FROM pairs LEFT JOIN gaps USING (factor, measure) GROUP BY ALL"""

SCATTER_BINS = _WITH_MEASURES + " UNION ALL ".join(
    f"""
    SELECT '{x}' AS x_name, '{y}' AS y_name, floor({x} / {width})::BIGINT * {width} AS x_low,
           floor({y} / 10)::BIGINT * 10 AS y_low, count(*) AS n, avg({y}) AS mean_y
    FROM completed WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY ALL"""
    for x, y, width in [
        ("depdelay", "arrdelay", 10),
        ("distance", "arrdelay", 100),
        ("distance", "resdelay", 100),
        ("taxiout", "arrdelay", 10),
        ("taxiout", "resdelay", 10),
    ]
)


def _with_fences(group_col: str) -> str:
    return f"""(
WITH completed AS {COMPLETED},
quartiles AS (
    SELECT {group_col}, quantile_cont(arrdelay::DOUBLE, 0.25) AS q1, quantile_cont(arrdelay::DOUBLE, 0.5) AS median,
           quantile_cont(arrdelay::DOUBLE, 0.75) AS q3
    FROM completed GROUP BY 1)
SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM completed JOIN quartiles USING ({group_col}))"""


BOX_BY_WEEKDAY = f"""
SELECT dayofweek, count(*) AS n, q1, median, q3,
       min(arrdelay) FILTER (arrdelay >= low) AS whisker_low, max(arrdelay) FILTER (arrdelay <= high) AS whisker_high,
       count(*) FILTER (arrdelay < low) AS n_below, count(*) FILTER (arrdelay > high) AS n_above
FROM {_with_fences("dayofweek")} GROUP BY ALL"""

OUTLIER_FLIGHTS = f"""
SELECT {format_each("{}", FLIGHT_KEY)}, arrdelay, if(arrdelay > high, 'high', 'low') AS side,
       if(arrdelay > high, high, low) AS fence
FROM {_with_fences("origin")} WHERE arrdelay < low OR arrdelay > high"""

WORST_DELAYS = f"""
SELECT (row_number() OVER (ORDER BY arrdelay DESC, {format_each("{} NULLS LAST", [*FLIGHT_KEY, "depdelay"])}))::INTEGER
           AS row_position,
       {format_each("{}", FLIGHT_KEY)}, arrdelay, depdelay, arrdelay::BIGINT - depdelay AS resdelay
FROM {COMPLETED} QUALIFY row_position <= 100"""
