"""DuckDB SQL equivalent of the run request validation in ``intake``. SQL cannot decompress the delivered files."""

RUN_REQUEST_OUTCOMES = r"""
WITH requests AS (
    SELECT request_id, content, lower(file_name) AS name,
           regexp_extract(coalesce(algorithm, ''), '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS number,
           CASE TRY_CAST(number AS BIGINT)
               WHEN 1 THEN 'linear_regression' WHEN 2 THEN 'decision_tree' WHEN 3 THEN 'random_forest' END AS wanted
    FROM run_requests LEFT JOIN flight_files USING (file_name))
SELECT request_id,
       CASE WHEN content IS NULL THEN 'no_such_file'
            WHEN name NOT LIKE '%csv' AND name NOT LIKE '%csv.bz2' THEN 'not_csv'
            WHEN octet_length(content) = 0 THEN 'empty_file'
            WHEN number = '' THEN 'algorithm_not_integer'
            WHEN wanted IS NULL THEN 'unknown_algorithm'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN wanted END AS model
FROM requests"""
