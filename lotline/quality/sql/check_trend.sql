-- uses: check_history
SELECT (row_number() OVER runs)::INTEGER AS run_no, table_name, check_name, violations, passed,
    violations - lag(violations) OVER runs AS violations_change,
    coalesce(lag(passed) OVER runs AND NOT passed, false) AS regressed
FROM check_history
WHERE moment <> TIMESTAMPTZ '2026-11-01 00:00:00+00'
WINDOW runs AS (PARTITION BY table_name, check_name ORDER BY moment)
