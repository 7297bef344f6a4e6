-- uses: fact_adverse_event
WITH comparable AS (
    SELECT *, [batch_id, site_id, event_type, patient_age_band, patient_sex] AS traits
    FROM fact_adverse_event
    WHERE list_count(traits) = 5 AND report_date IS NOT NULL
),
gaps AS (
    SELECT *, report_date - lag(report_date) OVER (PARTITION BY traits ORDER BY report_date, event_id) AS gap
    FROM comparable
),
cases AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY traits ORDER BY report_date, event_id) AS case_no FROM gaps
)
SELECT event_id, first_value(event_id) OVER (PARTITION BY traits, case_no ORDER BY report_date, event_id) AS case_id,
    count(*) OVER (PARTITION BY traits, case_no) AS case_events,
    bool_or(is_serious) OVER (PARTITION BY traits, case_no) AS case_is_serious
FROM cases
QUALIFY case_events > 1
