-- uses: silver_adverse_events
SELECT site_id, count(*) AS sae_total, count(*) FILTER (delay > 15) AS late_total,
    count(*) FILTER (report_date IS NULL) AS undated_total, max(delay)::INTEGER AS longest_delay_days,
    count(*) FILTER (reconciled_flag IS NOT TRUE) AS unreconciled_total
FROM (SELECT *, timezone('UTC', _valid_from)::DATE - report_date AS delay FROM silver_adverse_events)
WHERE severity = 'SAE'
GROUP BY site_id
