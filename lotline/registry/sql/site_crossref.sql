-- uses: site_places, study_places
SELECT site_id, site_status, count(DISTINCT study_id) AS studies_total,
    count(DISTINCT study_id) FILTER (status = 'ENROLLING') AS studies_enrolling, max(last_update) AS last_update
FROM site_places
LEFT JOIN study_places USING (name, country)
GROUP BY site_id, site_status
