-- uses: current_study_entries
SELECT DISTINCT study_id, status, last_update,
    nullif(lower(trim(regexp_replace(place ->> '$.facility', ' +', ' ', 'g'), ' ')), '') AS name,
    nullif(lower(trim(regexp_replace(place ->> '$.country', ' +', ' ', 'g'), ' ')), '') AS country
FROM (SELECT *, unnest(locations) AS place FROM current_study_entries)
WHERE json_type(place, '$.facility') = 'VARCHAR' AND json_type(place, '$.country') = 'VARCHAR'
