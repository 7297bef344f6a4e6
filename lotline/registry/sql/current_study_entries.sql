WITH documents AS (
    SELECT *, CASE WHEN json_valid(doc) THEN json_extract(doc, '$.studies') END AS studies FROM clinical_registry
),
elements AS (
    SELECT landed_ts, source_file, line_no, unnest(json_extract(studies, '$[*]')) AS entry,
        unnest(range(json_array_length(studies)::BIGINT)) AS position
    FROM documents
    WHERE json_type(studies) = 'ARRAY'
),
members AS (
    SELECT *,
        CASE WHEN json_type(entry, '$.studyId') = 'VARCHAR' THEN entry ->> '$.studyId' END AS study_id,
        CASE WHEN json_type(entry, '$.title') = 'VARCHAR' THEN entry ->> '$.title' END AS title,
        CASE WHEN json_type(entry, '$.status') = 'VARCHAR' THEN entry ->> '$.status' END AS status,
        CASE WHEN json_type(entry, '$.lastUpdate') = 'VARCHAR' THEN entry ->> '$.lastUpdate' END AS updated,
        CASE WHEN json_type(entry, '$.enrollment') IN ('BIGINT', 'UBIGINT')
            THEN entry ->> '$.enrollment' END AS enrolled,
        CASE WHEN json_type(entry, '$.locations') = 'ARRAY' THEN json_extract(entry, '$.locations[*]') END AS locations
    FROM elements
)
SELECT study_id, title, status,
    TRY_CAST(regexp_extract(updated, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS last_update,
    TRY_CAST(enrolled AS INTEGER) AS enrollment, coalesce(len(locations), 0)::INTEGER AS location_count,
    count(*) OVER (PARTITION BY study_id) AS times_seen, locations
FROM members
WHERE study_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY study_id ORDER BY last_update DESC NULLS LAST, landed_ts DESC, source_file DESC, line_no DESC,
        position DESC
) = 1
