SELECT make_timestamp(epoch_us(landed_ts))::DATE AS landed_date, regexp_replace(doc, '[\r\n]', ' ', 'g') AS doc
FROM clinical_registry
WHERE doc <> ''
