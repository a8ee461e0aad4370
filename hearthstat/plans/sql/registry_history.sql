WITH objects AS (
    SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text END AS entry FROM artifact_log
), entries AS (
    SELECT *, entry ->> 'timestamp_utc' AS written,
           CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(try_cast(written AS TIMESTAMPTZ))) END AS timestamp_utc
    FROM objects
)
SELECT line_id, row_number() OVER (ORDER BY timestamp_utc DESC, line_id DESC) AS position_no, timestamp_utc,
       entry ->> 'kind' AS kind, entry ->> 'path' AS path, entry ->> 'sha256' AS sha256,
       entry ->> '$.metadata.model' AS model, entry ->> '$.metadata.outcome' AS outcome,
       CASE WHEN json_type(entry, '$.metadata.ok') = 'BOOLEAN' THEN (entry ->> '$.metadata.ok') = 'true' END AS ok
FROM entries WHERE timestamp_utc IS NOT NULL
