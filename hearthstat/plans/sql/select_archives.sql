WITH domestic AS (
    SELECT *, split_part(archive_name, '-', 2) AS token, split_part(token, '.', 1) AS stem
    FROM archive_listing WHERE starts_with(archive_name, 'domestic-') AND ends_with(archive_name, '.zip')
)
SELECT 'la' AS select_mode, archive_name, token AS local_authority, NULL::INT AS archive_year, size_bytes
FROM domestic WHERE token IN (SELECT local_authority FROM authorities WHERE in_study)
UNION ALL
SELECT 'year', archive_name, NULL, try_cast(stem AS INT), size_bytes
FROM domestic WHERE regexp_full_match(stem, '[0-9]{1,4}') AND try_cast(stem AS INT) > 0
