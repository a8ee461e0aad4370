WITH totals AS (
    SELECT count(*) AS n_rows, count(*) - count(DISTINCT lmk_key) AS duplicate_keys FROM certificates
), present AS (
    SELECT column_name, count(text) FILTER (column_type <> 'DOUBLE' OR text NOT IN ('nan', '-nan')) AS n_present
    FROM (DESCRIBE SELECT * FROM certificates)
    LEFT JOIN (FROM (SELECT COLUMNS(*)::VARCHAR FROM certificates) UNPIVOT (text FOR column_name IN (*)))
    USING (column_name) GROUP BY ALL
)
SELECT column_name, n_rows - n_present AS n_missing, 100 * n_missing / nullif(n_rows, 0) AS missing_pct,
       row_number() OVER (ORDER BY n_present, column_name)::INT AS missing_rank, n_rows, duplicate_keys
FROM present, totals
