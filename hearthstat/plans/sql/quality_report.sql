WITH kinds AS (
    SELECT column_name, column_type IN ('INTEGER', 'DOUBLE') AS is_number FROM (DESCRIBE SELECT * FROM model_table)
), cells AS (
    SELECT column_name, text, is_number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM model_table) UNPIVOT (text FOR column_name IN (*))
    JOIN kinds USING (column_name)
), numbers AS (
    SELECT column_name, count(*) AS n_numbers, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT column_name, try_cast(text AS DOUBLE) AS x FROM cells WHERE is_number)
    WHERE isfinite(x) GROUP BY ALL
), texts AS (
    SELECT column_name, sum(n)::BIGINT AS n_texts, count(*) AS n_values,
           first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_count
    FROM (SELECT column_name, text, count(*) AS n FROM cells WHERE NOT is_number GROUP BY ALL) GROUP BY ALL
)
SELECT column_name, coalesce(n_numbers, n_texts, 0) AS n_present,
       100 - 100 * coalesce(n_numbers, n_texts, 0) / (SELECT nullif(count(*), 0) FROM model_table) AS missing_pct,
       mean, std, min_value, q1, median, q3, max_value,
       CASE WHEN NOT is_number THEN coalesce(n_values, 0) END AS n_unique, top_value, top_count
FROM kinds LEFT JOIN numbers USING (column_name) LEFT JOIN texts USING (column_name)
