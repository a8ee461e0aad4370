WITH ranked AS (
    SELECT property_type, row_number() OVER (ORDER BY count(*) DESC, property_type)::INT AS type_rank
    FROM scored WHERE property_type IS NOT NULL GROUP BY property_type
)
SELECT property_type, lodgement_year, type_rank, count(*) AS n_cert, avg(score) AS mean_epc
FROM scored JOIN ranked USING (property_type) WHERE type_rank <= 5 AND lodgement_year IS NOT NULL GROUP BY ALL
