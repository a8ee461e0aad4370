WITH variables AS (
    SELECT current_energy_efficiency, potential_energy_efficiency, energy_consumption_current, co2_emissions_current,
           total_floor_area, number_habitable_rooms, number_heated_rooms, efficiency_gap,
           epc_band_score::DOUBLE AS epc_band_score, ln(area) AS log_floor_area,
           lodgement_year::DOUBLE AS lodgement_year
    FROM scored WHERE area BETWEEN 20 AND 1000
), names AS (
    SELECT column_name FROM (DESCRIBE SELECT * FROM variables)
), cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_no, * FROM variables) UNPIVOT (x FOR name IN (* EXCLUDE (row_no)))
    WHERE isfinite(x)
), found AS (
    SELECT a.name AS var_a, b.name AS var_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b USING (row_no) GROUP BY ALL
)
SELECT var_a, var_b, coalesce(n, 0) AS n_pairs, r
FROM (FROM names a (var_a), names b (var_b)) LEFT JOIN found USING (var_a, var_b)
