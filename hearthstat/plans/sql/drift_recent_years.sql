WITH measures AS (
    SELECT current_energy_efficiency, potential_energy_efficiency, energy_consumption_current,
           energy_consumption_potential, co2_emissions_current, co2_emissions_potential,
           co2_emiss_curr_per_floor_area, total_floor_area, number_habitable_rooms, number_heated_rooms,
           floor_height, low_energy_lighting,
           lodgement_year IS NOT NULL AND dense_rank() OVER (ORDER BY lodgement_year DESC NULLS LAST) <= 2 AS recent
    FROM register
), cells AS (
    SELECT * FROM measures UNPIVOT (x FOR column_name IN (* EXCLUDE (recent))) WHERE isfinite(x)
), means AS (
    SELECT column_name, avg(x) FILTER (recent) AS recent_mean, avg(x) FILTER (NOT recent) AS prev_mean,
           recent_mean - prev_mean AS mean_diff
    FROM (DESCRIBE SELECT * EXCLUDE (recent) FROM measures) LEFT JOIN cells USING (column_name) GROUP BY column_name
)
SELECT *, row_number() OVER (ORDER BY abs(mean_diff) DESC NULLS LAST, column_name)::INT AS drift_rank FROM means
