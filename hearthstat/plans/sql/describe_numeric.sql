WITH measures AS (
    SELECT current_energy_efficiency, potential_energy_efficiency, energy_consumption_current,
           energy_consumption_potential, co2_emissions_current, co2_emissions_potential,
           co2_emiss_curr_per_floor_area, total_floor_area, number_habitable_rooms, number_heated_rooms,
           floor_height, low_energy_lighting, efficiency_gap
    FROM register
), cells AS (
    SELECT column_name, x, count(*) OVER (PARTITION BY column_name, x) AS frequency
    FROM measures UNPIVOT (x FOR column_name IN (*)) WHERE isfinite(x)
)
SELECT column_name, count(x) AS n_present, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
       first(x ORDER BY frequency DESC, x) AS mode_value
FROM (DESCRIBE SELECT * FROM measures) LEFT JOIN cells USING (column_name) GROUP BY ALL
