WITH latest AS (
    SELECT lmk_key, lodged, score, potential_energy_efficiency AS potential, area,
           energy_consumption_current AS energy, co2, number_habitable_rooms, number_heated_rooms, floor_height
    FROM register
    QUALIFY row_number() OVER (
        PARTITION BY lmk_key
        ORDER BY lodged DESC NULLS FIRST, nullif(score, 'NaN') DESC, nullif(potential, 'NaN') DESC,
                 nullif(area, 'NaN') DESC, nullif(energy, 'NaN') DESC, nullif(co2, 'NaN') DESC,
                 nullif(number_habitable_rooms, 'NaN') DESC, nullif(number_heated_rooms, 'NaN') DESC,
                 nullif(floor_height, 'NaN') DESC) = 1
), by_score AS (
    SELECT *, quantile_cont(score, [0.25, 0.75]) OVER () AS s
    FROM latest
    WHERE score BETWEEN 1 AND 100 AND potential BETWEEN 1 AND 100 AND area BETWEEN 20 AND 500
      AND energy BETWEEN 50 AND 50000 AND co2 BETWEEN 0 AND 30
    QUALIFY greatest(s[1] - score, score - s[2]) <= 1.5 * (s[2] - s[1]) + 1e-9
), by_area AS (
    SELECT *, quantile_cont(area, [0.25, 0.75]) OVER () AS a
    FROM by_score QUALIFY greatest(a[1] - area, area - a[2]) <= 1.5 * (a[2] - a[1]) + 1e-9
), by_energy AS (
    SELECT *, quantile_cont(energy, [0.25, 0.75]) OVER () AS e
    FROM by_area QUALIFY greatest(e[1] - energy, energy - e[2]) <= 1.5 * (e[2] - e[1]) + 1e-9
), by_co2 AS (
    SELECT *, quantile_cont(co2, [0.25, 0.75]) OVER () AS c
    FROM by_energy QUALIFY greatest(c[1] - co2, co2 - c[2]) <= 1.5 * (c[2] - c[1]) + 1e-9
)
SELECT lmk_key, lodged AS lodgement_date, score AS current_energy_efficiency,
       potential AS potential_energy_efficiency, area AS total_floor_area, energy AS energy_consumption_current,
       co2 AS co2_emissions_current, number_habitable_rooms, number_heated_rooms, floor_height
FROM by_co2
WHERE energy <= 5000 AND number_habitable_rooms BETWEEN 1 AND 20 AND number_heated_rooms BETWEEN 1 AND 20
  AND floor_height BETWEEN 2 AND 4
