WITH by_score AS (
    SELECT lmk_key, score, area, energy_consumption_current AS energy, co2,
           quantile_cont(score, [0.25, 0.75]) OVER () AS s
    FROM register WHERE isfinite(score) QUALIFY greatest(s[1] - score, score - s[2]) <= 1.5 * (s[2] - s[1]) + 1e-9
), by_area AS (
    SELECT *, quantile_cont(area, [0.25, 0.75]) OVER () AS a
    FROM by_score WHERE isfinite(area) QUALIFY greatest(a[1] - area, area - a[2]) <= 1.5 * (a[2] - a[1]) + 1e-9
), by_energy AS (
    SELECT *, quantile_cont(energy, [0.25, 0.75]) OVER () AS e
    FROM by_area WHERE isfinite(energy) QUALIFY greatest(e[1] - energy, energy - e[2]) <= 1.5 * (e[2] - e[1]) + 1e-9
), by_co2 AS (
    SELECT *, quantile_cont(co2, [0.25, 0.75]) OVER () AS c
    FROM by_energy WHERE isfinite(co2) QUALIFY greatest(c[1] - co2, co2 - c[2]) <= 1.5 * (c[2] - c[1]) + 1e-9
)
SELECT lmk_key, score AS current_energy_efficiency, area AS total_floor_area, energy AS energy_consumption_current,
       co2 AS co2_emissions_current
FROM by_co2
