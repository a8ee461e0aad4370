WITH examples AS (
    SELECT *, coalesce(lodgement_year <= 2021, false) AS in_fit
    FROM scored WHERE property_type IS NOT NULL AND area BETWEEN 20 AND 1000
), indicators AS (
    SELECT *, (row_number() OVER (ORDER BY block, label) - 1)::INT AS place
    FROM (SELECT DISTINCT unnest([1, 2, 3, 4]) AS block,
                          unnest([property_type, age_band_std, tenure_std, main_fuel_std]) AS label
          FROM examples WHERE in_fit)
), scaling AS (
    SELECT avg(ln(area)) AS centre, if(min(area) = max(area), 1, stddev_pop(ln(area))) AS deviation
    FROM examples WHERE in_fit
)
SELECT lmk_key, in_fit,
       (SELECT place FROM indicators WHERE block = 1 AND label = property_type) AS type_index,
       (SELECT place FROM indicators WHERE block = 2 AND label = age_band_std) AS age_index,
       (SELECT place FROM indicators WHERE block = 3 AND label = tenure_std) AS tenure_index,
       (SELECT place FROM indicators WHERE block = 4 AND label = main_fuel_std) AS fuel_index,
       (SELECT count(*) + 1 FROM indicators)::INT AS vector_size,
       (ln(area) - centre) / deviation AS scaled_log_area
FROM examples, scaling
