WITH age_groups (age_group, age_order, keyword) AS (
    VALUES ('Pre-1900', 1, '1900|[pP][rR][eE]'), ('1900-1929', 2, '1900-1929'), ('1930-1949', 3, '1930-1949'),
           ('1950-1966', 4, '1950-1966'), ('1967-1975', 5, '1967-1975'), ('1976-1982', 6, '1976-1982'),
           ('1983-1990', 7, '1983-1990'), ('1991-1995', 8, '1991-1995'), ('1996-2002', 9, '1996-2002'),
           ('2003-2006', 10, '2003-2006'), ('2007-2011', 11, '2007-2011'), ('2012-2021', 12, '2012')
), grouped AS (
    SELECT lmk_key, current_energy_rating AS rating,
           (SELECT min(age_order) FROM age_groups WHERE regexp_matches(age_band_std, keyword)) AS age_order
    FROM labelled
)
SELECT age_group, rating, age_order, count(lmk_key) AS n_cert
FROM (FROM age_groups, bands) LEFT JOIN grouped USING (age_order, rating) GROUP BY ALL
