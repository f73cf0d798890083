-- One current reading per (tract_id, survey_year): highest revision, then latest
-- loaded_at, then largest reading_id; exact copies collapse to one row.
SELECT reading_id, tract_id, town_id, survey_year, revision, recorded_at, loaded_at, source,
       CRIM, ZN, INDUS, CHAS, NOX, RM, AGE, DIS, RAD, TAX, PTRATIO, B, LSTAT, PRICE, notes
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY tract_id, survey_year
                              ORDER BY revision DESC, loaded_at DESC, reading_id DESC) AS rn
    FROM tract_readings
) AS ranked
WHERE rn = 1
