-- Readings that no reading loaded by then ranked above, with the time of the next better one.
WITH readings AS (
    SELECT *, {'revision': revision, 'loaded_at': loaded_at, 'reading_id': reading_id} AS rank
    FROM tract_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
)
SELECT reading_id, tract_id, town_id, survey_year, revision, recorded_at, loaded_at, source,
       CRIM, ZN, INDUS, CHAS, NOX, RM, AGE, DIS, RAD, TAX, PTRATIO, B, LSTAT, PRICE, notes,
       loaded_at AS valid_from,
       (SELECT min(b.loaded_at) FROM readings AS b
        WHERE b.tract_id = r.tract_id AND b.survey_year = r.survey_year AND b.rank > r.rank) AS valid_to
FROM readings AS r
WHERE NOT EXISTS (
    SELECT 1 FROM readings AS b
    WHERE b.tract_id = r.tract_id AND b.survey_year = r.survey_year
      AND b.loaded_at <= r.loaded_at AND b.rank > r.rank)
