-- The three interaction products of every curated reading, from raw values.
WITH curated AS (
    SELECT *
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY tract_id, survey_year
                                  ORDER BY revision DESC, loaded_at DESC, reading_id DESC) AS rn
        FROM tract_readings
    ) AS ranked
    WHERE rn = 1
)
SELECT reading_id,
       CAST(RM AS DOUBLE) * CAST(LSTAT AS DOUBLE) AS RM_LSTAT,
       CAST(NOX AS DOUBLE) * CAST(INDUS AS DOUBLE) AS NOX_INDUS,
       CAST(DIS AS DOUBLE) * CAST(RAD AS DOUBLE) AS DIS_RAD
FROM curated
