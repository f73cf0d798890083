-- Exact train quartiles of the engineered features: the values at 1-based ranks
-- ceil(0.25 n) and ceil(0.75 n) of each feature's sorted values.
WITH curated AS (
    SELECT *
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY tract_id, survey_year
                                  ORDER BY revision DESC, loaded_at DESC, reading_id DESC) AS rn
        FROM tract_readings
    ) AS ranked
    WHERE rn = 1
),
model_rows AS (
    SELECT *
    FROM curated
    WHERE PRICE IS NOT NULL AND NOT isnan(PRICE)
      AND CRIM IS NOT NULL AND NOT isnan(CRIM) AND ZN IS NOT NULL AND NOT isnan(ZN)
      AND INDUS IS NOT NULL AND NOT isnan(INDUS) AND CHAS IS NOT NULL
      AND NOX IS NOT NULL AND NOT isnan(NOX) AND RM IS NOT NULL AND NOT isnan(RM)
      AND AGE IS NOT NULL AND NOT isnan(AGE) AND DIS IS NOT NULL AND NOT isnan(DIS)
      AND RAD IS NOT NULL AND TAX IS NOT NULL
      AND PTRATIO IS NOT NULL AND NOT isnan(PTRATIO) AND B IS NOT NULL AND NOT isnan(B)
      AND LSTAT IS NOT NULL AND NOT isnan(LSTAT)
),
train AS (
    SELECT CAST(CRIM AS DOUBLE) AS CRIM, CAST(ZN AS DOUBLE) AS ZN, CAST(CHAS AS DOUBLE) AS CHAS,
           CAST(AGE AS DOUBLE) AS AGE, CAST(TAX AS DOUBLE) AS TAX,
           CAST(PTRATIO AS DOUBLE) AS PTRATIO, CAST(B AS DOUBLE) AS B,
           CAST(RM AS DOUBLE) * CAST(LSTAT AS DOUBLE) AS RM_LSTAT,
           CAST(NOX AS DOUBLE) * CAST(INDUS AS DOUBLE) AS NOX_INDUS,
           CAST(DIS AS DOUBLE) * CAST(RAD AS DOUBLE) AS DIS_RAD
    FROM model_rows
    WHERE ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 7000
),
long AS (
    UNPIVOT train ON CRIM, ZN, CHAS, AGE, TAX, PTRATIO, B, RM_LSTAT, NOX_INDUS, DIS_RAD
    INTO NAME feature VALUE v
),
names AS (
    SELECT * FROM (VALUES ('CRIM', 1), ('ZN', 2), ('CHAS', 3), ('AGE', 4), ('TAX', 5),
                          ('PTRATIO', 6), ('B', 7), ('RM_LSTAT', 8), ('NOX_INDUS', 9),
                          ('DIS_RAD', 10)) AS t(feature, pos)
)
SELECT names.feature, q.q1, q.q3
FROM names
LEFT JOIN (
    SELECT feature, quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.75) AS q3
    FROM long
    WHERE NOT isnan(v)
    GROUP BY feature
) AS q ON names.feature = q.feature
ORDER BY names.pos
