-- Model rows per hash split, always three rows.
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
split AS (
    SELECT CASE WHEN b < 7000 THEN 'train' WHEN b < 8500 THEN 'val' ELSE 'test' END AS split
    FROM (SELECT ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT % 10000 AS b
          FROM model_rows) AS h
),
names AS (
    SELECT 'train' AS split, 1 AS pos UNION ALL SELECT 'val', 2 UNION ALL SELECT 'test', 3
)
SELECT names.split, CAST(count(split.split) AS BIGINT) AS n
FROM names LEFT JOIN split ON names.split = split.split
GROUP BY names.split, names.pos
ORDER BY names.pos
