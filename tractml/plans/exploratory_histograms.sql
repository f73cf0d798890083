-- Equal-width histograms of the curated readings: 30 bins for PRICE, 20 for each raw
-- feature, over finite values. Edges: lo_i = i * step + start with step = (stop -
-- start) / bins, the last edge is the max; a constant column spans x - 0.5 to x + 0.5.
-- A value's bin comes from its scaled offset, corrected by one bin against the edges.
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
wide AS (
    SELECT CAST(PRICE AS DOUBLE) AS PRICE, CAST(CRIM AS DOUBLE) AS CRIM, CAST(ZN AS DOUBLE) AS ZN,
           CAST(INDUS AS DOUBLE) AS INDUS, CAST(CHAS AS DOUBLE) AS CHAS,
           CAST(NOX AS DOUBLE) AS NOX, CAST(RM AS DOUBLE) AS RM, CAST(AGE AS DOUBLE) AS AGE,
           CAST(DIS AS DOUBLE) AS DIS, CAST(RAD AS DOUBLE) AS RAD, CAST(TAX AS DOUBLE) AS TAX,
           CAST(PTRATIO AS DOUBLE) AS PTRATIO, CAST(B AS DOUBLE) AS B,
           CAST(LSTAT AS DOUBLE) AS LSTAT
    FROM curated
),
vals AS (
    SELECT column_name, value
    FROM (UNPIVOT wide ON PRICE, CRIM, ZN, INDUS, CHAS, NOX, RM, AGE, DIS, RAD, TAX, PTRATIO, B, LSTAT
          INTO NAME column_name VALUE value) AS u
    WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
),
spec AS (
    SELECT * FROM (VALUES ('PRICE', 30), ('CRIM', 20), ('ZN', 20), ('INDUS', 20), ('CHAS', 20),
                          ('NOX', 20), ('RM', 20), ('AGE', 20), ('DIS', 20), ('RAD', 20),
                          ('TAX', 20), ('PTRATIO', 20), ('B', 20), ('LSTAT', 20)) AS t(column_name, n_bins)
),
ranges AS (
    SELECT column_name, n_bins,
           CASE WHEN vmin = vmax THEN vmin - 0.5 ELSE vmin END AS start,
           CASE WHEN vmin = vmax THEN vmax + 0.5 ELSE vmax END AS stop
    FROM (SELECT v.column_name, s.n_bins, min(v.value) AS vmin, max(v.value) AS vmax
          FROM vals AS v JOIN spec AS s ON v.column_name = s.column_name
          GROUP BY v.column_name, s.n_bins) AS mm
),
steps AS (
    SELECT *, (stop - start) / n_bins AS step FROM ranges
),
b0 AS (
    SELECT v.column_name, v.value, s.n_bins, s.start, s.stop, s.step,
           LEAST(GREATEST(CAST(floor((v.value - s.start) * (n_bins / (s.stop - s.start))) AS INTEGER), 0),
                 s.n_bins - 1) AS b
    FROM vals AS v JOIN steps AS s ON v.column_name = s.column_name
),
b1 AS (
    SELECT *,
           CASE WHEN value < (CASE WHEN b >= n_bins THEN stop ELSE CAST(b AS DOUBLE) * step + start END)
                THEN b - 1 ELSE b END AS b1
    FROM b0
),
b2 AS (
    SELECT column_name,
           CASE WHEN value >= (CASE WHEN b1 + 1 >= n_bins THEN stop ELSE CAST(b1 + 1 AS DOUBLE) * step + start END)
                     AND b1 <> n_bins - 1
                THEN b1 + 1 ELSE b1 END AS bin
    FROM b1
),
counts AS (
    SELECT column_name, bin, count(*) AS n FROM b2 GROUP BY column_name, bin
),
skeleton AS (
    SELECT s.column_name, CAST(g.bin AS INTEGER) AS bin,
           CASE WHEN g.bin >= s.n_bins THEN s.stop ELSE CAST(g.bin AS DOUBLE) * s.step + s.start END AS lo,
           CASE WHEN g.bin + 1 >= s.n_bins THEN s.stop ELSE CAST(g.bin + 1 AS DOUBLE) * s.step + s.start END AS hi
    FROM steps AS s, LATERAL (SELECT unnest(range(0, s.n_bins)) AS bin) AS g
)
SELECT k.column_name, k.bin, k.lo, k.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM skeleton AS k LEFT JOIN counts AS c ON k.column_name = c.column_name AND k.bin = c.bin
ORDER BY k.column_name, k.bin
