-- Null (or NaN in a double column) count of every column of the raw readings.
SELECT column_name, n_rows, n_missing
FROM (
    SELECT 1 AS pos, 'reading_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE reading_id IS NULL) AS n_missing FROM tract_readings
    UNION ALL SELECT 2, 'tract_id', count(*), count(*) FILTER (WHERE tract_id IS NULL) FROM tract_readings
    UNION ALL SELECT 3, 'town_id', count(*), count(*) FILTER (WHERE town_id IS NULL) FROM tract_readings
    UNION ALL SELECT 4, 'survey_year', count(*), count(*) FILTER (WHERE survey_year IS NULL) FROM tract_readings
    UNION ALL SELECT 5, 'revision', count(*), count(*) FILTER (WHERE revision IS NULL) FROM tract_readings
    UNION ALL SELECT 6, 'recorded_at', count(*), count(*) FILTER (WHERE recorded_at IS NULL) FROM tract_readings
    UNION ALL SELECT 7, 'loaded_at', count(*), count(*) FILTER (WHERE loaded_at IS NULL) FROM tract_readings
    UNION ALL SELECT 8, 'source', count(*), count(*) FILTER (WHERE source IS NULL) FROM tract_readings
    UNION ALL SELECT 9, 'CRIM', count(*), count(*) FILTER (WHERE CRIM IS NULL OR isnan(CRIM)) FROM tract_readings
    UNION ALL SELECT 10, 'ZN', count(*), count(*) FILTER (WHERE ZN IS NULL OR isnan(ZN)) FROM tract_readings
    UNION ALL SELECT 11, 'INDUS', count(*), count(*) FILTER (WHERE INDUS IS NULL OR isnan(INDUS)) FROM tract_readings
    UNION ALL SELECT 12, 'CHAS', count(*), count(*) FILTER (WHERE CHAS IS NULL) FROM tract_readings
    UNION ALL SELECT 13, 'NOX', count(*), count(*) FILTER (WHERE NOX IS NULL OR isnan(NOX)) FROM tract_readings
    UNION ALL SELECT 14, 'RM', count(*), count(*) FILTER (WHERE RM IS NULL OR isnan(RM)) FROM tract_readings
    UNION ALL SELECT 15, 'AGE', count(*), count(*) FILTER (WHERE AGE IS NULL OR isnan(AGE)) FROM tract_readings
    UNION ALL SELECT 16, 'DIS', count(*), count(*) FILTER (WHERE DIS IS NULL OR isnan(DIS)) FROM tract_readings
    UNION ALL SELECT 17, 'RAD', count(*), count(*) FILTER (WHERE RAD IS NULL) FROM tract_readings
    UNION ALL SELECT 18, 'TAX', count(*), count(*) FILTER (WHERE TAX IS NULL) FROM tract_readings
    UNION ALL SELECT 19, 'PTRATIO', count(*), count(*) FILTER (WHERE PTRATIO IS NULL OR isnan(PTRATIO)) FROM tract_readings
    UNION ALL SELECT 20, 'B', count(*), count(*) FILTER (WHERE B IS NULL OR isnan(B)) FROM tract_readings
    UNION ALL SELECT 21, 'LSTAT', count(*), count(*) FILTER (WHERE LSTAT IS NULL OR isnan(LSTAT)) FROM tract_readings
    UNION ALL SELECT 22, 'PRICE', count(*), count(*) FILTER (WHERE PRICE IS NULL OR isnan(PRICE)) FROM tract_readings
    UNION ALL SELECT 23, 'notes', count(*), count(*) FILTER (WHERE notes IS NULL) FROM tract_readings
) AS counts
ORDER BY pos
