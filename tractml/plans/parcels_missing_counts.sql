-- Null (or NaN in a double column) count of every column of parcels.
SELECT column_name, n_rows, n_missing
FROM (
    SELECT 1 AS pos, 'parcel_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE parcel_id IS NULL) AS n_missing FROM parcels
    UNION ALL SELECT 2, 'town_id', count(*), count(*) FILTER (WHERE town_id IS NULL) FROM parcels
    UNION ALL SELECT 3, 'zoning', count(*), count(*) FILTER (WHERE zoning IS NULL) FROM parcels
    UNION ALL SELECT 4, 'lot_sqft', count(*), count(*) FILTER (WHERE lot_sqft IS NULL OR isnan(lot_sqft)) FROM parcels
    UNION ALL SELECT 5, 'floor_sqft', count(*), count(*) FILTER (WHERE floor_sqft IS NULL OR isnan(floor_sqft)) FROM parcels
    UNION ALL SELECT 6, 'year_built', count(*), count(*) FILTER (WHERE year_built IS NULL) FROM parcels
    UNION ALL SELECT 7, 'bedrooms', count(*), count(*) FILTER (WHERE bedrooms IS NULL) FROM parcels
    UNION ALL SELECT 8, 'bathrooms', count(*), count(*) FILTER (WHERE bathrooms IS NULL OR isnan(bathrooms)) FROM parcels
    UNION ALL SELECT 9, 'garage_spaces', count(*), count(*) FILTER (WHERE garage_spaces IS NULL) FROM parcels
    UNION ALL SELECT 10, 'has_pool', count(*), count(*) FILTER (WHERE has_pool IS NULL) FROM parcels
    UNION ALL SELECT 11, 'condition_score', count(*), count(*) FILTER (WHERE condition_score IS NULL) FROM parcels
    UNION ALL SELECT 12, 'assessed_on', count(*), count(*) FILTER (WHERE assessed_on IS NULL) FROM parcels
    UNION ALL SELECT 13, 'assessed_value', count(*), count(*) FILTER (WHERE assessed_value IS NULL OR isnan(assessed_value)) FROM parcels
) AS counts
ORDER BY pos
