-- Every pair of towns is compared; prices are those of the current reading of each tract and year.
WITH current_readings AS (
    SELECT town_id, survey_year, PRICE FROM tract_readings
    QUALIFY row_number() OVER (PARTITION BY tract_id, survey_year
                               ORDER BY revision DESC, loaded_at DESC, reading_id DESC) = 1
),
near AS (
    SELECT a.town_id, b.town_id AS other
    FROM towns AS a JOIN towns AS b ON a.town_id <> b.town_id
    WHERE 2 * 6371 * asin(sqrt(least(1.0,
        pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
    ))) <= 10
)
SELECT t.town_id, y.survey_year,
       (SELECT count(*) FROM near AS n WHERE n.town_id = t.town_id) AS n_neighbours,
       count(r.PRICE) AS n_prices,
       CASE WHEN count(r.PRICE) > 0 THEN sum(r.PRICE) / count(r.PRICE) END AS mean_price
FROM towns AS t
CROSS JOIN (SELECT DISTINCT survey_year FROM current_readings) AS y
LEFT JOIN near AS n ON n.town_id = t.town_id
LEFT JOIN current_readings AS r
       ON r.town_id = n.other AND r.survey_year = y.survey_year - 1 AND NOT isnan(r.PRICE)
GROUP BY t.town_id, y.survey_year
