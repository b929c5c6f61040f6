-- The part of the day that each hour belongs to.
SELECT range::INT AS hour,
       CASE WHEN range BETWEEN 6 AND 8 THEN 'morning_peak'
            WHEN range BETWEEN 9 AND 14 THEN 'midday'
            WHEN range BETWEEN 15 AND 17 THEN 'afternoon_peak'
            WHEN range BETWEEN 18 AND 21 THEN 'evening'
            ELSE 'night' END AS time_of_day_category
FROM range(24)
