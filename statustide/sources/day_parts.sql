-- The part of the day of each hour.
SELECT hour_of_day,
       CASE WHEN hour_of_day <= 6 THEN 'midnight' WHEN hour_of_day <= 12 THEN 'morning'
            WHEN hour_of_day <= 15 THEN 'afternoon' WHEN hour_of_day <= 18 THEN 'evening'
            ELSE 'night' END AS parts_of_day
FROM range(24) hours(hour_of_day)
