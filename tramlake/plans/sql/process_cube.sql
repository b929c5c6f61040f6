-- The five measures by one attribute of each dimension, and in total.
SELECT attribute, member,
       count(*) AS operations,
       sum(coalesce(delay_minutes, 0))::DOUBLE AS delay_minutes,
       sum(coalesce(planned_travel_time_minutes, 0))::DOUBLE AS planned_travel_time_minutes,
       sum(coalesce(delay_caused_minutes, 0))::DOUBLE AS delay_caused_minutes,
       sum(coalesce(repair_duration_minutes, 0))::BIGINT AS repair_duration_minutes
FROM (
    SELECT *,
           unnest(['month', 'time_of_day_category', 'route_short_name', 'district',
                   'experience_category', 'model', 'wheelchair_accessible', 'malfunction_type',
                   'all']) AS attribute,
           unnest([strftime(full_date, '%Y-%m'), time_of_day_category, route_short_name, district,
                   experience_category, model, wheelchair_accessible::TEXT, malfunction_type,
                   NULL]) AS member
    FROM {wide_facts}
)
GROUP BY attribute, member
