-- One wide row per fact.
SELECT id_trip, full_date, stop_sequence, is_working_day, time_of_day_category, route_short_name,
       stop_name, district, trip_headsign, model, production_year, experience_category,
       malfunction_type, delay_minutes
FROM {wide_facts}
