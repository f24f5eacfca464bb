select source_table, to_hours(warn) as warn_age, to_hours(error) as error_age
from (
    values ('trips_raw', 2, 2), ('drivers_raw', 4, 8), ('riders_raw', 4, 8), ('payments_raw', 3, 6),
        ('driver_status_events_raw', 2, 4)
) as limits(source_table, warn, error)
