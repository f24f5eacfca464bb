select model, tag, domain, row_count, control_total
from (
    values ('int_trips_enriched', 'operations', 'operations'),
        ('int_surge_thresholds', 'operations', 'operations'),
        ('int_trips_flagged', 'operations', 'operations'),
        ('int_driver_trip_summary', 'operations', 'drivers'),
        ('int_driver_activity', 'operations', 'drivers'),
        ('int_trips_revenue', 'finance', 'finance'),
        ('int_rider_lifetime_value', 'finance', 'riders')
) as selected(model, tag, domain)
join warehouse_full_build using (model)
