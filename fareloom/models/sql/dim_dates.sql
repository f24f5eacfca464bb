select date_day, year(date_day)::int as calendar_year, quarter(date_day)::int as calendar_quarter,
    month(date_day)::int as calendar_month, day(date_day)::int as day_of_month, week(date_day)::int as iso_week,
    isodow(date_day)::int as iso_weekday, isodow(date_day) in (6, 7) as is_weekend
from (
    select unnest(generate_series(min(requested_at::date), max(requested_at::date), interval 1 day))::date as date_day
    from stg_trips
)
