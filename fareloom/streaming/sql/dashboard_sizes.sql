select 'hourly_city_demand' as live_table, count(*) as row_count from hourly_city_demand
union all select 'daily_city_revenue', count(*) from daily_city_revenue
union all select 'fraud_alerts', count(*) from fraud_alerts
