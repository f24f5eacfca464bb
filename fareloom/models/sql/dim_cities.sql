select * from stg_cities
