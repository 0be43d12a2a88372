with stg_airports as (
select airport_id, nullif(trim(airport_name, ' '), '') as airport_name, nullif(trim(city, ' '), '') as city, latitude, longitude
from airports
),
dim_airport as (
    select md5(cast(airport_id as varchar)) as airport_key, * from stg_airports
    union all
    select '6bb61e3b7bce0931da574d19d1d82c88', -1, 'Unknown Airport', null, null, null
)
select * from dim_airport
