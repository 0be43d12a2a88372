with stg_aircrafts as (
select nullif(trim(aircraft_id, ' '), '') as aircraft_id, nullif(trim(aircraft_name, ' '), '') as aircraft_name, nullif(trim(aircraft_iata, ' '), '') as aircraft_iata, nullif(trim(aircraft_icao, ' '), '') as aircraft_icao
from aircrafts
),
dim_aircraft as (
    select md5(aircraft_id) as aircraft_key, * from stg_aircrafts
    union all
    select '6bb61e3b7bce0931da574d19d1d82c88', '-1', 'Unknown Aircraft', null, null
)
select * from dim_aircraft
