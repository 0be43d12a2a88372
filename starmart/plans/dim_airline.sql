with stg_airlines as (
select airline_id, nullif(trim(airline_name, ' '), '') as airline_name, nullif(trim(country, ' '), '') as country, nullif(trim(airline_iata, ' '), '') as airline_iata,
       nullif(trim(airline_icao, ' '), '') as airline_icao, nullif(trim(alias, ' '), '') as alias
from airlines
),
dim_airline as (
    select md5(cast(airline_id as varchar)) as airline_key, * from stg_airlines
    union all
    select '6bb61e3b7bce0931da574d19d1d82c88', -1, 'Unknown Airline', null, null, null, null
)
select * from dim_airline
