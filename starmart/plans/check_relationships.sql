with stg_flight_bookings as (
select trip_id, customer_id, nullif(trim(flight_number, ' '), '') as flight_number, airline_id, nullif(trim(aircraft_id, ' '), '') as aircraft_id,
       airport_src, airport_dst, departure_time, departure_date, nullif(trim(flight_duration, ' '), '') as flight_duration,
       nullif(trim(travel_class, ' '), '') as travel_class, nullif(trim(seat_number, ' '), '') as seat_number, cast(price as decimal(18,2)) as price
from flight_bookings
),
stg_hotel_bookings as (
select trip_id, customer_id, hotel_id, check_in_date, check_out_date,
       cast(price as decimal(18,2)) as price, breakfast_included
from hotel_bookings
),
stg_customers as (
select customer_id, nullif(trim(customer_first_name, ' '), '') as customer_first_name, nullif(trim(customer_family_name, ' '), '') as customer_family_name,
       nullif(trim(customer_gender, ' '), '') as customer_gender, customer_birth_date, nullif(trim(customer_country, ' '), '') as customer_country, customer_phone_number
from customers
),
stg_airlines as (
select airline_id, nullif(trim(airline_name, ' '), '') as airline_name, nullif(trim(country, ' '), '') as country, nullif(trim(airline_iata, ' '), '') as airline_iata,
       nullif(trim(airline_icao, ' '), '') as airline_icao, nullif(trim(alias, ' '), '') as alias
from airlines
),
stg_aircrafts as (
select nullif(trim(aircraft_id, ' '), '') as aircraft_id, nullif(trim(aircraft_name, ' '), '') as aircraft_name, nullif(trim(aircraft_iata, ' '), '') as aircraft_iata, nullif(trim(aircraft_icao, ' '), '') as aircraft_icao
from aircrafts
),
stg_airports as (
select airport_id, nullif(trim(airport_name, ' '), '') as airport_name, nullif(trim(city, ' '), '') as city, latitude, longitude
from airports
),
stg_hotel as (
select hotel_id, nullif(trim(hotel_name, ' '), '') as hotel_name, nullif(trim(hotel_address, ' '), '') as hotel_address, nullif(trim(city, ' '), '') as city, nullif(trim(country, ' '), '') as country, hotel_score
from hotel
)
select 'flight_bookings' as child_table, 'customer_id' as child_column, cast(x.customer_id as varchar) as value, count(*) as occurrences
from stg_flight_bookings x
where x.customer_id is not null and not exists (select 1 from stg_customers y where y.customer_id = x.customer_id)
group by 3
union all
select 'flight_bookings' as child_table, 'airline_id' as child_column, cast(x.airline_id as varchar) as value, count(*) as occurrences
from stg_flight_bookings x
where x.airline_id is not null and not exists (select 1 from stg_airlines y where y.airline_id = x.airline_id)
group by 3
union all
select 'flight_bookings' as child_table, 'aircraft_id' as child_column, cast(x.aircraft_id as varchar) as value, count(*) as occurrences
from stg_flight_bookings x
where x.aircraft_id is not null and not exists (select 1 from stg_aircrafts y where y.aircraft_id = x.aircraft_id)
group by 3
union all
select 'flight_bookings' as child_table, 'airport_src' as child_column, cast(x.airport_src as varchar) as value, count(*) as occurrences
from stg_flight_bookings x
where x.airport_src is not null and not exists (select 1 from stg_airports y where y.airport_id = x.airport_src)
group by 3
union all
select 'flight_bookings' as child_table, 'airport_dst' as child_column, cast(x.airport_dst as varchar) as value, count(*) as occurrences
from stg_flight_bookings x
where x.airport_dst is not null and not exists (select 1 from stg_airports y where y.airport_id = x.airport_dst)
group by 3
union all
select 'hotel_bookings' as child_table, 'customer_id' as child_column, cast(x.customer_id as varchar) as value, count(*) as occurrences
from stg_hotel_bookings x
where x.customer_id is not null and not exists (select 1 from stg_customers y where y.customer_id = x.customer_id)
group by 3
union all
select 'hotel_bookings' as child_table, 'hotel_id' as child_column, cast(x.hotel_id as varchar) as value, count(*) as occurrences
from stg_hotel_bookings x
where x.hotel_id is not null and not exists (select 1 from stg_hotel y where y.hotel_id = x.hotel_id)
group by 3
