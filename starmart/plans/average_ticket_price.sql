with stg_flight_bookings as (
select trip_id, customer_id, nullif(trim(flight_number, ' '), '') as flight_number, airline_id, nullif(trim(aircraft_id, ' '), '') as aircraft_id,
       airport_src, airport_dst, departure_time, departure_date, nullif(trim(flight_duration, ' '), '') as flight_duration,
       nullif(trim(travel_class, ' '), '') as travel_class, nullif(trim(seat_number, ' '), '') as seat_number, cast(price as decimal(18,2)) as price
from flight_bookings
)
select strftime(departure_date, '%Y-%m') as year_month,
       count(*) as priced_bookings,
       avg(cast(price as double)) as avg_price
from stg_flight_bookings
where price is not null and departure_date is not null
group by 1
