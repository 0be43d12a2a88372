with stg_flight_bookings as (
select trip_id, customer_id, nullif(trim(flight_number, ' '), '') as flight_number, airline_id, nullif(trim(aircraft_id, ' '), '') as aircraft_id,
       airport_src, airport_dst, departure_time, departure_date, nullif(trim(flight_duration, ' '), '') as flight_duration,
       nullif(trim(travel_class, ' '), '') as travel_class, nullif(trim(seat_number, ' '), '') as seat_number, cast(price as decimal(18,2)) as price
from flight_bookings
)
select travel_class, count(*) as occurrences
from stg_flight_bookings
where travel_class is not null and travel_class not in ('economy', 'business', 'first')
group by 1
