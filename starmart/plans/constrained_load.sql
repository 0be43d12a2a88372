with flights as (
  select f.*,
         case when greatest(length(flight_number), length(aircraft_id), length(flight_duration), length(travel_class), length(seat_number)) > 32 then 'too_long'
              when customer_id not in (select customer_id from customers where customer_id is not null) then 'unknown_customer_id'
              when airline_id not in (select airline_id from airlines where airline_id is not null) then 'unknown_airline_id'
              when aircraft_id not in (select aircraft_id from aircrafts where aircraft_id is not null) then 'unknown_aircraft_id'
              when airport_src not in (select airport_id from airports where airport_id is not null) then 'unknown_airport_src'
              when airport_dst not in (select airport_id from airports where airport_id is not null) then 'unknown_airport_dst'
         end as reason
  from flight_bookings f
),
hotels as (
  select h.*,
         case when customer_id not in (select customer_id from customers where customer_id is not null) then 'unknown_customer_id'
              when hotel_id not in (select hotel_id from hotel where hotel_id is not null) then 'unknown_hotel_id'
         end as reason
  from hotel_bookings h
),
flight_keys as (
  select trip_id, flight_number, seat_number, count(*) as n, count(distinct f) as variants
  from flights f where reason is null group by all
),
hotel_keys as (
  select trip_id, count(*) as n, count(distinct h) as variants
  from hotels h where reason is null group by all
)
select 'flight_bookings' as table_name, trip_id, flight_number, seat_number, reason, count(*) as rejected_rows
from flights where reason is not null group by all
union all
select 'flight_bookings', trip_id, flight_number, seat_number,
       if(variants = 1, 'copy', 'conflicting_key'), if(variants = 1, n - 1, n)
from flight_keys where n > 1
union all
select 'hotel_bookings', trip_id, null, null, reason, count(*)
from hotels where reason is not null group by all
union all
select 'hotel_bookings', trip_id, null, null,
       if(variants = 1, 'copy', 'conflicting_key'), if(variants = 1, n - 1, n)
from hotel_keys where n > 1
