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
)
, f as (
    select trip_id, min(customer_id) as c, count(*) as lines, count(distinct flight_number) as flights,
           count(distinct seat_number) as seats, sum(coalesce(price, 0)) as amount,
           min(departure_date) as first_d, max(departure_date) as last_d
    from stg_flight_bookings where trip_id is not null group by 1
), h as (
    select trip_id, min(customer_id) as c, count(*) as stays, sum(coalesce(price, 0)) as amount,
           min(check_in_date) as first_d, max(check_out_date) as last_d
    from stg_hotel_bookings where trip_id is not null group by 1
)
select coalesce(f.trip_id, h.trip_id) as trip_id,
       case when f.c is null then h.c when h.c is null then f.c else least(f.c, h.c) end as customer_id,
       cast(coalesce(f.lines, 0) as bigint) as flight_lines,
       cast(coalesce(f.flights, 0) as bigint) as flights,
       cast(coalesce(f.seats, 0) as bigint) as seats,
       cast(coalesce(h.stays, 0) as bigint) as stays,
       cast(coalesce(f.amount, 0) as decimal(18,2)) as flight_amount,
       cast(coalesce(h.amount, 0) as decimal(18,2)) as hotel_amount,
       cast(coalesce(f.amount, 0) + coalesce(h.amount, 0) as decimal(18,2)) as total_amount,
       case when f.first_d is null then h.first_d when h.first_d is null then f.first_d else least(f.first_d, h.first_d) end as first_service_date,
       case when f.last_d is null then h.last_d when h.last_d is null then f.last_d else greatest(f.last_d, h.last_d) end as last_service_date,
       coalesce(f.lines, 0) > 0 and coalesce(h.stays, 0) > 0 as has_flights_and_stays
from f full outer join h on f.trip_id = h.trip_id
