select 'airlines' as table_name, 'primary_key' as constraint_type, 'airline_id' as columns,
       cast(coalesce(sum(n), 0) as bigint) as violations
from (select count(*) as n from airlines group by airline_id having count(*) > 1)
union all
select 'aircrafts' as table_name, 'primary_key' as constraint_type, 'aircraft_id' as columns,
       cast(coalesce(sum(n), 0) as bigint) as violations
from (select count(*) as n from aircrafts group by aircraft_id having count(*) > 1)
union all
select 'airports' as table_name, 'primary_key' as constraint_type, 'airport_id' as columns,
       cast(coalesce(sum(n), 0) as bigint) as violations
from (select count(*) as n from airports group by airport_id having count(*) > 1)
union all
select 'customers' as table_name, 'primary_key' as constraint_type, 'customer_id' as columns,
       cast(coalesce(sum(n), 0) as bigint) as violations
from (select count(*) as n from customers group by customer_id having count(*) > 1)
union all
select 'hotel' as table_name, 'primary_key' as constraint_type, 'hotel_id' as columns,
       cast(coalesce(sum(n), 0) as bigint) as violations
from (select count(*) as n from hotel group by hotel_id having count(*) > 1)
union all
select 'flight_bookings' as table_name, 'primary_key' as constraint_type, 'trip_id,flight_number,seat_number' as columns,
       cast(coalesce(sum(n), 0) as bigint) as violations
from (select count(*) as n from flight_bookings group by trip_id, flight_number, seat_number having count(*) > 1)
union all
select 'hotel_bookings' as table_name, 'primary_key' as constraint_type, 'trip_id' as columns,
       cast(coalesce(sum(n), 0) as bigint) as violations
from (select count(*) as n from hotel_bookings group by trip_id having count(*) > 1)
union all
select 'flight_bookings', 'foreign_key', 'customer_id', count(*)
from flight_bookings x where x.customer_id is not null and not exists (select 1 from customers y where y.customer_id = x.customer_id)
union all
select 'flight_bookings', 'foreign_key', 'airline_id', count(*)
from flight_bookings x where x.airline_id is not null and not exists (select 1 from airlines y where y.airline_id = x.airline_id)
union all
select 'flight_bookings', 'foreign_key', 'aircraft_id', count(*)
from flight_bookings x where x.aircraft_id is not null and not exists (select 1 from aircrafts y where y.aircraft_id = x.aircraft_id)
union all
select 'flight_bookings', 'foreign_key', 'airport_src', count(*)
from flight_bookings x where x.airport_src is not null and not exists (select 1 from airports y where y.airport_id = x.airport_src)
union all
select 'flight_bookings', 'foreign_key', 'airport_dst', count(*)
from flight_bookings x where x.airport_dst is not null and not exists (select 1 from airports y where y.airport_id = x.airport_dst)
union all
select 'hotel_bookings', 'foreign_key', 'customer_id', count(*)
from hotel_bookings x where x.customer_id is not null and not exists (select 1 from customers y where y.customer_id = x.customer_id)
union all
select 'hotel_bookings', 'foreign_key', 'hotel_id', count(*)
from hotel_bookings x where x.hotel_id is not null and not exists (select 1 from hotel y where y.hotel_id = x.hotel_id)
union all
select 'airlines', 'not_null', 'airline_id', count(*) filter (where airline_id is null) from airlines
union all
select 'aircrafts', 'not_null', 'aircraft_id', count(*) filter (where aircraft_id is null) from aircrafts
union all
select 'airports', 'not_null', 'airport_id', count(*) filter (where airport_id is null) from airports
union all
select 'customers', 'not_null', 'customer_id', count(*) filter (where customer_id is null) from customers
union all
select 'hotel', 'not_null', 'hotel_id', count(*) filter (where hotel_id is null) from hotel
union all
select 'flight_bookings', 'not_null', 'trip_id', count(*) filter (where trip_id is null) from flight_bookings
union all
select 'flight_bookings', 'not_null', 'flight_number', count(*) filter (where flight_number is null) from flight_bookings
union all
select 'flight_bookings', 'not_null', 'seat_number', count(*) filter (where seat_number is null) from flight_bookings
union all
select 'hotel_bookings', 'not_null', 'trip_id', count(*) filter (where trip_id is null) from hotel_bookings
union all
select 'flight_bookings', 'max_length', 'flight_number', count(*) filter (where length(flight_number) > 32) from flight_bookings
union all
select 'flight_bookings', 'max_length', 'aircraft_id', count(*) filter (where length(aircraft_id) > 32) from flight_bookings
union all
select 'flight_bookings', 'max_length', 'flight_duration', count(*) filter (where length(flight_duration) > 32) from flight_bookings
union all
select 'flight_bookings', 'max_length', 'travel_class', count(*) filter (where length(travel_class) > 32) from flight_bookings
union all
select 'flight_bookings', 'max_length', 'seat_number', count(*) filter (where length(seat_number) > 32) from flight_bookings
