select 'customers' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as failures,
       case when count(*) filter (where customer_id is null) = 0 then 'pass' else 'fail' end as status
from customers
union all
select 'airlines' as table_name, 'airline_id' as column_name, count(*) filter (where airline_id is null) as failures,
       case when count(*) filter (where airline_id is null) = 0 then 'pass' else 'fail' end as status
from airlines
union all
select 'aircrafts' as table_name, 'aircraft_id' as column_name, count(*) filter (where aircraft_id is null) as failures,
       case when count(*) filter (where aircraft_id is null) = 0 then 'pass' else 'fail' end as status
from aircrafts
union all
select 'airports' as table_name, 'airport_id' as column_name, count(*) filter (where airport_id is null) as failures,
       case when count(*) filter (where airport_id is null) = 0 then 'pass' else 'fail' end as status
from airports
union all
select 'hotel' as table_name, 'hotel_id' as column_name, count(*) filter (where hotel_id is null) as failures,
       case when count(*) filter (where hotel_id is null) = 0 then 'pass' else 'fail' end as status
from hotel
union all
select 'flight_bookings' as table_name, 'trip_id' as column_name, count(*) filter (where trip_id is null) as failures,
       case when count(*) filter (where trip_id is null) = 0 then 'pass' else 'fail' end as status
from flight_bookings
union all
select 'flight_bookings' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as failures,
       case when count(*) filter (where customer_id is null) = 0 then 'pass' else 'fail' end as status
from flight_bookings
union all
select 'flight_bookings' as table_name, 'flight_number' as column_name, count(*) filter (where flight_number is null) as failures,
       case when count(*) filter (where flight_number is null) = 0 then 'pass' else 'fail' end as status
from flight_bookings
union all
select 'flight_bookings' as table_name, 'seat_number' as column_name, count(*) filter (where seat_number is null) as failures,
       case when count(*) filter (where seat_number is null) = 0 then 'pass' else 'fail' end as status
from flight_bookings
union all
select 'hotel_bookings' as table_name, 'trip_id' as column_name, count(*) filter (where trip_id is null) as failures,
       case when count(*) filter (where trip_id is null) = 0 then 'pass' else 'fail' end as status
from hotel_bookings
union all
select 'hotel_bookings' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as failures,
       case when count(*) filter (where customer_id is null) = 0 then 'pass' else 'fail' end as status
from hotel_bookings
union all
select 'hotel_bookings' as table_name, 'hotel_id' as column_name, count(*) filter (where hotel_id is null) as failures,
       case when count(*) filter (where hotel_id is null) = 0 then 'pass' else 'fail' end as status
from hotel_bookings
