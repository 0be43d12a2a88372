select 'customers' as table_name, 'customer_id' as column_name, cast(customer_id as varchar) as value, count(*) as occurrences
from customers where customer_id is not null group by 3 having count(*) > 1
union all
select 'airlines' as table_name, 'airline_id' as column_name, cast(airline_id as varchar) as value, count(*) as occurrences
from airlines where airline_id is not null group by 3 having count(*) > 1
union all
select 'aircrafts' as table_name, 'aircraft_id' as column_name, cast(aircraft_id as varchar) as value, count(*) as occurrences
from aircrafts where aircraft_id is not null group by 3 having count(*) > 1
union all
select 'airports' as table_name, 'airport_id' as column_name, cast(airport_id as varchar) as value, count(*) as occurrences
from airports where airport_id is not null group by 3 having count(*) > 1
union all
select 'hotel' as table_name, 'hotel_id' as column_name, cast(hotel_id as varchar) as value, count(*) as occurrences
from hotel where hotel_id is not null group by 3 having count(*) > 1
union all
select 'hotel_bookings' as table_name, 'trip_id' as column_name, cast(trip_id as varchar) as value, count(*) as occurrences
from hotel_bookings where trip_id is not null group by 3 having count(*) > 1
