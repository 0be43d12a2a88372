select 'airlines' as table_name, count(*) as row_count, 'success' as status from airlines
union all
select 'aircrafts' as table_name, count(*) as row_count, 'success' as status from aircrafts
union all
select 'airports' as table_name, count(*) as row_count, 'success' as status from airports
union all
select 'customers' as table_name, count(*) as row_count, 'success' as status from customers
union all
select 'hotel' as table_name, count(*) as row_count, 'success' as status from hotel
union all
select 'flight_bookings' as table_name, count(*) as row_count, 'success' as status from flight_bookings
union all
select 'hotel_bookings' as table_name, count(*) as row_count, 'success' as status from hotel_bookings
