select 'flight_bookings' as table_name, count(*) as row_count, cast(13 as integer) as column_count from flight_bookings
union all
select 'hotel_bookings', count(*), cast(7 as integer) from hotel_bookings
