select 'flight_bookings' as table_name, count(*) as rows_appended from flight_bookings
