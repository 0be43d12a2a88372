select trip_id, nullif(trim(flight_number, ' '), '') as flight_number,
       nullif(trim(seat_number, ' '), '') as seat_number, count(*) as row_count
from flight_bookings
group by 1, 2, 3
having count(*) > 1
