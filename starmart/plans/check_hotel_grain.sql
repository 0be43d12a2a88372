select trip_id, count(*) as row_count
from hotel_bookings
group by 1
having count(*) > 1
