select trip_id, customer_id, hotel_id, check_in_date, check_out_date,
       cast(price as decimal(18,2)) as price, breakfast_included
from hotel_bookings
