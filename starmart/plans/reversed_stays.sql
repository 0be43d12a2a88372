select trip_id, check_in_date, check_out_date,
       cast(check_out_date - check_in_date as integer) as nights
from hotel_bookings
where check_in_date is not null and check_out_date is not null and check_out_date < check_in_date
