with fct_daily_booking_summary as (
    select cast(strftime(departure_date, '%Y%m%d') as integer) as date_key, md5('flight') as service_type_key,
           cast(count(*) as integer) as total_bookings,
           cast(sum(coalesce(price, 0)) as decimal(18,2)) as total_booking_amount
    from flight_bookings
    group by 1
    union all
    select cast(strftime(check_in_date, '%Y%m%d') as integer), md5('hotel'),
           cast(count(*) as integer), cast(sum(coalesce(price, 0)) as decimal(18,2))
    from hotel_bookings
    group by 1
)
select date_key, service_type_key, count(*) as row_count
from fct_daily_booking_summary
group by 1, 2
having count(*) > 1
