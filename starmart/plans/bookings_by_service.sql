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
),
dim_service_type as (
    select md5('flight') as service_type_key, 'flight' as service_type_name
    union all
    select md5('hotel'), 'hotel'
)
select t.service_type_name,
       cast(sum(s.total_bookings) as bigint) as total_bookings,
       cast(sum(s.total_booking_amount) as decimal(18,2)) as total_booking_amount
from fct_daily_booking_summary s
join dim_service_type t on t.service_type_key = s.service_type_key
group by 1
order by total_booking_amount desc nulls first
