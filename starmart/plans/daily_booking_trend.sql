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
all_dates as (
    select departure_date as full_date from flight_bookings where departure_date is not null
    union
    select check_in_date from hotel_bookings where check_in_date is not null
    union
    select check_out_date from hotel_bookings where check_out_date is not null
),
dim_date as (
    select cast(strftime(full_date, '%Y%m%d') as integer) as date_key,
           full_date,
           cast(day(full_date) as integer) as day,
           cast(month(full_date) as integer) as month,
           strftime(full_date, '%B') as month_name,
           cast(quarter(full_date) as integer) as quarter,
           cast(year(full_date) as integer) as year,
           cast(weekofyear(full_date) as integer) as week_of_year,
           strftime(full_date, '%A') as day_of_week,
           isodow(full_date) in (6, 7) as is_weekend,
           strftime(full_date, '%Y-%m') as year_month
    from all_dates
),
dim_service_type as (
    select md5('flight') as service_type_key, 'flight' as service_type_name
    union all
    select md5('hotel'), 'hotel'
)
select d.full_date, t.service_type_name, s.total_bookings, s.total_booking_amount
from fct_daily_booking_summary s
join dim_date d on d.date_key = s.date_key
join dim_service_type t on t.service_type_key = s.service_type_key
order by d.full_date, t.service_type_name
