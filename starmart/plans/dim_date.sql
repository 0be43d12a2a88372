with all_dates as (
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
)
select * from dim_date
