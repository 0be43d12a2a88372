with changes as (
    select * from flight_booking_changes
    qualify row_number() over (partition by change_id order by changed_at) = 1
),
checked as (
    select *,
           case when op is null then 'null_op'
                when op not in ('I', 'U', 'D') then 'unknown_op'
                when trip_id is null or flight_number is null or seat_number is null then 'null_key'
           end as reason
    from changes
),
winners as (
    select * from checked
    where reason is null
    qualify row_number() over (partition by trip_id, flight_number, seat_number
                               order by changed_at desc, change_id desc) = 1
),
merged as (
    select f.* from flight_bookings f
    where not exists (
        select 1 from winners w
        where w.trip_id = f.trip_id and w.flight_number = f.flight_number and w.seat_number = f.seat_number
    )
    union all
    select trip_id, customer_id, flight_number, airline_id, aircraft_id, airport_src, airport_dst,
           departure_time, departure_date, flight_duration, travel_class, seat_number, price
    from winners where op <> 'D'
),
fct_daily_booking_summary as (
    select cast(strftime(departure_date, '%Y%m%d') as integer) as date_key, md5('flight') as service_type_key,
           cast(count(*) as integer) as total_bookings,
           cast(sum(coalesce(price, 0)) as decimal(18,2)) as total_booking_amount
    from merged
    group by 1
    union all
    select cast(strftime(check_in_date, '%Y%m%d') as integer), md5('hotel'),
           cast(count(*) as integer), cast(sum(coalesce(price, 0)) as decimal(18,2))
    from hotel_bookings
    group by 1
)
select * from fct_daily_booking_summary
