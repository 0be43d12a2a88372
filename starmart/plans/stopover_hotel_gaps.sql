with stops as (
    select trip_id, departure_date as from_date,
           first(airport_dst order by departure_time desc nulls last, airport_dst desc nulls last) as airport_id
    from flight_bookings where departure_date is not null group by all
),
gaps as (
    select trip_id, from_date, lead(from_date) over (partition by trip_id order by from_date) as to_date, airport_id
    from stops
),
nights as (
    select trip_id, from_date, cast(unnest(generate_series(from_date, to_date - 1, interval 1 day)) as date) as night
    from gaps where to_date is not null
),
open as (
    select trip_id, from_date, count(*) as open_nights
    from nights n
    where not exists (
        select 1 from hotel_bookings h
        where h.trip_id = n.trip_id and h.check_in_date <= n.night and h.check_out_date > n.night
    )
    group by all
)
select trip_id, from_date, to_date, airport_id, cast(to_date - from_date as int) as nights,
       cast(coalesce(open_nights, 0) as int) as open_nights
from gaps left join open using (trip_id, from_date)
where to_date is not null
