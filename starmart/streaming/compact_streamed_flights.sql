with changes as (
    select * from flight_booking_changes
    qualify row_number() over (partition by change_id order by changed_at) = 1
)
select * from changes
where op in ('I', 'U', 'D') and trip_id is not null and flight_number is not null and seat_number is not null
qualify row_number() over (partition by trip_id, flight_number, seat_number
                           order by changed_at desc, change_id desc) = 1
