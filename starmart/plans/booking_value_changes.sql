with changes as (
    select * from flight_booking_changes
    qualify row_number() over (partition by change_id order by changed_at) = 1
),
valid as (
    select *, op <> 'D' as stays from changes
    where op in ('I', 'U', 'D') and trip_id is not null and flight_number is not null and seat_number is not null
),
base as (
    select trip_id, flight_number, seat_number, count(*) as lines, sum(coalesce(price, 0)) as amount
    from flight_bookings group by all
),
steps as (
    select changed_at, op, if(stays, coalesce(v.price, 0), 0) as after_amount,
           lag(cast(stays as int)) over line as lag_lines, lag(if(stays, coalesce(v.price, 0), 0)) over line as lag_amount,
           row_number() over line as step, coalesce(b.lines, 0) as base_lines, coalesce(b.amount, 0) as base_amount
    from valid v left join base b using (trip_id, flight_number, seat_number)
    window line as (partition by trip_id, flight_number, seat_number order by changed_at, change_id)
),
effects as (
    select strftime(changed_at, '%Y-%m') as year_month, op, after_amount,
           if(step = 1, base_lines, lag_lines) as before_lines, if(step = 1, base_amount, lag_amount) as before_amount
    from steps
),
months as (
    select year_month,
           count(*) filter (op <> 'D' and before_lines = 0) as new_lines,
           coalesce(sum(after_amount) filter (op <> 'D' and before_lines = 0), 0) as new_amount,
           coalesce(sum(before_lines) filter (op = 'D'), 0) as cancelled_lines,
           coalesce(sum(before_amount) filter (op = 'D'), 0) as cancelled_amount,
           coalesce(sum(after_amount - before_amount) filter (op <> 'D' and before_lines > 0), 0) as changed_amount
    from effects group by 1
)
select year_month, new_lines, cast(new_amount as decimal(18, 2)) as new_amount,
       cast(cancelled_lines as bigint) as cancelled_lines, cast(cancelled_amount as decimal(18, 2)) as cancelled_amount,
       cast(changed_amount as decimal(18, 2)) as changed_amount,
       cast((select coalesce(sum(price), 0) from flight_bookings)
            + sum(new_amount - cancelled_amount + changed_amount) over (order by year_month) as decimal(18, 2)) as end_amount
from months
