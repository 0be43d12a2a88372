with f as (
    select customer_id, count(*) as n, sum(coalesce(price, 0)) as amount
    from flight_bookings where customer_id is not null group by 1
), h as (
    select customer_id, count(*) as n, sum(coalesce(price, 0)) as amount
    from hotel_bookings where customer_id is not null group by 1
)
select coalesce(f.customer_id, h.customer_id) as customer_id,
       cast(coalesce(f.n, 0) as bigint) as flight_bookings,
       cast(coalesce(f.amount, 0) as decimal(18,2)) as flight_amount,
       cast(coalesce(h.n, 0) as bigint) as hotel_bookings,
       cast(coalesce(h.amount, 0) as decimal(18,2)) as hotel_amount
from f full outer join h on f.customer_id = h.customer_id
