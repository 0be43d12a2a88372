with nights as (
    select hotel_id,
           coalesce(price, 0) / (check_out_date - check_in_date) as amount,
           unnest(range(check_in_date, check_out_date, interval 1 day)) as night
    from hotel_bookings
    where check_out_date > check_in_date
)
select hotel_id, cast(night as date) as night_date, count(*) as occupied_stays, sum(amount) as night_amount
from nights
group by all
