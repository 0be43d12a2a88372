with changes as (
    select change_id, changed_at from flight_booking_changes
    qualify row_number() over (partition by change_id order by changed_at) = 1
),
scored as (
    select change_id, changed_at,
           epoch(max(changed_at) over (order by change_id rows between unbounded preceding and 1 preceding))
             - epoch(changed_at) as lateness
    from changes
)
select cast(changed_at as date) as change_date,
       count(*) as changes,
       count(*) filter (where lateness > 3600) as late_changes,
       cast(greatest(coalesce(max(lateness), 0), 0) as bigint) as max_lateness_seconds
from scored
group by 1
