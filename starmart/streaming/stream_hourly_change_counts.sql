select date_trunc('hour', changed_at) as window_start, op, count(distinct change_id) as changes
from flight_booking_changes
where op in ('I', 'U', 'D')
group by 1, 2
