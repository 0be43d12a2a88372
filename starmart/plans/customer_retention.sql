with active as (
    select customer_id, date_trunc('month', departure_date) as month from flight_bookings
    union
    select customer_id, date_trunc('month', check_in_date) from hotel_bookings
),
dated as (select * from active where customer_id is not null and month is not null),
cohorts as (select customer_id, min(month) as first_month from dated group by customer_id),
sizes as (select first_month, count(*) as cohort_customers from cohorts group by first_month)
select strftime(first_month, '%Y-%m') as cohort_month,
       datediff('month', first_month, month) as months_after,
       any_value(cohort_customers) as cohort_customers,
       count(*) as active_customers,
       count(*) / any_value(cohort_customers) as retention
from dated join cohorts using (customer_id) join sizes using (first_month)
group by first_month, month
