with stg_flight_bookings as (
select trip_id, customer_id, nullif(trim(flight_number, ' '), '') as flight_number, airline_id, nullif(trim(aircraft_id, ' '), '') as aircraft_id,
       airport_src, airport_dst, departure_time, departure_date, nullif(trim(flight_duration, ' '), '') as flight_duration,
       nullif(trim(travel_class, ' '), '') as travel_class, nullif(trim(seat_number, ' '), '') as seat_number, cast(price as decimal(18,2)) as price
from flight_bookings
),
customer_rows as (
    select distinct extract_ts,
           customer_id,
           nullif(trim(customer_first_name, ' '), '') as customer_first_name,
           nullif(trim(customer_family_name, ' '), '') as customer_family_name,
           nullif(trim(customer_gender, ' '), '') as customer_gender,
           customer_birth_date,
           nullif(trim(customer_country, ' '), '') as customer_country,
           customer_phone_number
    from customer_extracts
),
customer_runs as (
    select extract_ts,
           lag(extract_ts) over (order by extract_ts) as prev_ts,
           lead(extract_ts) over (order by extract_ts) as next_ts
    from (select distinct extract_ts from customer_extracts)
),
customer_starts as (
    select x.*, r.next_ts,
           case when q.customer_id is null then 1 when x.customer_country is distinct from q.customer_country or x.customer_phone_number is distinct from q.customer_phone_number then 1 else 0 end as is_start
    from customer_rows x
    join customer_runs r using (extract_ts)
    left join customer_rows q on q.customer_id = x.customer_id and q.extract_ts = r.prev_ts
),
customer_grouped as (
    select *, sum(is_start) over (partition by customer_id order by extract_ts rows unbounded preceding) as grp
    from customer_starts
),
customer_spans as (
    select v.customer_id, v.grp, v.valid_from, r.next_ts as valid_to
    from (
        select customer_id, grp, min(extract_ts) as valid_from, max(extract_ts) as last_ts
        from customer_grouped
        group by customer_id, grp
    ) v
    join customer_runs r on r.extract_ts = v.last_ts
),
snap_customer as (
    select g.customer_id, g.customer_first_name, g.customer_family_name, g.customer_gender, g.customer_birth_date, g.customer_country, g.customer_phone_number, cast(s.valid_from as timestamp) as valid_from, cast(s.valid_to as timestamp) as valid_to
    from customer_spans s
    join customer_grouped g on g.customer_id = s.customer_id and g.grp = s.grp and g.extract_ts = s.valid_from
),
dim_customer as (
    select md5(cast(customer_id as varchar) || '|' || coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S'), '')) as customer_key,
           customer_id, customer_first_name, customer_family_name, customer_gender, customer_birth_date, customer_country, customer_phone_number, valid_from, valid_to, valid_to is null as is_current
    from snap_customer
    union all
    select '298611ba9b2245de38ded931dcfbca5d', -1, 'Unknown', null, null, null, null, null, timestamp '1900-01-01 00:00:00', null, true
)
select md5(coalesce(cast(s.trip_id as varchar), '') || '|' || coalesce(s.flight_number, '') || '|' || coalesce(s.seat_number, '')) as flight_booking_line_key,
       s.trip_id, s.customer_id, s.departure_date,
       coalesce(c.customer_key, '298611ba9b2245de38ded931dcfbca5d') as customer_key
from stg_flight_bookings s
left join dim_customer c
    on c.customer_id = s.customer_id
   and c.valid_from <= cast(s.departure_date as timestamp)
   and (c.valid_to is null or cast(s.departure_date as timestamp) < c.valid_to)
