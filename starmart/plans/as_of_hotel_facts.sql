with stg_hotel_bookings as (
select trip_id, customer_id, hotel_id, check_in_date, check_out_date,
       cast(price as decimal(18,2)) as price, breakfast_included
from hotel_bookings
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
),
hotel_rows as (
    select distinct extract_ts,
           hotel_id,
           nullif(trim(hotel_name, ' '), '') as hotel_name,
           nullif(trim(hotel_address, ' '), '') as hotel_address,
           nullif(trim(city, ' '), '') as city,
           nullif(trim(country, ' '), '') as country,
           hotel_score
    from hotel_extracts
),
hotel_runs as (
    select extract_ts,
           lag(extract_ts) over (order by extract_ts) as prev_ts,
           lead(extract_ts) over (order by extract_ts) as next_ts
    from (select distinct extract_ts from hotel_extracts)
),
hotel_starts as (
    select x.*, r.next_ts,
           case when q.hotel_id is null then 1 when x.hotel_name is distinct from q.hotel_name or x.hotel_address is distinct from q.hotel_address or x.city is distinct from q.city or x.country is distinct from q.country or x.hotel_score is distinct from q.hotel_score then 1 else 0 end as is_start
    from hotel_rows x
    join hotel_runs r using (extract_ts)
    left join hotel_rows q on q.hotel_id = x.hotel_id and q.extract_ts = r.prev_ts
),
hotel_grouped as (
    select *, sum(is_start) over (partition by hotel_id order by extract_ts rows unbounded preceding) as grp
    from hotel_starts
),
hotel_spans as (
    select v.hotel_id, v.grp, v.valid_from, r.next_ts as valid_to
    from (
        select hotel_id, grp, min(extract_ts) as valid_from, max(extract_ts) as last_ts
        from hotel_grouped
        group by hotel_id, grp
    ) v
    join hotel_runs r on r.extract_ts = v.last_ts
),
snap_hotel as (
    select g.hotel_id, g.hotel_name, g.hotel_address, g.city, g.country, g.hotel_score, cast(s.valid_from as timestamp) as valid_from, cast(s.valid_to as timestamp) as valid_to
    from hotel_spans s
    join hotel_grouped g on g.hotel_id = s.hotel_id and g.grp = s.grp and g.extract_ts = s.valid_from
),
dim_hotel as (
    select md5(cast(hotel_id as varchar) || '|' || coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S'), '')) as hotel_key,
           hotel_id, hotel_name, hotel_address, city, country, hotel_score, valid_from, valid_to, valid_to is null as is_current
    from snap_hotel
    union all
    select '298611ba9b2245de38ded931dcfbca5d', -1, 'Unknown Hotel', null, null, null, null, timestamp '1900-01-01 00:00:00', null, true
)
select md5(coalesce(cast(s.trip_id as varchar), '')) as hotel_booking_key,
       s.trip_id, s.customer_id, s.hotel_id, s.check_in_date,
       coalesce(c.customer_key, '298611ba9b2245de38ded931dcfbca5d') as customer_key,
       coalesce(h.hotel_key, '298611ba9b2245de38ded931dcfbca5d') as hotel_key
from stg_hotel_bookings s
left join dim_customer c
    on c.customer_id = s.customer_id
   and c.valid_from <= cast(s.check_in_date as timestamp)
   and (c.valid_to is null or cast(s.check_in_date as timestamp) < c.valid_to)
left join dim_hotel h
    on h.hotel_id = s.hotel_id
   and h.valid_from <= cast(s.check_in_date as timestamp)
   and (h.valid_to is null or cast(s.check_in_date as timestamp) < h.valid_to)
