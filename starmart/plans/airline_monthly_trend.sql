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
),
stg_airlines as (
select airline_id, nullif(trim(airline_name, ' '), '') as airline_name, nullif(trim(country, ' '), '') as country, nullif(trim(airline_iata, ' '), '') as airline_iata,
       nullif(trim(airline_icao, ' '), '') as airline_icao, nullif(trim(alias, ' '), '') as alias
from airlines
),
dim_airline as (
    select md5(cast(airline_id as varchar)) as airline_key, * from stg_airlines
    union all
    select '6bb61e3b7bce0931da574d19d1d82c88', -1, 'Unknown Airline', null, null, null, null
),
stg_aircrafts as (
select nullif(trim(aircraft_id, ' '), '') as aircraft_id, nullif(trim(aircraft_name, ' '), '') as aircraft_name, nullif(trim(aircraft_iata, ' '), '') as aircraft_iata, nullif(trim(aircraft_icao, ' '), '') as aircraft_icao
from aircrafts
),
dim_aircraft as (
    select md5(aircraft_id) as aircraft_key, * from stg_aircrafts
    union all
    select '6bb61e3b7bce0931da574d19d1d82c88', '-1', 'Unknown Aircraft', null, null
),
stg_airports as (
select airport_id, nullif(trim(airport_name, ' '), '') as airport_name, nullif(trim(city, ' '), '') as city, latitude, longitude
from airports
),
dim_airport as (
    select md5(cast(airport_id as varchar)) as airport_key, * from stg_airports
    union all
    select '6bb61e3b7bce0931da574d19d1d82c88', -1, 'Unknown Airport', null, null, null
),
fct_flight_booking as (
    select md5(coalesce(cast(s.trip_id as varchar), '') || '|' || coalesce(s.flight_number, '') || '|' || coalesce(s.seat_number, '')) as flight_booking_line_key,
           coalesce(c.customer_key, '298611ba9b2245de38ded931dcfbca5d') as customer_key,
           coalesce(a.airline_key, '6bb61e3b7bce0931da574d19d1d82c88') as airline_key,
           coalesce(ac.aircraft_key, '6bb61e3b7bce0931da574d19d1d82c88') as aircraft_key,
           coalesce(ps.airport_key, '6bb61e3b7bce0931da574d19d1d82c88') as airport_src_key,
           coalesce(pd.airport_key, '6bb61e3b7bce0931da574d19d1d82c88') as airport_dst_key,
           cast(strftime(s.departure_date, '%Y%m%d') as integer) as departure_date_key,
           s.trip_id, s.customer_id, s.flight_number, s.seat_number, s.travel_class,
           s.departure_time, s.departure_date, s.flight_duration,
           cast(coalesce(s.price, 0) as decimal(18,2)) as booking_amount,
           cast(1 as integer) as booking_count
    from stg_flight_bookings s
    left join (select customer_id, max(customer_key) as customer_key from dim_customer where is_current group by customer_id) c
        on s.customer_id = c.customer_id
    left join (select distinct airline_id, airline_key from dim_airline) a on s.airline_id = a.airline_id
    left join (select distinct aircraft_id, aircraft_key from dim_aircraft) ac on s.aircraft_id = ac.aircraft_id
    left join (select distinct airport_id, airport_key from dim_airport) ps on s.airport_src = ps.airport_id
    left join (select distinct airport_id, airport_key from dim_airport) pd on s.airport_dst = pd.airport_id
),
all_dates as (
    select departure_date as full_date from flight_bookings where departure_date is not null
    union
    select check_in_date from hotel_bookings where check_in_date is not null
    union
    select check_out_date from hotel_bookings where check_out_date is not null
),
dim_date as (
    select cast(strftime(full_date, '%Y%m%d') as integer) as date_key,
           full_date,
           cast(day(full_date) as integer) as day,
           cast(month(full_date) as integer) as month,
           strftime(full_date, '%B') as month_name,
           cast(quarter(full_date) as integer) as quarter,
           cast(year(full_date) as integer) as year,
           cast(weekofyear(full_date) as integer) as week_of_year,
           strftime(full_date, '%A') as day_of_week,
           isodow(full_date) in (6, 7) as is_weekend,
           strftime(full_date, '%Y-%m') as year_month
    from all_dates
)
select a.airline_name, d.year_month,
       count(*) as total_bookings,
       cast(sum(f.booking_amount) as decimal(18,2)) as total_booking_amount
from fct_flight_booking f
join dim_airline a on a.airline_key = f.airline_key
join dim_date d on d.date_key = f.departure_date_key
group by 1, 2
