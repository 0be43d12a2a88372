with customer_rows as (
    select distinct extract_ts, customer_id,
           nullif(trim(customer_first_name, ' '), '') as customer_first_name,
           nullif(trim(customer_family_name, ' '), '') as customer_family_name,
           nullif(trim(customer_gender, ' '), '') as customer_gender,
           nullif(trim(customer_country, ' '), '') as customer_country,
           customer_birth_date,
           customer_phone_number
    from customer_extracts
),
customer_runs as (
    select extract_ts, lag(extract_ts) over (order by extract_ts) as prev_ts
    from (select distinct extract_ts from customer_extracts)
),
customer_ids as (
    select 'customer_extracts' as table_name, r.extract_ts,
           (select count(*) from customer_rows x where x.extract_ts = r.extract_ts) as ids,
           (select count(*) from customer_rows x where x.extract_ts = r.extract_ts
              and x.customer_id not in (select q.customer_id from customer_rows q where q.extract_ts = r.prev_ts)) as added_ids,
           (select count(*) from customer_rows q where q.extract_ts = r.prev_ts
              and q.customer_id not in (select x.customer_id from customer_rows x where x.extract_ts = r.extract_ts)) as removed_ids
    from customer_runs r
),
customer_values as (
    select 'customer_extracts' as table_name, r.extract_ts, 'customer_first_name' as column_name,
           (select count(*) from customer_rows x where x.extract_ts = r.extract_ts and x.customer_first_name is null) as null_values,
           (select count(*) from customer_rows x join customer_rows q on q.customer_id = x.customer_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.customer_first_name is distinct from q.customer_first_name) as changed_values
    from customer_runs r
    union all
    select 'customer_extracts' as table_name, r.extract_ts, 'customer_family_name' as column_name,
           (select count(*) from customer_rows x where x.extract_ts = r.extract_ts and x.customer_family_name is null) as null_values,
           (select count(*) from customer_rows x join customer_rows q on q.customer_id = x.customer_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.customer_family_name is distinct from q.customer_family_name) as changed_values
    from customer_runs r
    union all
    select 'customer_extracts' as table_name, r.extract_ts, 'customer_gender' as column_name,
           (select count(*) from customer_rows x where x.extract_ts = r.extract_ts and x.customer_gender is null) as null_values,
           (select count(*) from customer_rows x join customer_rows q on q.customer_id = x.customer_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.customer_gender is distinct from q.customer_gender) as changed_values
    from customer_runs r
    union all
    select 'customer_extracts' as table_name, r.extract_ts, 'customer_country' as column_name,
           (select count(*) from customer_rows x where x.extract_ts = r.extract_ts and x.customer_country is null) as null_values,
           (select count(*) from customer_rows x join customer_rows q on q.customer_id = x.customer_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.customer_country is distinct from q.customer_country) as changed_values
    from customer_runs r
    union all
    select 'customer_extracts' as table_name, r.extract_ts, 'customer_birth_date' as column_name,
           (select count(*) from customer_rows x where x.extract_ts = r.extract_ts and x.customer_birth_date is null) as null_values,
           (select count(*) from customer_rows x join customer_rows q on q.customer_id = x.customer_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.customer_birth_date is distinct from q.customer_birth_date) as changed_values
    from customer_runs r
    union all
    select 'customer_extracts' as table_name, r.extract_ts, 'customer_phone_number' as column_name,
           (select count(*) from customer_rows x where x.extract_ts = r.extract_ts and x.customer_phone_number is null) as null_values,
           (select count(*) from customer_rows x join customer_rows q on q.customer_id = x.customer_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.customer_phone_number is distinct from q.customer_phone_number) as changed_values
    from customer_runs r
),
hotel_rows as (
    select distinct extract_ts, hotel_id,
           nullif(trim(hotel_name, ' '), '') as hotel_name,
           nullif(trim(hotel_address, ' '), '') as hotel_address,
           nullif(trim(city, ' '), '') as city,
           nullif(trim(country, ' '), '') as country,
           hotel_score
    from hotel_extracts
),
hotel_runs as (
    select extract_ts, lag(extract_ts) over (order by extract_ts) as prev_ts
    from (select distinct extract_ts from hotel_extracts)
),
hotel_ids as (
    select 'hotel_extracts' as table_name, r.extract_ts,
           (select count(*) from hotel_rows x where x.extract_ts = r.extract_ts) as ids,
           (select count(*) from hotel_rows x where x.extract_ts = r.extract_ts
              and x.hotel_id not in (select q.hotel_id from hotel_rows q where q.extract_ts = r.prev_ts)) as added_ids,
           (select count(*) from hotel_rows q where q.extract_ts = r.prev_ts
              and q.hotel_id not in (select x.hotel_id from hotel_rows x where x.extract_ts = r.extract_ts)) as removed_ids
    from hotel_runs r
),
hotel_values as (
    select 'hotel_extracts' as table_name, r.extract_ts, 'hotel_name' as column_name,
           (select count(*) from hotel_rows x where x.extract_ts = r.extract_ts and x.hotel_name is null) as null_values,
           (select count(*) from hotel_rows x join hotel_rows q on q.hotel_id = x.hotel_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.hotel_name is distinct from q.hotel_name) as changed_values
    from hotel_runs r
    union all
    select 'hotel_extracts' as table_name, r.extract_ts, 'hotel_address' as column_name,
           (select count(*) from hotel_rows x where x.extract_ts = r.extract_ts and x.hotel_address is null) as null_values,
           (select count(*) from hotel_rows x join hotel_rows q on q.hotel_id = x.hotel_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.hotel_address is distinct from q.hotel_address) as changed_values
    from hotel_runs r
    union all
    select 'hotel_extracts' as table_name, r.extract_ts, 'city' as column_name,
           (select count(*) from hotel_rows x where x.extract_ts = r.extract_ts and x.city is null) as null_values,
           (select count(*) from hotel_rows x join hotel_rows q on q.hotel_id = x.hotel_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.city is distinct from q.city) as changed_values
    from hotel_runs r
    union all
    select 'hotel_extracts' as table_name, r.extract_ts, 'country' as column_name,
           (select count(*) from hotel_rows x where x.extract_ts = r.extract_ts and x.country is null) as null_values,
           (select count(*) from hotel_rows x join hotel_rows q on q.hotel_id = x.hotel_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.country is distinct from q.country) as changed_values
    from hotel_runs r
    union all
    select 'hotel_extracts' as table_name, r.extract_ts, 'hotel_score' as column_name,
           (select count(*) from hotel_rows x where x.extract_ts = r.extract_ts and x.hotel_score is null) as null_values,
           (select count(*) from hotel_rows x join hotel_rows q on q.hotel_id = x.hotel_id and q.extract_ts = r.prev_ts
            where x.extract_ts = r.extract_ts and x.hotel_score is distinct from q.hotel_score) as changed_values
    from hotel_runs r
)
select table_name, extract_ts, column_name, ids, added_ids, removed_ids, null_values, changed_values
from customer_ids join customer_values using (table_name, extract_ts)
union all
select table_name, extract_ts, column_name, ids, added_ids, removed_ids, null_values, changed_values
from hotel_ids join hotel_values using (table_name, extract_ts)
