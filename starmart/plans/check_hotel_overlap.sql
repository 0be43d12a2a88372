with hotel_rows as (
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
select hotel_id, valid_from, valid_to, next_valid_from
from (
    select hotel_id, valid_from, valid_to,
           lead(valid_from) over (partition by hotel_id order by valid_from) as next_valid_from
    from dim_hotel
)
where valid_to is not null and next_valid_from is not null and valid_to > next_valid_from
