with dim_service_type as (
    select md5('flight') as service_type_key, 'flight' as service_type_name
    union all
    select md5('hotel'), 'hotel'
)
select * from dim_service_type
