select airport_id, nullif(trim(airport_name, ' '), '') as airport_name, nullif(trim(city, ' '), '') as city, latitude, longitude
from airports
