SELECT COLUMNS('(.*?)(?:_table_census)?$') AS '\1' FROM table_census
QUALIFY row_number() OVER (PARTITION BY table_census_precog_key ORDER BY precog_delta_version_table_census DESC) = 1
