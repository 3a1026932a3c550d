SELECT name, trim(regexp_replace(regexp_replace(lower(name), '[^\p{L}\p{M}\p{Nd}\s\pZ\x0B\x85]', '', 'g'), '[\s\pZ\x0B\x85]+', ' ', 'g'), ' ') AS name_norm
FROM (SELECT DISTINCT trim(name_table_users, ' ') AS name FROM table_users)
