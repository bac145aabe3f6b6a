"""DuckDB reference queries for the data quality jobs, used by tests to verify job output."""

MISSING_VALUE_REPORT = """
WITH cells AS (
    SELECT * FROM (SELECT * EXCLUDE (row_no) FROM raw_listings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT column_name, count(*) AS total,
           count(*) FILTER (WHERE lower(coalesce(cell, '')) IN ('', 'nan')) AS missing_count
    FROM cells GROUP BY column_name
)
SELECT column_name, missing_count,
       round_even(10000 * missing_count / total, 0) / 100 AS missing_percent,
       (row_number() OVER (ORDER BY missing_count DESC, column_name))::INT AS missing_rank
FROM counts WHERE missing_count > 0
"""

_DUPLICATE_KEY_TEMPLATE = """
SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS total_rows,
       count(*) - count(nullif({key}, '')) AS missing_keys,
       count(DISTINCT nullif({key}, '')) AS distinct_keys,
       count(*) - count(DISTINCT coalesce({key}, '')) AS duplicate_rows,
       (SELECT coalesce(max(size), 0)
        FROM (SELECT count(*) AS size FROM {table} WHERE {key} <> '' GROUP BY {key})
       ) AS largest_group
FROM {table}
"""

DUPLICATE_KEY_REPORT = "UNION ALL".join(
    [
        _DUPLICATE_KEY_TEMPLATE.format(table="raw_listings", key="external_id"),
        _DUPLICATE_KEY_TEMPLATE.format(table="raw_listings", key="url"),
        _DUPLICATE_KEY_TEMPLATE.format(table="legacy_listings", key="url"),
        _DUPLICATE_KEY_TEMPLATE.format(table="cars", key="external_id"),
        _DUPLICATE_KEY_TEMPLATE.format(table="cars", key="url"),
    ]
)

TOP_FUEL_TYPES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, fuel_type NULLS LAST))::INT AS fuel_rank,
       fuel_type, count(*) AS car_count
FROM cars GROUP BY fuel_type ORDER BY fuel_rank LIMIT 5
"""

FUEL_VOCABULARY_GUARD = """
WITH fuels AS (
    SELECT fuel_type,
           fuel_type NOT IN ('Electricity', 'Petrol', 'Diesel', 'Hybrid - Petrol',
                             'Hybrid - Diesel', 'Plug-in Hybrid - Petrol',
                             'Plug-in Hybrid - Diesel') AS offends
    FROM cars WHERE fuel_type IS NOT NULL
)
SELECT count(DISTINCT fuel_type) AS distinct_fuels, count(DISTINCT fuel_type) <= 7 AS passed,
       coalesce(list_sort(list(DISTINCT fuel_type)), []) AS fuel_types,
       coalesce(list_sort(list(DISTINCT fuel_type) FILTER (WHERE offends)), []) AS unmapped,
       count(*) FILTER (WHERE offends) AS unmapped_cars
FROM fuels
"""

INTEGRITY_REPORT = """
WITH counts AS (
    SELECT count(*) FILTER (WHERE coalesce(brand, '') = '') AS missing_brand,
           count(*) FILTER (WHERE coalesce(model, '') = '') AS missing_model,
           count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS missing_price,
           count(*) FILTER (WHERE price < 0) AS negative_price,
           count(*) FILTER (WHERE year NOT BETWEEN 1900 AND 2026) AS year_range,
           count(*) FILTER (WHERE doors NOT BETWEEN 2 AND 5) AS doors_range,
           count(*) FILTER (WHERE seats NOT BETWEEN 2 AND 9) AS seats_range,
           count(*) FILTER (WHERE NOT isnan(battery_capacity)
                              AND battery_capacity NOT BETWEEN 0 AND 200) AS battery_range,
           count(*) FILTER (WHERE NOT isnan(acceleration)
                              AND acceleration NOT BETWEEN 0 AND 50) AS acceleration_range,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT url FROM cars)) AS duplicate_url
    FROM cars
)
SELECT check_name, bad_rows, bad_rows = 0 AS passed
FROM counts UNPIVOT (bad_rows FOR check_name IN (COLUMNS(*)))
"""

VERIFY_CARS_TABLE = """
SELECT count(*) AS total_cars, count(external_id) AS with_external_id,
       count(image_path) AS with_image_path,
       max(try_cast(external_id AS BIGINT))
           FILTER (WHERE regexp_full_match(external_id, '[0-9]+')) AS highest_external_id,
       count(DISTINCT brand) AS brands,
       min(price) FILTER (WHERE NOT isnan(price)) AS min_price,
       max(price) FILTER (WHERE NOT isnan(price)) AS max_price,
       min(year) AS min_year, max(year) AS max_year
FROM cars
"""

REPAIR_OUT_OF_RANGE = """
WITH stored AS (
    SELECT id, doors AS door_count, seats AS seat_count,
           if(isnan(battery_capacity), NULL, battery_capacity) AS battery,
           if(isnan(acceleration), NULL, acceleration) AS sprint
    FROM cars
)
SELECT id,
       if(door_count BETWEEN 2 AND 5, door_count, NULL) AS doors,
       if(seat_count NOT BETWEEN 2 AND 9, 5, seat_count) AS seats,
       if(battery BETWEEN 0 AND 200, battery, NULL) AS battery_capacity,
       if(sprint BETWEEN 0 AND 50, sprint, NULL) AS acceleration,
       if(door_count NOT BETWEEN 2 AND 5, 1, 0) + if(seat_count NOT BETWEEN 2 AND 9, 1, 0)
         + if(battery NOT BETWEEN 0 AND 200, 1, 0)
         + if(sprint NOT BETWEEN 0 AND 50, 1, 0) AS repairs
FROM stored
"""
