"""DuckDB SQL reference queries used by the tests to verify the feature jobs' output."""

_ELIGIBLE_CTE = """
WITH bucketed AS (
    SELECT * REPLACE (coalesce(model_year, year) AS year,
                      if(isnan(new_price), NULL, new_price) AS new_price,
                      if(isnan(engine_size), NULL, engine_size) AS engine_size,
                      if(isnan(acceleration), NULL, acceleration) AS acceleration,
                      if(isnan(battery_capacity), NULL, battery_capacity) AS battery_capacity),
           (('0x' || substr(md5(id), 1, 8))::BIGINT % 100)::INT AS bucket
    FROM cars
), eligible AS (
    SELECT *, if(bucket < 20, 'test', 'train') AS split, greatest(2025 - year, 0) AS age
    FROM bucketed
    WHERE price > 10000 AND price < 5000000 AND brand IS NOT NULL
      AND year BETWEEN 1990 AND 2026 AND mileage BETWEEN 0 AND 799999
)"""

TRAINING_SET_SPLIT = f"""{_ELIGIBLE_CTE}
SELECT id, brand, price, year, mileage, bucket, split, if(split = 'train', bucket % 5, NULL) AS fold
FROM eligible
"""

AGE_MILEAGE_BRAND_FEATURES = f"""{_ELIGIBLE_CTE}
SELECT id, year, mileage, age, age * age AS age_squared, age * age * age AS age_cubed,
       ln(1 + mileage) AS mileage_log, least(mileage / (age + 1), 100000) AS mileage_per_year,
       (mileage > 150000)::INT AS high_mileage, (mileage < 50000)::INT AS low_mileage,
       (brand IN ('BMW', 'Mercedes-Benz', 'Audi', 'Tesla', 'Porsche', 'Volvo', 'Polestar', 'Lexus',
                  'Land Rover', 'Jaguar', 'Maserati', 'Bentley', 'Rolls-Royce', 'Ferrari',
                  'Lamborghini', 'Aston Martin', 'McLaren', 'Alfa Romeo', 'MINI', 'DS')
       )::INT AS is_premium,
       (brand IN ('Dacia', 'Suzuki', 'Fiat', 'Seat', 'Skoda', 'Kia', 'Hyundai', 'Toyota', 'Honda',
                  'Mazda', 'Nissan', 'Mitsubishi'))::INT AS is_economy,
       age * mileage_log AS age_mileage_interaction, is_premium * age AS premium_age,
       is_premium * mileage_log AS premium_mileage
FROM eligible
"""

CATEGORY_FLAG_FEATURES = f"""{_ELIGIBLE_CTE}
SELECT id, if(fuel_type = 'Electricity', 1, 0) AS is_electric,
       if(fuel_type = 'Diesel', 1, 0) AS is_diesel,
       if(contains(fuel_type, 'Hybrid'), 1, 0) AS is_hybrid,
       if(contains(fuel_type, 'Plug-in'), 1, 0) AS is_plugin,
       if(transmission = 'Automatic', 1, 0) AS is_automatic,
       if(body_type = 'SUV', 1, 0) AS is_suv,
       if(body_type IN ('Station Wagon', 'Van'), 1, 0) AS is_wagon,
       if(body_type = 'Hatchback', 1, 0) AS is_hatchback,
       if(regexp_matches(lower(drive_type), 'all-wheel|awd|4wd'), 1, 0) AS is_awd,
       if(color IN ('Sort', 'Hvid', 'Grå', 'Sølv', 'Blå', 'Rød', 'Black', 'White', 'Grey', 'Silver',
                    'Blue', 'Red'), 1, 0) AS is_popular_color
FROM eligible
"""

POWER_FEATURES = f"""{_ELIGIBLE_CTE}, filled AS (
    SELECT id, age, coalesce(horsepower, median(horsepower) OVER ())::DOUBLE AS power FROM eligible
)
SELECT id, CASE WHEN power < 30 THEN 30 WHEN power > 1500 THEN 1500 ELSE power END AS horsepower,
       ln(1 + horsepower) AS horsepower_log, horsepower / (age + 1) AS horsepower_per_year,
       horsepower / (age + 1) AS hp_age_ratio, if(horsepower < 100, 1, 0) AS low_power,
       if(horsepower > 200, 1, 0) AS high_power, if(horsepower > 300, 1, 0) AS very_high_power
FROM filled
"""

DEPRECIATION_BATTERY_FEATURES = f"""{_ELIGIBLE_CTE}, stated AS (
    SELECT id, price, new_price AS list_price, battery_capacity AS battery, range_km AS reach
    FROM eligible
)
SELECT id, (list_price IS NOT NULL)::INT AS has_new_price, coalesce(list_price, 0) AS new_price,
       least(greatest(if(list_price > 0, price / nullif(list_price, 0), 0.5), 0.01), 1.5)
           AS depreciation_ratio,
       coalesce(battery, 0) AS battery_capacity, coalesce(reach, 0) AS range_km,
       if(battery > 0 OR reach > 0, 1, 0) AS has_ev_data
FROM stated
"""

IMPUTE_NUMERIC_MEDIANS = rf"""{_ELIGIBLE_CTE}, numbers AS (
    SELECT id, doors, seats,
           COLUMNS('^(torque_nm|engine_size|acceleration|top_speed|weight)$')::DOUBLE AS "\1",
           try_cast(regexp_extract(COLUMNS('^(fuel_consumption|co2_emission|periodic_tax)$'),
                                   '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+))[\s\pZ]*$', 1)
                    AS DOUBLE) AS "\1"
    FROM eligible
)
SELECT id, least(greatest(coalesce(doors, 4), 2), 5) AS doors,
       least(greatest(coalesce(seats, 5), 2), 9) AS seats,
       coalesce(torque_nm, median(torque_nm) OVER (), 0) AS torque_nm,
       coalesce(engine_size, median(engine_size) OVER (), 0) AS engine_size,
       coalesce(acceleration, median(acceleration) OVER (), 0) AS acceleration,
       coalesce(top_speed, median(top_speed) OVER (), 0) AS top_speed,
       coalesce(weight, median(weight) OVER (), 0) AS weight,
       coalesce(fuel_consumption, median(fuel_consumption) OVER (), 0) AS fuel_consumption,
       coalesce(co2_emission, median(co2_emission) OVER (), 0) AS co2_emission,
       coalesce(periodic_tax, median(periodic_tax) OVER (), 0) AS periodic_tax
FROM numbers
"""

TARGET_ENCODE_BRAND_MODEL = f"""{_ELIGIBLE_CTE}, labelled AS (
    SELECT *, if(split = 'train', price, NULL) AS known_price FROM eligible
)
SELECT id, split,
       (coalesce(sum(known_price) OVER by_brand, 0) + 20 * avg(known_price) OVER ())
           / (count(known_price) OVER by_brand + 20) AS brand_encoded,
       (coalesce(sum(known_price) OVER by_model, 0) + 20 * avg(known_price) OVER ())
           / (count(known_price) OVER by_model + 20) AS model_encoded
FROM labelled
WINDOW by_brand AS (PARTITION BY brand), by_model AS (PARTITION BY model)
"""

ONE_HOT_CATEGORIES = f"""{_ELIGIBLE_CTE}, cells AS (
    SELECT id, split, unnest([1, 2, 3, 4]) AS field,
           unnest(['fuel_type_' || coalesce(fuel_type, 'Petrol'),
                   'transmission_' || coalesce(transmission, 'Manual'),
                   'body_type_' || coalesce(body_type, 'Sedan'),
                   'drive_type_' || coalesce(drive_type, 'Front-Wheel Drive')]) AS name
    FROM eligible
), kept AS (
    SELECT name FROM cells WHERE split = 'train' GROUP BY field, name
    QUALIFY name > min(name) OVER (PARTITION BY field)
)
SELECT id, split,
       coalesce(list(name ORDER BY field) FILTER (WHERE name IN (FROM kept)), []) AS hot_columns,
       (SELECT count(*) FROM kept)::INT AS column_count
FROM cells GROUP BY id, split
"""

_ROBUST_SCALED_CTE = f"""{_ELIGIBLE_CTE}, cells AS (
    SELECT id, split, unnest(range(8)) AS input,
           unnest([year, mileage, horsepower, torque_nm, acceleration, top_speed, weight, seats])
               AS stated
    FROM eligible
), filled AS (
    SELECT *,
           coalesce(stated, median(if(split = 'train', stated, NULL)) OVER (PARTITION BY input), 0)
               AS value
    FROM cells
), scaling AS (
    SELECT input, median(value) AS center,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS spread
    FROM filled WHERE split = 'train' GROUP BY input
), scaled AS (
    SELECT id, split, input, (value - coalesce(center, 0)) / coalesce(nullif(spread, 0), 1) AS value
    FROM filled LEFT JOIN scaling USING (input)
)"""

ROBUST_SCALE_FEATURES = f"""{_ROBUST_SCALED_CTE}
SELECT id, split, x[1] AS year, x[2] AS mileage, x[3] AS horsepower, x[4] AS torque_nm,
       x[5] AS acceleration, x[6] AS top_speed, x[7] AS weight, x[8] AS seats
FROM (SELECT id, split, list(value ORDER BY input) AS x FROM scaled GROUP BY id, split)
"""

LEVERAGE_CONFIDENCE = f"""{_ROBUST_SCALED_CTE}, offsets AS (
    SELECT id, value - avg(value) OVER (PARTITION BY input) AS distance
    FROM scaled WHERE split = 'test'
), measured AS (
    SELECT id, sum(distance * distance) AS leverage FROM offsets GROUP BY id
)
SELECT id, leverage, leverage / (max(leverage) OVER () + 1e-8) AS relative_leverage,
       least(greatest(100 * (1 - 0.5 * relative_leverage), 30), 90) AS confidence
FROM measured
"""

LABEL_ENCODE_CATEGORIES = """
WITH complete AS (
    SELECT brand, model, coalesce(fuel_type, 'Petrol') AS fuel_type,
           coalesce(transmission, 'Manual') AS transmission,
           coalesce(body_type, 'Sedan') AS body_type,
           coalesce(drive_type, 'FWD') AS drive_type, coalesce(color, 'Unknown') AS color
    FROM cars
    WHERE price IS NOT NULL AND brand IS NOT NULL AND model IS NOT NULL
      AND year IS NOT NULL AND mileage IS NOT NULL
)
SELECT field, category, (row_number() OVER (PARTITION BY field ORDER BY category) - 1)::INT AS code,
       count(*) AS car_count
FROM complete UNPIVOT (category FOR field IN (COLUMNS(*)))
GROUP BY field, category
"""

FEATURE_STATISTICS = f"""{_ELIGIBLE_CTE}, cells AS (
    SELECT unnest(['price', 'year', 'mileage', 'horsepower', 'torque_nm', 'acceleration',
                   'top_speed', 'weight', 'doors', 'trunk_size', 'range_km', 'battery_capacity'])
               AS feature,
           unnest([price, year, mileage, horsepower, torque_nm, acceleration, top_speed,
                   weight, doors, trunk_size, range_km, battery_capacity]) AS value
    FROM eligible
)
SELECT feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM cells GROUP BY feature
"""
