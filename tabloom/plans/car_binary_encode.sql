-- Binary codes of every categorical car column.
WITH typed AS (
SELECT
  listing_id,
  symboling,
  CASE WHEN regexp_full_match(trim(normalized_losses), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(normalized_losses) AS DOUBLE) END AS normalized_losses,
  NULLIF(make, '?') AS make,
  NULLIF(fuel_type, '?') AS fuel_type,
  NULLIF(aspiration, '?') AS aspiration,
  NULLIF(num_of_doors, '?') AS num_of_doors,
  NULLIF(body_style, '?') AS body_style,
  NULLIF(drive_wheels, '?') AS drive_wheels,
  NULLIF(engine_location, '?') AS engine_location,
  CAST(wheel_base AS FLOAT) AS wheel_base,
  CAST(length AS FLOAT) AS length,
  CAST(width AS FLOAT) AS width,
  CAST(height AS FLOAT) AS height,
  CAST(curb_weight AS FLOAT) AS curb_weight,
  NULLIF(engine_type, '?') AS engine_type,
  NULLIF(num_of_cylinders, '?') AS num_of_cylinders,
  CAST(engine_size AS FLOAT) AS engine_size,
  NULLIF(fuel_system, '?') AS fuel_system,
  CASE WHEN regexp_full_match(trim(bore), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(bore) AS FLOAT) END AS bore,
  CASE WHEN regexp_full_match(trim(stroke), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(stroke) AS FLOAT) END AS stroke,
  CAST(compression_ratio AS FLOAT) AS compression_ratio,
  CASE WHEN regexp_full_match(trim(horsepower), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(horsepower) AS FLOAT) END AS horsepower,
  CASE WHEN regexp_full_match(trim(peak_rpm), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(peak_rpm) AS FLOAT) END AS peak_rpm,
  CAST(city_mpg AS FLOAT) AS city_mpg,
  CAST(highway_mpg AS FLOAT) AS highway_mpg,
  CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(price) AS FLOAT) END AS price
FROM car_listings
)
, l AS (
  SELECT listing_id, feature, value FROM (SELECT listing_id, COALESCE(make, '__unknown__') AS make, COALESCE(fuel_type, '__unknown__') AS fuel_type, COALESCE(aspiration, '__unknown__') AS aspiration, COALESCE(num_of_doors, '__unknown__') AS num_of_doors, COALESCE(body_style, '__unknown__') AS body_style, COALESCE(drive_wheels, '__unknown__') AS drive_wheels, COALESCE(engine_location, '__unknown__') AS engine_location, COALESCE(engine_type, '__unknown__') AS engine_type, COALESCE(num_of_cylinders, '__unknown__') AS num_of_cylinders, COALESCE(fuel_system, '__unknown__') AS fuel_system FROM typed) UNPIVOT (value FOR feature IN (make, fuel_type, aspiration, num_of_doors, body_style, drive_wheels, engine_location, engine_type, num_of_cylinders, fuel_system))
), v AS (
  SELECT feature, value, DENSE_RANK() OVER (PARTITION BY feature ORDER BY value) AS code, COUNT(*) OVER (PARTITION BY feature) AS k
  FROM (SELECT DISTINCT feature, value FROM l)
)
SELECT l.listing_id, l.feature, l.value, CAST(v.code AS BIGINT) AS code,
  list_transform(range(CAST(FLOOR(LOG2(v.k)) AS BIGINT), -1, -1), lambda i: CAST((v.code >> i) & 1 AS INTEGER)) AS bits
FROM l JOIN v USING (feature, value)
