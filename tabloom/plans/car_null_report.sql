-- Missing values per typed car column, columns with any missing.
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
SELECT * FROM (
SELECT 'listing_id' AS "column", CAST(COUNT(*) FILTER (WHERE listing_id IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE listing_id IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'symboling' AS "column", CAST(COUNT(*) FILTER (WHERE symboling IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE symboling IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'normalized_losses' AS "column", CAST(COUNT(*) FILTER (WHERE normalized_losses IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE normalized_losses IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'make' AS "column", CAST(COUNT(*) FILTER (WHERE make IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE make IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'fuel_type' AS "column", CAST(COUNT(*) FILTER (WHERE fuel_type IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE fuel_type IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'aspiration' AS "column", CAST(COUNT(*) FILTER (WHERE aspiration IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE aspiration IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'num_of_doors' AS "column", CAST(COUNT(*) FILTER (WHERE num_of_doors IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE num_of_doors IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'body_style' AS "column", CAST(COUNT(*) FILTER (WHERE body_style IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE body_style IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'drive_wheels' AS "column", CAST(COUNT(*) FILTER (WHERE drive_wheels IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE drive_wheels IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'engine_location' AS "column", CAST(COUNT(*) FILTER (WHERE engine_location IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE engine_location IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'wheel_base' AS "column", CAST(COUNT(*) FILTER (WHERE wheel_base IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE wheel_base IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'length' AS "column", CAST(COUNT(*) FILTER (WHERE length IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE length IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'width' AS "column", CAST(COUNT(*) FILTER (WHERE width IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE width IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'height' AS "column", CAST(COUNT(*) FILTER (WHERE height IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE height IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'curb_weight' AS "column", CAST(COUNT(*) FILTER (WHERE curb_weight IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE curb_weight IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'engine_type' AS "column", CAST(COUNT(*) FILTER (WHERE engine_type IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE engine_type IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'num_of_cylinders' AS "column", CAST(COUNT(*) FILTER (WHERE num_of_cylinders IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE num_of_cylinders IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'engine_size' AS "column", CAST(COUNT(*) FILTER (WHERE engine_size IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE engine_size IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'fuel_system' AS "column", CAST(COUNT(*) FILTER (WHERE fuel_system IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE fuel_system IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'bore' AS "column", CAST(COUNT(*) FILTER (WHERE bore IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE bore IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'stroke' AS "column", CAST(COUNT(*) FILTER (WHERE stroke IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE stroke IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'compression_ratio' AS "column", CAST(COUNT(*) FILTER (WHERE compression_ratio IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE compression_ratio IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'horsepower' AS "column", CAST(COUNT(*) FILTER (WHERE horsepower IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE horsepower IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'peak_rpm' AS "column", CAST(COUNT(*) FILTER (WHERE peak_rpm IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE peak_rpm IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'city_mpg' AS "column", CAST(COUNT(*) FILTER (WHERE city_mpg IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE city_mpg IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'highway_mpg' AS "column", CAST(COUNT(*) FILTER (WHERE highway_mpg IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE highway_mpg IS NULL) / COUNT(*) AS ratio FROM typed
  UNION ALL SELECT 'price' AS "column", CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS missing, COUNT(*) FILTER (WHERE price IS NULL) / COUNT(*) AS ratio FROM typed
) WHERE missing > 0 ORDER BY missing DESC, "column"
