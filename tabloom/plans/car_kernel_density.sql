-- Gaussian kernel density of prices on a 100-point grid, Scott bandwidth.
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
, v AS (SELECT CAST(price AS DOUBLE) AS v FROM typed WHERE price IS NOT NULL),
s AS (SELECT COUNT(*) AS n, STDDEV_SAMP(v) AS sd, MIN(v) AS mn, MAX(v) AS mx, STDDEV_SAMP(v) * POWER(COUNT(*), -0.2) AS h FROM v),
g AS (
  SELECT CAST(i AS INTEGER) AS point, (mn - 3 * COALESCE(h, 0)) + i * ((mx - mn + 6 * COALESCE(h, 0)) / 99) AS x, n, sd, h
  FROM s, (SELECT UNNEST(range(0, 100)) AS i)
)
SELECT point, x,
  CASE WHEN n >= 2 AND sd > 0 THEN (SELECT SUM(EXP(-POWER((g.x - v.v) / g.h, 2) / 2)) FROM v) / (g.h * SQRT(2 * PI()) * g.n) END AS density
FROM g
