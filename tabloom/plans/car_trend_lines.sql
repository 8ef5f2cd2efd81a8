-- Least-squares line of price on each numeric car column.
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
  SELECT CAST(price AS DOUBLE) AS y, feature, CAST(value AS DOUBLE) AS x FROM typed UNPIVOT (value FOR feature IN (symboling, normalized_losses, wheel_base, length, width, height, curb_weight, engine_size, bore, stroke, compression_ratio, horsepower, peak_rpm, city_mpg, highway_mpg))
  WHERE price IS NOT NULL
),
names AS (SELECT * FROM (VALUES ('symboling'), ('normalized_losses'), ('wheel_base'), ('length'), ('width'), ('height'), ('curb_weight'), ('engine_size'), ('bore'), ('stroke'), ('compression_ratio'), ('horsepower'), ('peak_rpm'), ('city_mpg'), ('highway_mpg')) t(feature)),
r AS (
  SELECT feature, COUNT(*) AS n, VAR_POP(x) AS vx, REGR_SLOPE(y, x) AS slope, REGR_INTERCEPT(y, x) AS intercept,
         POWER(CORR(x, y), 2) AS r2
  FROM l GROUP BY feature
)
SELECT feature, CAST(COALESCE(n, 0) AS BIGINT) AS n,
  CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 THEN r2 END AS r2
FROM names LEFT JOIN r USING (feature)
