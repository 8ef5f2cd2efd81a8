-- 100 equal-width bins of every numeric car column.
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
, l AS (SELECT feature, CAST(value AS DOUBLE) AS value FROM (SELECT CAST(symboling AS DOUBLE) AS symboling, CAST(normalized_losses AS DOUBLE) AS normalized_losses, CAST(wheel_base AS DOUBLE) AS wheel_base, CAST(length AS DOUBLE) AS length, CAST(width AS DOUBLE) AS width, CAST(height AS DOUBLE) AS height, CAST(curb_weight AS DOUBLE) AS curb_weight, CAST(engine_size AS DOUBLE) AS engine_size, CAST(bore AS DOUBLE) AS bore, CAST(stroke AS DOUBLE) AS stroke, CAST(compression_ratio AS DOUBLE) AS compression_ratio, CAST(horsepower AS DOUBLE) AS horsepower, CAST(peak_rpm AS DOUBLE) AS peak_rpm, CAST(city_mpg AS DOUBLE) AS city_mpg, CAST(highway_mpg AS DOUBLE) AS highway_mpg, CAST(price AS DOUBLE) AS price FROM typed) UNPIVOT (value FOR feature IN (symboling, normalized_losses, wheel_base, length, width, height, curb_weight, engine_size, bore, stroke, compression_ratio, horsepower, peak_rpm, city_mpg, highway_mpg, price))),
s AS (SELECT feature, MIN(value) AS lo, MAX(value) AS hi FROM l GROUP BY feature),
q AS (
  SELECT l.feature, l.value, s.lo, s.hi, (s.hi - s.lo) / 100 AS w, FLOOR((l.value - s.lo) / ((s.hi - s.lo) / 100)) AS near
  FROM l JOIN s USING (feature)
),
b AS (
  SELECT feature, CASE WHEN hi = lo THEN 0 ELSE LEAST(CAST(near AS INTEGER) - CAST(value < lo + near * w AS INTEGER)
    + CAST(value >= lo + (near + 1) * w AS INTEGER), 99) END AS bin
  FROM q
),
c AS (SELECT feature, bin, COUNT(*) AS n FROM b GROUP BY ALL),
g AS (SELECT feature, lo, hi, CAST(UNNEST(range(0, 100)) AS INTEGER) AS bin FROM s)
SELECT g.feature, g.bin, lo + bin * ((hi - lo) / 100) AS lower, lo + (bin + 1) * ((hi - lo) / 100) AS upper,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (feature, bin)
