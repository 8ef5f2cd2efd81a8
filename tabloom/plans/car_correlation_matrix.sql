-- Pearson correlation of every ordered pair of numeric car columns, pairwise complete.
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
  SELECT listing_id, feature, CAST(value AS DOUBLE) AS value FROM typed UNPIVOT (value FOR feature IN (symboling, normalized_losses, wheel_base, length, width, height, curb_weight, engine_size, bore, stroke, compression_ratio, horsepower, peak_rpm, city_mpg, highway_mpg, price))
),
p AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, COUNT(*) AS n,
    CASE WHEN COUNT(*) >= 2 AND VAR_POP(a.value) > 0 AND VAR_POP(b.value) > 0 THEN CORR(a.value, b.value) END AS corr
  FROM l a JOIN l b USING (listing_id) GROUP BY ALL
),
names AS (SELECT * FROM (VALUES ('symboling'), ('normalized_losses'), ('wheel_base'), ('length'), ('width'), ('height'), ('curb_weight'), ('engine_size'), ('bore'), ('stroke'), ('compression_ratio'), ('horsepower'), ('peak_rpm'), ('city_mpg'), ('highway_mpg'), ('price')) t(f))
SELECT x.f AS feature_a, y.f AS feature_b, p.corr, CAST(COALESCE(p.n, 0) AS BIGINT) AS n_pairs
FROM names x CROSS JOIN names y LEFT JOIN p ON p.feature_a = x.f AND p.feature_b = y.f
