-- Reproducible permutation of the car listings.
SELECT listing_id, CAST(ROW_NUMBER() OVER (ORDER BY ('0x' || substr(md5('42:' || listing_id), 1, 15))::BIGINT, listing_id) AS BIGINT) AS position FROM car_listings
