"""Car listings with their declared schema.

The raw listing table stores some measurements as text with ``?`` for missing.
The typed view makes ``?`` NULL everywhere, parses the text numbers (trimmed,
plain decimals only) and gives every measurement its declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import parse_decimal
from tabloom.sources.tables import read_table

# Declared types of the car table, in column order.
CAR_SCHEMA = [
    ("listing_id", "bigint"),
    ("symboling", "bigint"),
    ("normalized_losses", "double"),
    ("make", "string"),
    ("fuel_type", "string"),
    ("aspiration", "string"),
    ("num_of_doors", "string"),
    ("body_style", "string"),
    ("drive_wheels", "string"),
    ("engine_location", "string"),
    ("wheel_base", "float"),
    ("length", "float"),
    ("width", "float"),
    ("height", "float"),
    ("curb_weight", "float"),
    ("engine_type", "string"),
    ("num_of_cylinders", "string"),
    ("engine_size", "float"),
    ("fuel_system", "string"),
    ("bore", "float"),
    ("stroke", "float"),
    ("compression_ratio", "float"),
    ("horsepower", "float"),
    ("peak_rpm", "float"),
    ("city_mpg", "float"),
    ("highway_mpg", "float"),
    ("price", "float"),
]

MISSING = "?"

CATEGORICAL = [n for n, t in CAR_SCHEMA if t == "string"]
NUMERIC = [n for n, t in CAR_SCHEMA if t != "string" and n != "listing_id"]


def typed_listings_from(raw: DataFrame) -> DataFrame:
    """One projection: ``?`` to NULL, text numbers parsed, declared types applied."""
    raw_types = dict(raw.dtypes)
    cols = []
    for name, typ in CAR_SCHEMA:
        c = F.col(name)
        if raw_types.get(name) == "string":
            c = F.when(c != F.lit(MISSING), c)
            if typ != "string":
                c = parse_decimal(c, typ)
        cols.append(c.cast(typ).alias(name))
    return raw.select(*cols)


def typed_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_listings_from(read_table(spark, base_dir, "car_listings"))


def read_car_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a car CSV (hyphenated header, ``?`` for missing) into the typed layout."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    raw = raw.toDF(*[c.strip().replace("-", "_") for c in raw.columns])
    if "listing_id" not in raw.columns:
        raw = raw.withColumn("listing_id", F.monotonically_increasing_id())
    for name, typ in CAR_SCHEMA:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    raw = raw.select(*[F.col(n).cast("string") for n, _ in CAR_SCHEMA])
    return typed_listings_from(raw)
