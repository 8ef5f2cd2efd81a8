"""Writers and readers of files: written tables read back exactly."""

import os

import numpy as np

from tabloom.plans import runs
from tabloom.sources.cars import read_car_csv


def test_rank_blend_file_reads_back_as_the_blend(spark, sf01, scratch):
    out = os.path.join(scratch, "rank-blend.csv.gz")
    runs.run_rank_blend(spark, sf01, out_path=out)
    back = spark.read.option("header", True).csv(out).toPandas()
    assert list(back.columns) == ["SK_ID_CURR", "TARGET"]
    want = runs.run_rank_blend(spark, sf01).select("SK_ID_CURR", "TARGET").toPandas()
    back = back.astype({"SK_ID_CURR": "int64", "TARGET": "float64"}).sort_values("SK_ID_CURR").reset_index(drop=True)
    want = want.sort_values("SK_ID_CURR").reset_index(drop=True)
    assert list(back.SK_ID_CURR) == list(want.SK_ID_CURR)
    np.testing.assert_allclose(back.TARGET.values, want.TARGET.values, rtol=1e-12)


def test_car_csv_with_hyphenated_header_and_question_marks(spark, scratch):
    path = os.path.join(scratch, "cars.csv")
    # Made-up listings for the test: hyphenated header names and ? for missing.
    with open(path, "w") as f:
        f.write("make,fuel-type,horsepower,price,curb-weight\n")
        f.write("audi,gas,102,13950,2337\n")
        f.write("bmw,?,?,?,2710\n")
        f.write("volvo,diesel, 106 ,18420,?\n")
    rows = read_car_csv(spark, path).orderBy("make").collect()
    assert [r.make for r in rows] == ["audi", "bmw", "volvo"]
    assert [r.fuel_type for r in rows] == ["gas", None, "diesel"]
    assert [r.price for r in rows] == [13950, None, 18420]
    assert [r.horsepower for r in rows] == [102, None, 106]
    assert [r.curb_weight for r in rows] == [2337, 2710, None]
    assert len({r.listing_id for r in rows}) == 3
    assert all(r.engine_size is None for r in rows)
