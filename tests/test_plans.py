"""Physical plan shapes that the scale design relies on."""

import contextlib
import io
import os

from rivulet.plans.listings import marts, model
from rivulet.plans.listings.warehouse import ListingsWarehouse
from rivulet.plans.trips.cleaning import clean
from rivulet.sources import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_trip_cleaning_pushes_year_bounds_and_never_shuffles(spark, data_root):
    text = plan(clean(read_table(spark, os.path.join(data_root, "sf0.001"), "yellow_trips"), "yellow"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(tpep_pickup_datetime" in pushed[0]
    assert "LessThan(tpep_dropoff_datetime" in pushed[0]
    assert "Exchange" not in text


def test_marts_do_not_expand_rows_for_distinct_counts(spark, data_root, scratch):
    wh = ListingsWarehouse(spark, os.path.join(scratch, "wh"),
                           {"listings": read_table(spark, os.path.join(data_root, "sf0.001"), "listings"),
                            "nsw_lga_suburb": read_table(spark, os.path.join(data_root, "sf0.001"), "nsw_lga_suburb")})
    wh.build_dimensions(None, ListingsWarehouse.FACT_DIMENSIONS)
    wh.build_fact_full()
    text = plan(marts.mart_listing_neighbourhood(wh.fact()))
    assert "Expand" not in text
    assert "HashAggregate" in text
    fact_plan = plan(model.build_fact(model.stage_listings(wh.listings()), wh.read("warehouse", "dim_host"),
                                      wh.read("warehouse", "dim_property"), wh.read("warehouse", "dim_suburb")))
    assert "BroadcastHashJoin" in fact_plan
    assert "CartesianProduct" not in fact_plan
