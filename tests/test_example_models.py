"""The curated stock's gate and the example models keep to their rules."""

from __future__ import annotations

import pytest

from shoplake.plans import models, zones


def products(spark, *rows):
    return spark.createDataFrame(rows, "product_id long, name string, category string, price double, stock_quantity int")


def test_negative_stock_is_not_published(spark):
    lake = zones.Lake.fresh(spark, "stock")
    master = products(spark, (1, "A", "x", 1.0, -5), (2, "B", "y", 1.0, 3))
    with pytest.raises(zones.QualityGateError, match="stock"):
        zones.curate_table(lake, zones.PRODUCTS, master, zones.stock_per_category(master), zones.CURATED_STOCK)


def test_products_without_a_category_are_a_group(spark):
    lake = zones.Lake.fresh(spark, "stock")
    master = products(spark, (1, "A", None, 1.0, 5), (2, "B", None, 1.0, None))
    curated = zones.curate_table(lake, zones.PRODUCTS, master, zones.stock_per_category(master), zones.CURATED_STOCK)
    assert [tuple(r) for r in curated.collect()] == [(None, 5, 2)]


def test_second_model_holds_the_rows_with_id_one(spark):
    spark.createDataFrame([(1,), (2,), (None,)], "id int").createOrReplaceTempView("example_rows")
    rows = spark.sql(models.MY_SECOND_MODEL.format(my_first_model="example_rows")).collect()
    assert [r["id"] for r in rows] == [1]
