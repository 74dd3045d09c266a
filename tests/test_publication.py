"""Published versions of a star, on made-up tables."""

import uuid

import pytest

from tillroll import schemas
from tillroll.sources.publication import PublishedStar
from tillroll.sources.warehouse import Warehouse
from tillroll.workspace import scratch_path


def build(spark, customers):
    """A star that has nothing but customers."""
    tables = {name: spark.createDataFrame([], schema) for name, schema in schemas.STAR_TABLES.items()}
    return tables | {"dim_customers": spark.createDataFrame([(c, "UK", i + 1) for i, c in enumerate(customers)], schemas.DIM_CUSTOMERS)}


@pytest.fixture
def published(spark):
    name = f"published_{uuid.uuid4().hex[:12]}"
    return PublishedStar(Warehouse.fresh_catalog_database(spark, name, scratch_path(spark, name)))


def customers(published, version=None):
    return {r.CustomerID for r in published.read("dim_customers", version).collect()}


def test_readers_get_the_version_last_published_in_full(spark, published):
    assert published.current_version() is None and customers(published) == set()
    assert published.publish(build(spark, [7, 8])) == 1
    with published.begin() as half:
        half.add("dim_customers", build(spark, [9])["dim_customers"])
        assert customers(published) == {7, 8}
        with pytest.raises(ValueError, match="dim_date, dim_products, fact_orders"):
            half.finish()
    left = published.warehouse.read("dim_customers_builds")
    assert left.where("version = 2").isEmpty() and customers(published) == {7, 8}
    assert published.publish(build(spark, [10])) == 2 and customers(published) == {10} and customers(published, 1) == {7, 8}

    published.go_back(1)
    assert customers(published) == {7, 8} and published.current_version() == 1
    assert {tuple(r) for r in published.versions().collect()} == {
        (v, name, {1: 2, 2: 1}[v] if name == "dim_customers" else 0, v == 1) for v in (1, 2) for name in schemas.STAR_TABLES}
    assert published.publish(build(spark, [])) == 3 and customers(published) == set()
    with pytest.raises(ValueError, match="never published"):
        published.go_back(4)


def test_leftovers_of_a_killed_publication_are_replaced(spark, published):
    published.publish(build(spark, [7]))
    published.begin().add("dim_customers", build(spark, [8, 9])["dim_customers"])  # and then killed
    assert customers(published) == {7}
    published.publish(build(spark, []))
    assert customers(published) == set()


def test_readers_scan_one_version_only(spark, published):
    published.publish(build(spark, [7]))
    plan = published.read("dim_customers")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(version" in plan
