"""Full deliveries merged into the catalogue, of which only changes are stored."""

from __future__ import annotations

import pytest

from shardwise.plans import catalogue
from shardwise.plans.etl import WINE_SCHEMA

NAN = float("nan")


def wine(number, price=5.0, province="P", points=90):
    return (number, f"w{number}", "v", province, "c", points, price)


def state(spark, path):
    return sorted(map(repr, map(tuple, catalogue.read_catalogue(spark, path).collect())))


def test_a_delivery_stores_its_changes(spark, scratch_dir):
    # Made-up wines.
    path = f"{scratch_dir}/catalogue"
    first = [wine(1), wine(2, NAN), wine(3), wine(4), wine(5, province="")]
    second = [wine(1, 6.0, points=91), wine(2, NAN), wine(4), wine(5, province=None), wine(6)]
    assert state(spark, path) == []
    for delivery, changes in ((first, 5), (first, 0), (second, 4), (second, 0), (first, 4)):
        assert catalogue.merge_catalogue(spark.createDataFrame(delivery, WINE_SCHEMA), path) == changes
        assert state(spark, path) == sorted(map(repr, delivery))
    log = {(r.delivery, r.id): (r.change, r.changed_fields, r.old_price, r.new_price) for r in catalogue.catalogue_changes(spark, path).collect()}
    assert {key[1]: value for key, value in log.items() if key[0] == 2} == {
        1: ("changed", ["points", "price"], 5.0, 6.0),
        3: ("removed", None, 5.0, None),
        5: ("changed", ["province"], 5.0, 5.0),
        6: ("added", None, None, 5.0),
    }


def test_a_repeated_id_leaves_the_catalogue_alone(spark, scratch_dir):
    path = f"{scratch_dir}/catalogue"
    catalogue.merge_catalogue(spark.createDataFrame([wine(1)], WINE_SCHEMA), path)
    with pytest.raises(Exception, match="repeats id 2"):
        catalogue.merge_catalogue(spark.createDataFrame([wine(2), wine(2)], WINE_SCHEMA), path)
    assert state(spark, path) == [repr(wine(1))]
