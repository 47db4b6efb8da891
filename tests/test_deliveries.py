"""Monthly deliveries into a stored arrivals star, on made-up records."""

from __future__ import annotations

import pytest

from starforge.plans import deliveries
from starforge.sinks.versions import read_batches

RECORDS = "cicid double, i94yr double, i94mon double, visatype string, arrdate double"


def test_a_delivery_replaces_its_months_and_keeps_ids(spark, scratch):
    def deliver(*rows):
        deliveries.deliver_arrivals(spark.createDataFrame(list(rows), RECORDS), scratch)
        return {(r.year, r.month): (r.arrivals, r.unlinked)
                for r in deliveries.delivered_months(spark, scratch).collect()}

    march = [(1.0, 2016.0, 3.0, "WT", 20515.0), (2.0, 2016.0, 3.0, "B2", 20516.0)]
    assert deliver(*march) == {(2016, 3): (2, 0)}
    types = {r.visa_type: r.visa_type_id for r in read_batches(spark, f"{scratch}/dim_visa_type").collect()}

    april = [(2.0, 2016.0, 4.0, "B2", 20546.0), (3.0, 2016.0, 4.0, "B1", 20546.0), (None, 2016.0, 4.0, "B1", 20547.0)]
    assert deliver(*april) == deliver(*april) == {(2016, 3): (2, 0), (2016, 4): (1, 0)}
    after = {r.visa_type: r.visa_type_id for r in read_batches(spark, f"{scratch}/dim_visa_type").collect()}
    assert types == {"B2": 0, "WT": 1} and after == types | {"B1": 2}

    with pytest.raises(ValueError, match="later months"):
        deliver(*march)
    for missing in (None, float("nan")):
        with pytest.raises(ValueError, match="no year or month"):
            deliver(*april, (9.0, 2016.0, missing, "B1", 20547.0))
    assert deliver(april[0]) == {(2016, 3): (2, 0)}  # nothing of April is left
