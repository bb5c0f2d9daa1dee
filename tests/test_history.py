"""Versions of customers against reference SQL and by their laws."""

from __future__ import annotations

import datetime as dt

from frames import diff, duck

from salesmart import jobs
from salesmart.plans.history import CUSTOMER_HISTORY_SQL, customer_history
from salesmart.schemas import EXPORT_COLUMNS


def test_history_matches_reference(spark, sf01):
    assert diff(jobs.customer_history(spark, sf01).toPandas(), duck(sf01).sql(CUSTOMER_HISTORY_SQL).df()) is None


def test_versions_follow_each_other_without_gaps(spark):
    # Made-up loads of one customer, out of row order: two equal states, a change, a return, a NULL.
    pets = [(1, 1, "Rex"), (9, 1, "Tom"), (2, 3, "Rex"), (3, 2, "Tom"), (4, 4, "Tom"), (5, 5, None), (6, 6, None)]
    day = dt.datetime(2021, 1, 1)
    names = ["row_id", "loaded_at", *EXPORT_COLUMNS]
    values = {"customer_email": "a@b.test", "customer_country": " ", "customer_age": "unknown"}
    rows = [(i, day.replace(day=d), *[{**values, "customer_pet_name": pet}.get(c) for c in EXPORT_COLUMNS]) for i, d, pet in pets]
    kinds = ", ".join(f"{c} string" for c in names[2:])
    found = customer_history(spark.createDataFrame(rows, f"row_id long, loaded_at timestamp_ntz, {kinds}")).orderBy("version")
    spans = [(r.version, r.pet_name, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in found.collect()]
    assert spans == [(1, "Tom", 1, 3, False), (2, "Rex", 3, 4, False), (3, "Tom", 4, 5, False), (4, None, 5, None, True)]
