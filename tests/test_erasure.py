"""Which rows an erasure changes, and the search for what it left."""

from __future__ import annotations

from salesmart.plans.erasure import PERSONAL, erase_customers, find_traces
from salesmart.schemas import EXPORT_COLUMNS


def test_requested_customers_lose_every_personal_value(spark):
    # Made-up customers; the first and third asked, in another spelling.
    emails = ["É.One@a.test", "two@a.test", " three@a.test", "three@a.test.org"]
    rows = [(i, *(e if c == "customer_email" else c for c in EXPORT_COLUMNS)) for i, e in enumerate(emails)]
    staged = spark.createDataFrame(rows, ["row_id", *EXPORT_COLUMNS])
    requests = spark.createDataFrame([("é.one@A.test ",), ("THREE@a.test",), ("nobody@a.test",), (None,), (" ",)], "email string")
    assert find_traces(staged, "staged", requests).first().traces == 2
    found = erase_customers(staged, requests)
    assert found.columns == staged.columns and find_traces(found, "staged", requests).first().traces == 0
    for row in found.collect():
        gone = row.row_id in (0, 2)
        assert row.customer_email == ("erased" if gone else emails[row.row_id])
        assert all(row[c] == (None if gone else c) for c in PERSONAL)
        assert all(row[c] == c for c in EXPORT_COLUMNS if c not in PERSONAL and c != "customer_email")
