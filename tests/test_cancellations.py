"""Cancelled lines and the purchases they undo, on made-up lines with known answers."""

import datetime as dt
import random

from tillroll.plans import cancellations

day = lambda month, n, hour=0: dt.datetime(2024, month, n, hour)


def test_the_latest_purchase_with_enough_units_is_found(spark):
    rows = [
        (0, "1", "A", 10, day(1, 1), 7), (1, "2", "A", 3, day(1, 5), 7), (2, "C3", "A", -5, day(1, 9), 7),  # only invoice 1 had five
        (3, "C4", "A", -3, day(3, 1), 7), (4, "C5", "A", -11, day(3, 2), 7),  # two months on; more than was ever bought
        (5, "6", "A", 3, day(3, 3, 8), 7), (6, "7", "A", 3, day(3, 3, 8), 7), (7, "C8", "A", -3, day(3, 3, 8), 7),  # at the same time
        (8, "9", "A", 3, day(3, 4), 7), (9, "C10", "A", -3, day(3, 3, 9), 7), (10, "C11", "a", -1, day(3, 5), 7), (11, "C12", "A", -1, day(3, 5), 8),
        (12, "C13", "A", -1, day(3, 5), None), (13, "C14", "A", -1, None, 7), (14, "C15", "A", 2, day(3, 5), 7), (15, "C16", "A", None, day(3, 5), 7),
    ]
    staging = spark.createDataFrame(rows, "row_id long, InvoiceNo string, StockCode string, Quantity long, InvoiceDate timestamp_ntz, CustomerID long").repartition(3)
    found = {r.row_id: (r.purchase_row_id, r.purchase_invoice, r.purchase_date) for r in cancellations.cancellation_matches(staging).collect()}
    nothing = (None, None, None)
    assert found == {2: (0, "1", day(1, 1)), 3: (1, "2", day(1, 5)), 4: nothing, 7: (6, "7", day(3, 3, 8)), 9: (6, "7", day(3, 3, 8)),
                     **{i: nothing for i in (10, 11, 12, 13, 14, 15)}}


def test_random_lines_match_brute_force_and_only_months_with_cancellations_are_swept(spark):
    # Made-up lines of two customers and codes over half a year.
    draw = random.Random(5)
    rows = [(i, f"{'C' if (gone := draw.random() < 0.2) else ''}{i}", draw.choice("AB"), draw.randint(1, 9) * (-1 if gone else 1),
             day(draw.randint(1, 6), draw.randint(1, 9)), draw.choice((7, 8))) for i in range(400)]
    rows += [(400 + i, str(400 + i), "kept", 1, day(2, 1), 7) for i in range(5)]  # never cancelled
    staging = spark.createDataFrame(rows, "row_id long, InvoiceNo string, StockCode string, Quantity long, InvoiceDate timestamp_ntz, CustomerID long").repartition(3)
    found = {r.row_id: r.purchase_row_id for r in cancellations.cancellation_matches(staging).collect()}

    def undone(c):
        fit = [p for p in rows if p[1][0] != "C" and p[2] == c[2] and p[5] == c[5] and p[4] <= c[4] and p[3] >= -c[3]]
        return max(fit, key=lambda p: (p[4], p[0]))[0] if fit else None
    assert found == {c[0]: undone(c) for c in rows if c[1][0] == "C"}
    # A month's purchases that a later, larger one hides aren't carried on.
    events = [(7, "A", 1, False, 5, 0, "1", 10), (7, "A", 2, True, 3, 1, "C2", 20), (7, "A", 2, True, 1, 2, "C3", 21), (7, "A", 3, False, 9, 3, "4", 30)]
    assert list(cancellations._carried(iter(events))) == [(7, "A", 2, False, 5, 0, "1", 10)]


def test_a_stack_holds_no_more_than_the_different_units():
    stack = cancellations.Stack()
    for i in range(100_000):
        stack.push({"units": i * 7 % 12 + 1, "row_id": i})
    assert len(stack.purchases) <= 12 and stack.latest(1)["row_id"] == 99_999 and stack.latest(13) is None
