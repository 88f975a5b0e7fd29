"""A made-up CRM history of a ferry operator's season passes, landing in spring and in late summer."""

import datetime as dt

from helpers import D, raw

SPRING, SPRING_RUN = dt.datetime(2024, 5, 20), dt.datetime(2024, 5, 31)
SUMMER, SUMMER_RUN = dt.datetime(2024, 8, 10), dt.datetime(2024, 8, 31)
BEFORE, MOVED = dt.datetime(2024, 1, 2), dt.datetime(2024, 6, 1)


def spring(spark):
    """Two sound customers with a pass each; a repeated customer, an unknown plan type and a payment too early."""
    return raw(
        spark,
        [
            (501, "Nordlicht", "NO", "Energy", D(2024, 1, 10), BEFORE, SPRING),
            (502, "Kestrel", "IE", "Media", D(2024, 2, 1), BEFORE, SPRING),
            (504, "KESTREL", "IE", "Media", D(2024, 2, 1), BEFORE, SPRING),
        ],
        [
            (71, "Deck", "Monthly", 1, "Starter", 20, BEFORE, SPRING),
            (72, "Fleet", "Annual", 12, "Enterprise", 900, BEFORE, SPRING),
            (73, "Dinghy", "Weekly", 1, "Starter", 6, BEFORE, SPRING),
        ],
        [
            (9001, 501, 71, D(2024, 2, 5), D(2024, 3, 20), 40, BEFORE, SPRING),
            (9002, 502, 72, D(2024, 3, 1), None, 900, BEFORE, SPRING),
            (9003, 502, 73, D(2024, 3, 5), None, 6, BEFORE, SPRING),
        ],
        [
            (1, 9001, D(2024, 2, 10), "Success", 20, SPRING),
            (2, 9001, D(2024, 3, 10), "Failed", 0, SPRING),
            (3, 9002, D(2024, 3, 2), "Success", 900, SPRING),
            (4, 9001, D(2024, 1, 1), "Success", 20, SPRING),
        ],
    )


def summer(spark):
    """New rows only: a customer, a pass and two payments."""
    return raw(
        spark,
        [(505, "Fjell", "SE", "Retail", D(2024, 4, 1), MOVED, SUMMER)],
        [],
        [(9004, 501, 71, D(2024, 6, 10), None, 25, MOVED, SUMMER)],
        [(6, 9004, D(2024, 6, 11), "Success", 25, SUMMER), (7, 9002, D(2024, 4, 2), "Refunded", 900, SUMMER)],
    )


def moves(spark):
    """Edited rows: Nordlicht moves to Sweden, and Kestrel's pass ends."""
    return raw(
        spark,
        [(501, "Nordlicht", "SE", "Energy", D(2024, 1, 10), MOVED, SUMMER)],
        [],
        [(9002, 502, 72, D(2024, 3, 1), D(2024, 5, 15), 900, MOVED, SUMMER)],
        [],
    )


# (month, category, country, active, new, churned, contract value, collected)
SPRING_MART = [
    ("2024-02", "Starter", "NO", 1, 1, 0, 40, 20),
    ("2024-03", "Enterprise", "IE", 1, 1, 0, 900, 900),
    ("2024-03", "Starter", "NO", 1, 0, 1, 40, 0),
]
# Kestrel's pass now ends in May, and the latest known date is the new pass's start in June.
SUMMER_MART = SPRING_MART + [
    ("2024-04", "Enterprise", "IE", 1, 0, 0, 900, 0),
    ("2024-05", "Enterprise", "IE", 1, 0, 1, 900, 0),
    ("2024-06", "Starter", "SE", 1, 1, 0, 25, 25),
]
