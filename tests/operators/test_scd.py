import random
from collections import Counter
from datetime import date, timedelta

import pytest

from starkiln.operators.scd import OPEN_END
from starkiln.operators.scd_history import (
    audit_history,
    month_end_counts,
    point_in_time_join,
    repair_history,
)
from starkiln.plans.customers.changes import CUSTOMER
from starkiln.sources.literal import literal_table
from tests.helpers import row_multiset, feed


def generate_inconsistent_history(rng, days):
    """Generate SCD2 rows for three customers with overlaps, gaps and empty or inverted ranges."""
    return [
        (
            key,
            key % 3,
            "n",
            rng.choice(("a", "b", None)),
            "x",
            *rng.choices(days, k=2),
            False,
        )
        for key in rng.sample(range(1000), 90)
    ]


def valid_versions(history, customer_id, day):
    """Return the customer's versions valid on `day`, sorted with the highest precedence last."""
    versions = (
        row for row in history if row[1] == customer_id and row[5] <= day < row[6]
    )
    return sorted(versions, key=lambda row: (row[5], row[0]))


@pytest.mark.parametrize("around", [date(1970, 1, 1), date(2024, 2, 29)])
def test_point_in_time_join_matches_brute_force_lookup(spark, as_if_large, around):
    days = [around + timedelta(days=n) for n in range(-20, 21)] + [
        date(1700, 1, 1),
        OPEN_END,
    ]
    history = generate_inconsistent_history(random.Random(3), days)
    facts = [
        (customer_id, day)
        for customer_id in (0, 1, 1, 2, 9, None)
        for day in (*days, None)
    ]

    joined_df = point_in_time_join(
        literal_table(spark, facts, "customer_id bigint, day date"),
        feed(spark, "customer_history", history),
        "customer_id",
        "day",
        ["surrogate_key"],
    )

    expected = []
    for customer_id, day in facts:
        versions = valid_versions(history, customer_id, day) if day else []
        expected.append(
            (customer_id, day, versions[-1][0] if versions else None, len(versions))
        )
    assert row_multiset(joined_df) == row_multiset(expected)


def test_month_end_counts_match_brute_force_counts_across_years(spark):
    starts = [
        date(year, month, 1) for year in range(2010, 2022) for month in range(1, 13)
    ]
    ends = [start - timedelta(days=1) for start in starts]
    history = generate_inconsistent_history(
        random.Random(4), [*starts, *ends, date(2001, 1, 1), OPEN_END]
    )

    counts_df = month_end_counts(
        feed(spark, "customer_history", history), CUSTOMER, ends[1], ends[-1]
    )

    members, arrivals = Counter(), Counter()
    for customer_id in range(3):
        states = [
            [v[3:5] for v in valid_versions(history, customer_id, day)[-1:]]
            for day in ends
        ]
        for day, previous, current in zip(ends[1:], states, states[1:]):
            for state in current:
                members[day, *state] += 1
                arrivals[day, *state] += previous != current
    assert row_multiset(counts_df) == row_multiset(
        [(*group, n, arrivals[group]) for group, n in members.items()]
    )


def test_repaired_history_passes_audit_and_preserves_keys(spark, as_if_large):
    days = [date(2024, 1, day) for day in range(1, 9)]
    history_df = feed(
        spark, "customer_history", generate_inconsistent_history(random.Random(5), days)
    )

    repaired = (
        repair_history(history_df, "customer_id").select(history_df.columns).collect()
    )

    assert audit_history(history_df, "customer_id").count() > 0
    assert (
        audit_history(feed(spark, "customer_history", repaired), "customer_id").count()
        == 0
    )
    assert row_multiset([row[:6] for row in repaired]) == row_multiset(
        history_df.drop("end_date", "is_current")
    )
