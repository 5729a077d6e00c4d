"""Matched returns against a plain queue of purchases."""

from collections import deque

import pytest

from tests.compare import rows
from tidemark.operators import prefix
from tidemark.plans.returns import matched_returns
from tidemark.sources.tables import order_feeds


def queued(lines):
    """Each return takes units from the oldest purchase that has any left."""
    used = {r for r in lines if None not in r and r[4]}
    queues, found = {}, []
    for feed, order, user, product, amount, time in sorted(used, key=lambda r: (r[5], r[4] < 0, r[0], r[1])):
        queue = queues.setdefault((user, product), deque())
        if amount > 0:
            queue.append([feed, order, amount])
            continue
        left = -amount
        while left and queue:
            taken = min(left, queue[0][2])
            found.append((user, product, feed, order, queue[0][0], queue[0][1], taken))
            left, queue[0][2] = left - taken, queue[0][2] - taken
            if not queue[0][2]:
                queue.popleft()
        if left:
            found.append((user, product, feed, order, None, None, left))
    return sorted(found, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("folder,hot", [("sf0.001", True), ("sf0.01", False), ("odd", False)])
def test_returns_match_a_queue(spark, data_root, folder, hot, monkeypatch):
    if hot:  # every key takes the path of keys with very many lines
        monkeypatch.setattr(prefix.running_aggregates, "__defaults__", (prefix.THROUGH, 0, prefix.BUCKET_ROWS))
    lines = order_feeds(spark, f"{data_root}/{folder}").select("feed", "order_id", "user_id", "product", "amount", "event_time")
    got = rows(matched_returns(lines))
    assert len(got) > 10 and got == queued(tuple(r) for r in lines.collect())


def test_many_returns_of_few_units(spark):
    made = [("web", i, 1, "ale", a, i // 3) for i, a in enumerate([-2, 5, -1, -1, -4, 3, 2, -1, 7, -9, -3, 1, -1, 4, -2, -2, 0, None, 6, -7])]
    lines = spark.createDataFrame(made, "feed string, order_id long, user_id long, product string, amount int, t long").selectExpr("feed", "order_id", "user_id", "product", "amount", "timestamp_seconds(t) event_time")
    assert rows(matched_returns(lines)) == queued(made)
    assert matched_returns(lines.limit(0)).count() == 0
