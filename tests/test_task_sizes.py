"""Per-task data volume stays bounded as the input grows."""

import re

import pytest

from barledger import Landing
from barledger.queries.bar_log import quarantine_recovery
from barledger.sources.landed import deduplicate_payloads
from tests.compare import collect_sorted
from tests.zone import bar, hour


@pytest.mark.parametrize("copies", [1, 100])
def test_payloads_are_partitioned_by_body_size(spark, zone, monkeypatch, copies):
    monkeypatch.setattr("barledger.sources.landed.BODY_BYTES_PER_TASK", 10_000)
    for fetch_id in [*range(1, 401), *[1] * copies]:
        zone.body(1, "A/B", " " * 1000, fetch_id=fetch_id)
    payloads_df = deduplicate_payloads(Landing(spark, zone.land())["json_payloads"])
    rows = collect_sorted(
        payloads_df.selectExpr("fetch_id", "spark_partition_id()", "body")
    )
    assert [fetch_id for fetch_id, _, _ in rows] == list(range(1, 401))
    partition_ids = [partition_id for _, partition_id, _ in rows]
    assert max(map(partition_ids.count, partition_ids)) <= 25


def test_quarantine_recovery_sorts_only_keys_of_accepted_bars(spark, zone, capsys):
    quarantined_bars = (bar(hour(0), 2), bar(hour(1), 2), bar(hour(1), 3))
    zone.frame(
        zone.run(1, "hourly"), "G=F", bar(hour(0), 1), bar("x"), *quarantined_bars
    )
    recovered_df = quarantine_recovery(spark, zone.land())
    recovered_df.explain("formatted")
    sort_nodes = re.findall(r"\) Sort\nInput .*", capsys.readouterr().out)
    key_sort_nodes = [node for node in sort_nodes if "instrument" in node]
    assert key_sort_nodes and not any("close_px" in node for node in key_sort_nodes)
    assert collect_sorted(recovered_df, "bar_time", "close_px") == [(hour(1), 3)]
