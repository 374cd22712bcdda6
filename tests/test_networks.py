"""Network reports against recursive SQL, plus chains with cycles built by hand."""

from __future__ import annotations

import pytest

from tablecraft.plans import networks as N
from tablecraft.plans import networks_sql as S

from .sql_check import assert_same_rows

CASES = [
    ("card_replacement_chains", N.card_replacement_chains_job, S.CARD_REPLACEMENT_CHAINS_SQL),
    ("chain_ride_totals", N.chain_ride_totals_job, S.CHAIN_RIDE_TOTALS_SQL),
    ("route_connectivity_components", N.route_connectivity_components_job, S.ROUTE_CONNECTIVITY_COMPONENTS_SQL),
    ("stop_transfer_reach", N.stop_transfer_reach_job, S.STOP_TRANSFER_REACH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def test_long_chain_and_cycle(spark):
    # chain 1 <- 2 <- ... <- 40, an unregistered root 99 <- 50, and a cycle 60 <-> 61 with 62 hanging off it
    rows = [(i, i - 1) for i in range(2, 41)] + [(1, None), (50, 99), (60, 61), (61, 60), (62, 60), (62, 60)]
    cards = spark.createDataFrame(rows, "card_id bigint, old_card_id bigint")
    got = {r.card_id: (r.root_card_id, r.depth) for r in N.card_replacement_chains(cards).collect()}
    assert got[40] == (1, 39) and got[1] == (1, 0) and got[50] == (99, 1)
    assert got[60] == (None, None) and got[62] == (None, None)
    rides = spark.createDataFrame([(40,), (1,), (99,), (60,)], "card_id bigint")
    totals = {r.root_card_id: tuple(r)[1:] for r in N.chain_ride_totals(cards, rides).collect()}
    assert totals == {1: (40, 2, 40), 99: (2, 1, 50)}


def test_long_route_chain_components_and_reach(spark):
    # routes 1..30 in a line: route r shares stop 100 + r with route r + 1; route 50 stands alone
    rows = []
    for r in range(1, 31):
        rows += [(100 + r - 1, r), (100 + r, r)]
    rows += [(999, 50), (998, 50)]
    bridge = spark.createDataFrame(rows, "stop_id bigint, route_id bigint")
    comps = {r.route_id: (r.component_id, r.component_size) for r in N.route_connectivity_components(bridge).collect()}
    assert all(comps[r] == (1, 30) for r in range(1, 31)) and comps[50] == (50, 1)
    reach = {r.stop_id: r.routes_needed for r in N.stop_transfer_reach(bridge, origin=100).collect()}
    # stop 100 is on route 1 only; each later stop needs one more route
    assert reach[100] == 0 and reach[101] == 1 and reach[102] == 2 and reach[130] == 30
    assert 999 not in reach
