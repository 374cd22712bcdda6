"""Stop search, card replacement and stop traffic on small invented tables, worked out by hand."""

from __future__ import annotations

import datetime as dt

from tablecraft.plans import transit as T

D = dt.date


def test_stop_search_shows_every_route_of_a_matching_stop(spark):
    stops = spark.createDataFrame(
        [
            (1, "Old BRIDGE", "1 Road"),
            (2, "Market", "9 Changi Lane"),
            (3, "Changi Market", "Bridge Street"),  # the words are in the other column
            (4, "Footbridge", None),
            (5, None, None),
        ],
        "stop_id BIGINT, description STRING, address STRING",
    )
    route_stops = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (2, 99), (3, 10)], "stop_id BIGINT, route_id BIGINT")
    routes = spark.createDataFrame([(10, 1), (11, 0), (12, 1)], "route_id BIGINT, is_normal INT")
    frequencies = spark.createDataFrame([(10, 13), (12, 6)], "route_id BIGINT, weekday_freq INT")
    found = T.stop_search(stops, route_stops, routes, frequencies).drop("description", "address")
    assert [tuple(r) for r in found.collect()] == [
        (4, None, "Express", None, "Low"),  # on no route
        (2, 12, "Normal", 6, "Medium"),
        (2, None, "Express", None, "Low"),  # route 99 is unknown
        (1, 11, "Express", None, "Low"),
        (1, 10, "Normal", 13, "High"),
    ]
    every = T.stop_search(stops, route_stops, routes, frequencies, keywords=None)
    assert sorted(r["stop_id"] for r in every.collect()) == [1, 1, 2, 2, 3, 4, 5]


def test_replacement_usage_counts_both_cards(spark):
    day = D(2022, 1, 1)
    cards = spark.createDataFrame(
        [(1, day, None), (2, day, 1), (3, day, 2), (4, day, 77), (5, day, 1), (5, day, 1)],
        "card_id BIGINT, expiry DATE, old_card_id BIGINT",
    )
    rides = spark.createDataFrame([(1,)] * 2 + [(2,)] * 3 + [(5,)] + [(8,)] * 4, "card_id BIGINT")
    usage = T.replacement_card_usage(cards, rides)
    assert sorted((r["card_id"], r["ride_count"], r["old_card_id"], r["old_ride_count"]) for r in usage.collect()) == [
        (2, 3, 1, 2),
        (3, 0, 2, 3),
        (4, 0, 77, 0),
        (5, 2, 1, 2),  # the card is listed twice, so its one ride counts twice
    ]
    assert T.replacements_used_more(usage).first()[0] == 1
    assert T.replacements_even_old_usage(usage).first()[0] == 3


def test_busiest_stops_count_boardings_and_alightings(spark):
    y19, y20, y22 = D(2019, 12, 31), D(2020, 1, 1), D(2022, 1, 1)
    rides = spark.createDataFrame(
        [(y19, 1, 7, 7), (y19, 1, 8, None), (y19, 2, 8, 9), (y20, 1, 5, 6), (y20, 2, 6, 4), (y22, 1, 1, 1)],
        "ride_date DATE, route_id BIGINT, board_stop BIGINT, alight_stop BIGINT",
    )
    found = [tuple(r) for r in T.busiest_stops(rides, k=3).collect()]
    assert found == [(2019, 7, 2, 1), (2019, 8, 2, 2), (2019, 9, 1, 3), (2020, 6, 2, 1), (2020, 4, 1, 2), (2020, 5, 1, 3)]
    by_route = [tuple(r) for r in T.busiest_stops(rides, k=2, by=["route_id"]).collect()]
    assert by_route == [
        (2019, 1, 7, 2, 1), (2019, 1, 8, 1, 2), (2019, 2, 8, 1, 1), (2019, 2, 9, 1, 2),
        (2020, 1, 5, 1, 1), (2020, 1, 6, 1, 2), (2020, 2, 4, 1, 1), (2020, 2, 6, 1, 2),
    ]
