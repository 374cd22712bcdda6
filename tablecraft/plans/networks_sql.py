"""SQL statements of the network reports (DuckDB dialect, recursive queries), used by the tests.

The Spark plans use pointer jumping and label propagation; these walk the links
one step at a time, capped at the number of links so a cycle cannot run forever.
"""

_WALK = """
WITH RECURSIVE links AS (
    SELECT DISTINCT card_id AS node, old_card_id AS next FROM fare_cards WHERE old_card_id IS NOT NULL),
nodes AS ({nodes}),
walk(start, cur, depth) AS (
    SELECT node, node, 0 FROM nodes
    UNION ALL
    SELECT w.start, l.next, w.depth + 1 FROM walk w JOIN links l ON l.node = w.cur
    WHERE w.depth <= (SELECT COUNT(*) FROM links)),
ends AS (SELECT * FROM walk w WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.node = w.cur)),
chains AS (SELECT n.node, e.cur AS root, CAST(e.depth AS INTEGER) AS depth
           FROM nodes n LEFT JOIN ends e ON e.start = n.node)
"""

CARD_REPLACEMENT_CHAINS_SQL = _WALK.format(nodes="SELECT DISTINCT card_id AS node FROM fare_cards") + """
SELECT node AS card_id, root AS root_card_id, depth FROM chains
"""

CHAIN_RIDE_TOTALS_SQL = _WALK.format(
    nodes="SELECT card_id AS node FROM fare_cards UNION SELECT old_card_id FROM fare_cards WHERE old_card_id IS NOT NULL"
) + """
, rides AS (SELECT card_id, COUNT(*) AS n FROM card_rides GROUP BY card_id)
SELECT c.root AS root_card_id, CAST(COUNT(*) AS BIGINT) AS chain_cards,
       CAST(coalesce(SUM(r.n), 0) AS BIGINT) AS ride_count,
       arg_max(c.node, c.depth * 1e15 + c.node) AS newest_card_id
FROM chains c LEFT JOIN rides r ON r.card_id = c.node
WHERE c.root IS NOT NULL GROUP BY c.root
"""

ROUTE_CONNECTIVITY_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
    SELECT DISTINCT a.route_id AS r1, b.route_id AS r2 FROM route_stops a JOIN route_stops b ON a.stop_id = b.stop_id),
reach(src, dst) AS (SELECT r1, r2 FROM e UNION SELECT reach.src, e.r2 FROM reach JOIN e ON e.r1 = reach.dst)
SELECT src AS route_id, MIN(dst) AS component_id, CAST(COUNT(DISTINCT dst) AS BIGINT) AS component_size
FROM reach GROUP BY src
"""

STOP_TRANSFER_REACH_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT stop_id, route_id FROM route_stops),
bfs(stop_id, steps) AS (
    SELECT CAST(10000 AS BIGINT), 0
    UNION
    SELECT e2.stop_id, bfs.steps + 1 FROM bfs JOIN e e1 ON e1.stop_id = bfs.stop_id JOIN e e2 ON e2.route_id = e1.route_id
    WHERE bfs.steps < (SELECT COUNT(DISTINCT route_id) FROM route_stops))
SELECT stop_id, CAST(MIN(steps) AS INTEGER) AS routes_needed FROM bfs GROUP BY stop_id
"""
