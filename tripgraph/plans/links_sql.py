"""Reference SQL (DuckDB dialect) for the link-graph jobs whose result plain SQL states.

Iterative jobs (paths, components, spanning forest, cores) are tested against
brute-force computations instead.
"""

from __future__ import annotations

from tripgraph.plans.trips_sql import unrolled_pagerank

UNDIRECTED_LINKS_SQL = """SELECT least(source, target) AS node_a, greatest(source, target) AS node_b, min(weight) AS weight
FROM road_links
WHERE source IS NOT NULL AND target IS NOT NULL AND weight IS NOT NULL AND source <> target
GROUP BY 1, 2"""

NODE_DEGREES_SQL = """WITH e AS (SELECT DISTINCT source AS s, target AS t FROM road_links WHERE source IS NOT NULL AND target IS NOT NULL),
ends AS (SELECT s AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT t, 0, 1 FROM e)
SELECT id, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM ends GROUP BY id"""

LINK_VALIDATION_SQL = """WITH r AS (SELECT * FROM road_links),
d AS (SELECT DISTINCT source AS s, target AS t FROM r WHERE source IS NOT NULL AND target IS NOT NULL AND source <> target)
SELECT 'null_endpoint' AS rule, count(*) FILTER (WHERE source IS NULL OR target IS NULL) AS rows FROM r
UNION ALL SELECT 'null_weight', count(*) FILTER (WHERE weight IS NULL) FROM r
UNION ALL SELECT 'negative_weight', count(*) FILTER (WHERE weight < 0) FROM r
UNION ALL SELECT 'zero_weight', count(*) FILTER (WHERE weight = 0) FROM r
UNION ALL SELECT 'self_loop', count(*) FILTER (WHERE source = target) FROM r
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM r GROUP BY source, target, weight)
UNION ALL SELECT 'parallel_weights', count(*) FROM (
  SELECT least(source, target), greatest(source, target) FROM r
  WHERE source IS NOT NULL AND target IS NOT NULL AND source <> target AND weight IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT weight) > 1)
UNION ALL SELECT 'one_way', count(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM d AS x WHERE x.s = d.t AND x.t = d.s)"""

LINK_PAGERANK_SQL = f"""WITH link_edges AS (SELECT DISTINCT source AS s, target AS t FROM road_links
                    WHERE source IS NOT NULL AND target IS NOT NULL),
ranks AS (WITH {unrolled_pagerank('link_edges')})
SELECT id, pagerank FROM ranks"""

TRIANGLE_COUNTS_SQL = """WITH p AS (
  SELECT DISTINCT least(source, target) AS a, greatest(source, target) AS b FROM road_links
  WHERE source IS NOT NULL AND target IS NOT NULL AND source <> target
),
tri AS (
  SELECT p1.a AS x, p1.b AS y, p2.b AS z FROM p p1
  JOIN p p2 ON p1.a = p2.a AND p1.b < p2.b
  JOIN p p3 ON p3.a = p1.b AND p3.b = p2.b
),
n AS (SELECT source AS id FROM road_links WHERE source IS NOT NULL UNION SELECT target FROM road_links WHERE target IS NOT NULL),
c AS (SELECT id, count(*) AS k FROM (SELECT x AS id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) GROUP BY id)
SELECT n.id, CAST(coalesce(c.k, 0) AS BIGINT) AS triangles FROM n LEFT JOIN c USING (id)"""

# Jobs whose result SQL can state exactly, by job name.
ORACLE_SQL = {
    "undirected_links": UNDIRECTED_LINKS_SQL,
    "node_degrees": NODE_DEGREES_SQL,
    "link_validation": LINK_VALIDATION_SQL,
    "link_pagerank": LINK_PAGERANK_SQL,
    "triangle_counts": TRIANGLE_COUNTS_SQL,
}
