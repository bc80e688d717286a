"""The query catalogue: every job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder of parquet tables (``follow_edges``, ``follow_removals``, ``edge_lines``,
``rank_state``, ``orders``, ``lineitem``). Jobs that write files write them under a new
folder inside the session's shared checkpoint folder and return what they wrote, read
back. Beside each function, a ``*_SQL`` constant states the same result in DuckDB SQL over
the tables registered as views under their names; the tests compare the two. Queries whose
result is an estimate or depends on file naming have no SQL.

Default id caps: bag triangles cap ids at 10,000, closing rows at
100,000, adjacency probes at 200,000 (strict) and last-follow walks at 50,000.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import (
    cycles,
    degrees,
    edges as edge_ops,
    paths,
    rank,
    rank_state,
    reach,
    recommend,
    sketches,
    structure,
    timeline,
)
from followgraph.plans import exports, incremental, ingest, lagged_rank, triangle_jobs
from followgraph.session import materialize, work_dir
from followgraph.sources import edge_text, text_io
from followgraph.sources.orders import follows_view_from_orders as derive_follows
from followgraph.sources.tables import (
    distinct_pairs,
    edge_bag,
    read_edge_lines,
    read_follow_edges,
    read_follow_removals,
    read_rank_state_table,
    read_table,
    unique_rank_state,
)
from followgraph.streaming import jobs as streams
from followgraph.session import table_path

SHUFFLE_CAP = 10000
CLOSING_CAP = 100000
ADJACENCY_CAP = 200000
SHORTCUT_CAP = 50000
LOOKUP_IDS = (0, 12, 57, 230, 615, 871)
LANDMARKS = [12, 57, 230, 615, 871]
POST_SOURCE, POST_PUBLISHED = 12, datetime(2022, 3, 1, tzinfo=UTC)
BACKTEST_CUTOFF = datetime(2022, 9, 1, tzinfo=UTC)

# -- SQL building blocks (DuckDB) -----------------------------------------------------------

E_CTE = "E AS (SELECT DISTINCT line_id, src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"


def _capped_cte(name: str, cap: int, strict: bool = False) -> str:
    op = "<" if strict else "<="
    return f"{name} AS (SELECT * FROM E WHERE src {op} {cap} AND dst {op} {cap})"


S_CTE = (
    "S AS (SELECT id, any_value(neighbor) AS neighbor, any_value(rank) AS rank "
    "FROM rank_state GROUP BY id HAVING count(*) = 1)"
)
WELL_FORMED = (
    "regexp_full_match(line, '[0-9]+,[0-9]+') "
    "AND TRY_CAST(split_part(line, ',', 1) AS BIGINT) IS NOT NULL "
    "AND TRY_CAST(split_part(line, ',', 2) AS BIGINT) IS NOT NULL"
)
PARSED = "TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS src, TRY_CAST(split_part(line, ',', 2) AS BIGINT) AS dst"


def _edges(spark: SparkSession, sf_dir: str, max_id: int | None = None, strict: bool = False, extra=()) -> DataFrame:
    return edge_bag(read_follow_edges(spark, sf_dir), max_id, strict, tuple(extra))


def _state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unique_rank_state(read_rank_state_table(spark, sf_dir))


# -- walks and cycles -----------------------------------------------------------------------


def two_hop_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every two-step walk ``x -> y -> z`` with its middle user, repeats kept."""
    return paths.two_hop_walks(_edges(spark, sf_dir))


TWO_HOP_PATHS_SQL = f"WITH {E_CTE} SELECT a.src, a.dst AS mid, b.dst FROM E a JOIN E b ON a.dst = b.src"


def closed_three_walks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every capped two-step walk closed back to its start by an edge row."""
    return cycles.closed_walk_rows(_edges(spark, sf_dir, SHUFFLE_CAP))


CLOSED_THREE_WALKS_SQL = f"""WITH {E_CTE}, {_capped_cte("C", SHUFFLE_CAP)}
SELECT a.src, a.dst AS mid, b.dst FROM C a JOIN C b ON a.dst = b.src JOIN C c ON b.dst = c.src AND c.dst = a.src"""


def closing_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capped edge rows that close at least one two-step walk back to their source."""
    return cycles.closing_edge_rows(_edges(spark, sf_dir, CLOSING_CAP))


CLOSING_EDGES_SQL = f"""WITH {E_CTE}, {_capped_cte("C", CLOSING_CAP)},
W AS (SELECT DISTINCT a.src AS x, b.dst AS z FROM C a JOIN C b ON a.dst = b.src)
SELECT c.line_id, c.src, c.dst FROM C c SEMI JOIN W ON W.x = c.dst AND W.z = c.src"""


def edge_triangle_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each capped edge row with the number of distinct users closing a 3-cycle with it."""
    return cycles.edge_support(_edges(spark, sf_dir, ADJACENCY_CAP, strict=True))


EDGE_TRIANGLE_SUPPORT_SQL = f"""WITH {E_CTE}, {_capped_cte("C", ADJACENCY_CAP, True)},
D AS (SELECT DISTINCT src, dst FROM C),
P AS (SELECT d1.src AS u, d2.dst AS f, count(*) AS support FROM D d1 JOIN D d2 ON d1.dst = d2.src GROUP BY 1, 2)
SELECT c.line_id, c.src, c.dst, coalesce(P.support, 0)::BIGINT AS support
FROM C c LEFT JOIN P ON P.u = c.dst AND P.f = c.src"""


def running_triangle_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running closing-row total, div 3, after each key in decimal-text order."""
    all_edges = _edges(spark, sf_dir)
    return cycles.running_triangle_total(all_edges, _edges(spark, sf_dir, CLOSING_CAP))


RUNNING_TRIANGLE_TOTAL_SQL = f"""WITH {E_CTE}, {_capped_cte("C", CLOSING_CAP)},
W AS (SELECT DISTINCT a.src AS x, b.dst AS z FROM C a JOIN C b ON a.dst = b.src),
K AS (SELECT src AS id FROM E UNION SELECT z FROM W),
CL AS (SELECT c.src AS id, count(*) AS closed FROM C c JOIN W ON W.x = c.dst AND W.z = c.src GROUP BY c.src),
T AS (SELECT K.id, coalesce(CL.closed, 0) AS closed FROM K LEFT JOIN CL USING (id))
SELECT id, (sum(closed) OVER (ORDER BY CAST(id AS VARCHAR)
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) // 3)::BIGINT AS running_total
FROM T"""


def tagged_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Edges keyed by source and capped walk endpoints keyed by end, tagged by origin."""
    walks = paths.two_hop_walks(_edges(spark, sf_dir, CLOSING_CAP))
    return edge_ops.tagged_union(_edges(spark, sf_dir), walks)


TAGGED_UNION_SQL = f"""WITH {E_CTE}, {_capped_cte("C", CLOSING_CAP)}
SELECT src AS id, 'edge' AS origin, dst AS other FROM E
UNION ALL SELECT b.dst, 'path', a.src FROM C a JOIN C b ON a.dst = b.src"""


def triangles_shuffle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bag directed 3-cycle count among capped edges; writes the two-line report."""
    out = work_dir(spark, "triangles_shuffle")
    return triangle_jobs.triangles_shuffle_job(spark, _edges(spark, sf_dir, SHUFFLE_CAP), out)


TRIANGLES_SHUFFLE_SQL = f"""WITH {E_CTE}, {_capped_cte("C", SHUFFLE_CAP)}
SELECT count(*)::BIGINT AS matches, (count(*) // 3)::BIGINT AS triangles
FROM C a JOIN C b ON a.dst = b.src JOIN C c ON b.dst = c.src AND c.dst = a.src"""


def triangles_broadcast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same count with the capped pair table replicated in bounded blocks."""
    out = work_dir(spark, "triangles_broadcast")
    return triangle_jobs.triangles_broadcast_job(spark, _edges(spark, sf_dir, SHUFFLE_CAP), out)


TRIANGLES_BROADCAST_SQL = TRIANGLES_SHUFFLE_SQL


def triangles_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capped edge rows probed against distinct follower sets, strict cap."""
    return triangle_jobs.triangles_adjacency_job(spark, _edges(spark, sf_dir, ADJACENCY_CAP, strict=True))


TRIANGLES_ADJACENCY_SQL = f"""WITH {E_CTE}, {_capped_cte("C", ADJACENCY_CAP, True)},
D AS (SELECT DISTINCT src, dst FROM C)
SELECT count(*)::BIGINT AS matches, (count(*) // 3)::BIGINT AS triangles
FROM C a JOIN D b ON a.dst = b.src JOIN D c ON b.dst = c.src AND c.dst = a.src"""


def closing_edge_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closing edge rows, div 3; writes walk endpoints and running totals as text."""
    out = work_dir(spark, "closing_edge_count")
    return triangle_jobs.closing_edge_job(
        spark, _edges(spark, sf_dir), _edges(spark, sf_dir, CLOSING_CAP), f"{out}/walks", f"{out}/totals"
    )


CLOSING_EDGE_COUNT_SQL = f"""WITH {E_CTE}, {_capped_cte("C", CLOSING_CAP)},
W AS (SELECT DISTINCT a.src AS x, b.dst AS z FROM C a JOIN C b ON a.dst = b.src),
M AS (SELECT count(*) AS m FROM C c SEMI JOIN W ON W.x = c.dst AND W.z = c.src)
SELECT m::BIGINT AS matches, (m // 3)::BIGINT AS closing FROM M"""


def shortcut_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct feed-forward pairs over last follows, div 3; writes the report."""
    out = work_dir(spark, "shortcut_count")
    return triangle_jobs.shortcut_job(spark, _edges(spark, sf_dir, SHORTCUT_CAP), SHORTCUT_CAP, out)


LAST_CTE = "L AS (SELECT src AS v, arg_max(dst, line_id) AS lv FROM C GROUP BY src)"

SHORTCUT_COUNT_SQL = f"""WITH {E_CTE}, {_capped_cte("C", SHORTCUT_CAP)}, {LAST_CTE},
P AS (SELECT DISTINCT c.src, ly.lv FROM C c JOIN L ly ON c.dst = ly.v JOIN L lx ON lx.v = c.src AND lx.lv = ly.lv)
SELECT count(*)::BIGINT AS matches, (count(*) // 3)::BIGINT AS shortcuts FROM P"""


def triangle_semantics_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four 'triangle' programs side by side at their own caps."""
    figures = [
        ("shuffle", SHUFFLE_CAP, cycles.bag_cycle_matches(_edges(spark, sf_dir, SHUFFLE_CAP))),
        ("adjacency", ADJACENCY_CAP, cycles.adjacency_matches(_edges(spark, sf_dir, ADJACENCY_CAP, strict=True))),
        ("closing", CLOSING_CAP, cycles.closing_row_count(_edges(spark, sf_dir, CLOSING_CAP))),
        ("shortcut", SHORTCUT_CAP, paths.shortcut_matches(_edges(spark, sf_dir, SHORTCUT_CAP), SHORTCUT_CAP)),
    ]
    rows = [
        m.select(
            F.lit(name).alias("program"),
            F.lit(cap).cast("bigint").alias("max_id"),
            F.col("matches").cast("bigint").alias("matches"),
            F.expr("matches div 3").cast("bigint").alias("result"),
        )
        for name, cap, m in figures
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


TRIANGLE_SEMANTICS_REPORT_SQL = f"""WITH {E_CTE},
C1 AS (SELECT * FROM E WHERE src <= {SHUFFLE_CAP} AND dst <= {SHUFFLE_CAP}),
C2 AS (SELECT * FROM E WHERE src < {ADJACENCY_CAP} AND dst < {ADJACENCY_CAP}),
D2 AS (SELECT DISTINCT src, dst FROM C2),
C3 AS (SELECT * FROM E WHERE src <= {CLOSING_CAP} AND dst <= {CLOSING_CAP}),
W3 AS (SELECT DISTINCT a.src AS x, b.dst AS z FROM C3 a JOIN C3 b ON a.dst = b.src),
C AS (SELECT * FROM E WHERE src <= {SHORTCUT_CAP} AND dst <= {SHORTCUT_CAP}), {LAST_CTE},
P4 AS (SELECT DISTINCT c.src, ly.lv FROM C c JOIN L ly ON c.dst = ly.v JOIN L lx ON lx.v = c.src AND lx.lv = ly.lv),
R AS (
  SELECT 'shuffle' AS program, {SHUFFLE_CAP} AS max_id,
         (SELECT count(*) FROM C1 a JOIN C1 b ON a.dst = b.src JOIN C1 c ON b.dst = c.src AND c.dst = a.src) AS matches
  UNION ALL SELECT 'adjacency', {ADJACENCY_CAP},
         (SELECT count(*) FROM C2 a JOIN D2 b ON a.dst = b.src JOIN D2 c ON b.dst = c.src AND c.dst = a.src)
  UNION ALL SELECT 'closing', {CLOSING_CAP}, (SELECT count(*) FROM C3 c SEMI JOIN W3 ON W3.x = c.dst AND W3.z = c.src)
  UNION ALL SELECT 'shortcut', {SHORTCUT_CAP}, (SELECT count(*) FROM P4))
SELECT program, max_id::BIGINT AS max_id, matches::BIGINT AS matches, (matches // 3)::BIGINT AS result FROM R"""


def triangles_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct directed 3-cycles through each user of the de-duplicated graph."""
    return cycles.cycles_per_user(distinct_pairs(read_follow_edges(spark, sf_dir), drop_self=True))


D_CTE = (
    "D AS (SELECT DISTINCT src, dst FROM follow_edges "
    "WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)"
)

TRIANGLES_PER_USER_SQL = f"""WITH {D_CTE}
SELECT a.src AS id, count(*)::BIGINT AS cycles
FROM D a JOIN D b ON a.dst = b.src JOIN D c ON b.dst = c.src AND c.dst = a.src
WHERE a.src <> b.dst GROUP BY a.src"""


def triangle_count_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uncapped bag triangle figures without listing all two-step walks (exact)."""
    return sketches.triangle_count_approx(_edges(spark, sf_dir))


TRIANGLE_COUNT_APPROX_SQL = f"""WITH {E_CTE}
SELECT count(*)::BIGINT AS matches_est, (count(*) // 3)::BIGINT AS triangles_est
FROM E a JOIN E b ON a.dst = b.src JOIN E c ON b.dst = c.src AND c.dst = a.src"""


# -- neighbourhoods -------------------------------------------------------------------------


def follower_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct followers of each followed user, ascending."""
    return edge_ops.follower_sets(_edges(spark, sf_dir))


FOLLOWER_SETS_SQL = f"WITH {E_CTE} SELECT dst AS id, list_sort(list(DISTINCT src)) AS followers FROM E GROUP BY dst"


def neighbor_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In- and out-neighbours of every user, one entry per edge row."""
    return edge_ops.neighbor_lists(_edges(spark, sf_dir))


NEIGHBOR_LISTS_SQL = f"""WITH {E_CTE},
V AS (SELECT src AS id FROM E UNION SELECT dst FROM E),
I AS (SELECT dst AS id, list_sort(list(src)) AS ins FROM E GROUP BY dst),
O AS (SELECT src AS id, list_sort(list(dst)) AS outs FROM E GROUP BY src)
SELECT V.id, coalesce(I.ins, []::BIGINT[]) AS ins, coalesce(O.outs, []::BIGINT[]) AS outs
FROM V LEFT JOIN I USING (id) LEFT JOIN O USING (id)"""


def last_neighbor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's last follow in input order."""
    return paths.last_neighbor(_edges(spark, sf_dir))


LAST_NEIGHBOR_SQL = f"WITH {E_CTE} SELECT src, arg_max(dst, line_id) AS dst, max(line_id) AS line_id FROM E GROUP BY src"


def last_neighbor_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each capped edge extended by its target's last follow."""
    return paths.last_neighbor_paths(_edges(spark, sf_dir, SHORTCUT_CAP), SHORTCUT_CAP)


LAST_NEIGHBOR_PATHS_SQL = f"""WITH {E_CTE}, {_capped_cte("C", SHORTCUT_CAP)}, {LAST_CTE}
SELECT c.line_id, c.src, L.lv AS dst FROM C c JOIN L ON c.dst = L.v"""


def shortcut_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extended last-follow walks whose start's own last follow is the same user."""
    return paths.shortcut_paths(_edges(spark, sf_dir, SHORTCUT_CAP), SHORTCUT_CAP)


SHORTCUT_PATHS_SQL = f"""WITH {E_CTE}, {_capped_cte("C", SHORTCUT_CAP)}, {LAST_CTE}
SELECT c.line_id, c.src, ly.lv AS dst FROM C c JOIN L ly ON c.dst = ly.v JOIN L lx ON lx.v = c.src AND lx.lv = ly.lv"""


def edge_incidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each edge row under both endpoints with its direction."""
    return edge_ops.edge_incidence(_edges(spark, sf_dir))


EDGE_INCIDENCE_SQL = f"""WITH {E_CTE}
SELECT line_id, 'out' AS direction, src AS id, dst AS neighbor FROM E
UNION ALL SELECT line_id, 'in', dst, src FROM E"""


def reverse_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every edge row with its endpoints swapped."""
    return edge_ops.reverse_edges(_edges(spark, sf_dir))


REVERSE_EDGES_SQL = f"WITH {E_CTE} SELECT line_id, dst AS src, src AS dst FROM E"


def mutual_follows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of distinct users following each other."""
    return edge_ops.mutual_follows(distinct_pairs(read_follow_edges(spark, sf_dir)))


MUTUAL_FOLLOWS_SQL = f"""WITH {D_CTE}
SELECT a.src AS user_a, a.dst AS user_b FROM D a SEMI JOIN D b ON b.src = a.dst AND b.dst = a.src WHERE a.src < a.dst"""


def reciprocity_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each user's followees who follow back."""
    return edge_ops.reciprocity_by_user(distinct_pairs(read_follow_edges(spark, sf_dir), drop_self=True))


RECIPROCITY_BY_USER_SQL = f"""WITH {D_CTE},
M AS (SELECT a.src AS id, count(*) AS followees, count(b.src) AS mutual
      FROM D a LEFT JOIN D b ON b.src = a.dst AND b.dst = a.src GROUP BY a.src)
SELECT id, followees::BIGINT AS followees, mutual::BIGINT AS mutual, mutual / followees AS ratio FROM M"""


def follow_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top 10 accounts followed by each user's followees that the user does not follow."""
    return recommend.follow_recommendations(distinct_pairs(read_follow_edges(spark, sf_dir), drop_self=True), 10)


FOLLOW_RECOMMENDATIONS_SQL = f"""WITH {D_CTE},
C AS (SELECT a.src AS x, b.dst AS z, count(*) AS score FROM D a JOIN D b ON a.dst = b.src
      WHERE b.dst <> a.src GROUP BY 1, 2),
F AS (SELECT C.* FROM C ANTI JOIN D ON D.src = C.x AND D.dst = C.z)
SELECT x AS user_id, z AS candidate,
       (row_number() OVER (PARTITION BY x ORDER BY score DESC, z))::INTEGER AS position, score::BIGINT AS score
FROM F QUALIFY position <= 10"""


def similar_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 accounts whose followers overlap most with those of each followed account."""
    return recommend.similar_accounts(distinct_pairs(read_follow_edges(spark, sf_dir), drop_self=True), 10)


SIMILAR_ACCOUNTS_SQL = f"""WITH {D_CTE},
P AS (SELECT * FROM D WHERE src <> dst),
F AS (SELECT dst, count(*) AS n FROM P GROUP BY dst),
S AS (SELECT a.dst AS a, b.dst AS b, count(*) AS shared FROM P a JOIN P b USING (src) WHERE a.dst <> b.dst GROUP BY 1, 2),
J AS (SELECT a, b, shared, shared::DOUBLE / (x.n + y.n - shared) AS similarity
      FROM S JOIN F x ON x.dst = a JOIN F y ON y.dst = b)
SELECT a AS user_id, b AS similar_id,
       (row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b))::INTEGER AS position, shared, similarity
FROM J QUALIFY position <= 10"""


def recommendation_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many follows since September 2022 the suggestions of that day foretold, against popular accounts."""
    follows = read_follow_edges(spark, sf_dir).select("src", "dst", "followed_at").dropna().where("src <> dst")
    return recommend.recommendation_backtest(follows, BACKTEST_CUTOFF)


RECOMMENDATION_BACKTEST_SQL = """WITH L AS (SELECT * FROM follow_edges WHERE src <> dst AND followed_at IS NOT NULL),
O AS (SELECT DISTINCT src, dst FROM L WHERE followed_at < TIMESTAMPTZ '2022-09-01 00:00:00+00'),
N AS (SELECT DISTINCT src, dst FROM L ANTI JOIN O USING (src, dst)),
U AS (SELECT src FROM O INTERSECT SELECT src FROM N),
C AS (SELECT a.src, b.dst, count(*) AS score FROM O a JOIN O b ON a.dst = b.src WHERE b.dst <> a.src GROUP BY 1, 2),
R AS (SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY score DESC, dst) AS position
      FROM (SELECT C.* FROM C ANTI JOIN O USING (src, dst)) SEMI JOIN U USING (src) QUALIFY position <= 10),
F AS (SELECT dst, count(*) AS followers FROM O GROUP BY dst),
P AS (SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY followers DESC, dst) AS position
      FROM (SELECT * FROM U, F WHERE src <> dst) ANTI JOIN O USING (src, dst) QUALIFY position <= 10)
SELECT i::INTEGER AS position, (SELECT count(*) FROM U)::BIGINT AS users,
  (SELECT count(*) FROM R WHERE position = i)::BIGINT AS suggested,
  (SELECT count(*) FROM R SEMI JOIN N USING (src, dst) WHERE position = i)::BIGINT AS hits,
  (SELECT count(*) FROM P SEMI JOIN N USING (src, dst) WHERE position = i)::BIGINT AS popular_hits
FROM range(1, 11) t(i)"""


def joint_reach_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 accounts that together reach the most users, chosen one after another."""
    return reach.joint_reach_accounts(distinct_pairs(read_follow_edges(spark, sf_dir), drop_self=True))


def post_reach_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated audience of every account when posts are passed on for three steps."""
    return reach.post_reach_approx(distinct_pairs(read_follow_edges(spark, sf_dir)))


def post_arrival_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When a celebrity's post of March 2022 can first have reached each user."""
    return reach.post_arrival_times(follow_periods(spark, sf_dir), POST_SOURCE, POST_PUBLISHED)


def landmark_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follow steps from every user to each celebrity account that they can reach."""
    return structure.landmark_distances(distinct_pairs(read_follow_edges(spark, sf_dir)), LANDMARKS)


def strongly_connected_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of users who reach each other along follows, named by their smallest id."""
    return structure.strongly_connected_components(distinct_pairs(read_follow_edges(spark, sf_dir)))


def core_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How deep each user sits in the densely linked core of the graph."""
    return structure.core_numbers(read_follow_edges(spark, sf_dir).where("src is not null and dst is not null"))


def weakly_connected_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Islands of users joined by any follows, and circles joined by mutual ones."""
    return structure.weakly_connected_components(distinct_pairs(read_follow_edges(spark, sf_dir)))


def truss_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How tight a circle of common acquaintances each two linked users belong to."""
    return structure.truss_numbers(distinct_pairs(read_follow_edges(spark, sf_dir)))


def two_hop_counts_by_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two-step walks through each user, from degrees only."""
    return paths.walks_by_middle(_edges(spark, sf_dir))


TWO_HOP_COUNTS_BY_MIDDLE_SQL = f"""WITH {E_CTE},
I AS (SELECT dst AS id, count(*) AS i FROM E GROUP BY dst),
O AS (SELECT src AS id, count(*) AS o FROM E GROUP BY src)
SELECT id, (i * o)::BIGINT AS paths FROM I JOIN O USING (id)"""


# -- degrees and counts ---------------------------------------------------------------------


def follower_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follower rows per followed user, written as ``user_id,followers`` text and read back."""
    out = work_dir(spark, "follower_counts")
    return exports.follower_count_job(spark, _edges(spark, sf_dir), out)


FOLLOWER_COUNTS_SQL = f"WITH {E_CTE} SELECT dst AS user_id, count(*)::BIGINT AS followers FROM E GROUP BY dst"


def degree_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In/out degree by rows and by distinct neighbours per user."""
    return degrees.degree_table(_edges(spark, sf_dir))


DEGREE_TABLE_SQL = f"""WITH {E_CTE},
V AS (SELECT src AS id FROM E UNION SELECT dst FROM E),
I AS (SELECT dst AS id, count(*) AS in_degree, count(DISTINCT src) AS followers FROM E GROUP BY dst),
O AS (SELECT src AS id, count(*) AS out_degree, count(DISTINCT dst) AS followees FROM E GROUP BY src)
SELECT V.id, coalesce(in_degree, 0)::BIGINT AS in_degree, coalesce(out_degree, 0)::BIGINT AS out_degree,
       coalesce(followers, 0)::BIGINT AS followers, coalesce(followees, 0)::BIGINT AS followees
FROM V LEFT JOIN I USING (id) LEFT JOIN O USING (id)"""


def in_degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users per follower count, zero included."""
    return degrees.in_degree_distribution(_edges(spark, sf_dir))


IN_DEGREE_DISTRIBUTION_SQL = f"""WITH {E_CTE},
V AS (SELECT src AS id FROM E UNION SELECT dst FROM E),
I AS (SELECT dst AS id, count(*) AS n FROM E GROUP BY dst)
SELECT coalesce(n, 0)::BIGINT AS in_degree, count(*)::BIGINT AS users FROM V LEFT JOIN I USING (id) GROUP BY 1"""


def top_followed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 100 most followed users, ties by smaller id."""
    return degrees.top_followed(_edges(spark, sf_dir), 100)


TOP_FOLLOWED_SQL = f"""WITH {E_CTE},
FC AS (SELECT dst AS user_id, count(*) AS followers FROM E GROUP BY dst)
SELECT (row_number() OVER (ORDER BY followers DESC, user_id))::INTEGER AS position, user_id,
       followers::BIGINT AS followers
FROM FC QUALIFY position <= 100"""


def dangling_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Followed users who follow nobody."""
    return degrees.dangling_users(_edges(spark, sf_dir))


DANGLING_USERS_SQL = f"""WITH {E_CTE}
SELECT dst AS id, count(*)::BIGINT AS followers FROM E WHERE dst NOT IN (SELECT src FROM E) GROUP BY dst"""


def edge_multiplicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated follow lines collapsed to one row per pair."""
    return edge_ops.edge_multiplicity(_edges(spark, sf_dir, extra=("followed_at",)))


EDGE_MULTIPLICITY_SQL = """WITH E AS (SELECT DISTINCT line_id, src, dst, followed_at FROM follow_edges
                   WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT src, dst, count(*)::BIGINT AS lines, min(line_id) AS first_line_id, min(followed_at) AS first_followed_at
FROM E GROUP BY src, dst"""


def edge_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-row profile of the raw follow edge table."""
    return degrees.edge_quality_profile(read_follow_edges(spark, sf_dir))


EDGE_QUALITY_PROFILE_SQL = f"""WITH L AS (SELECT DISTINCT line_id, src, dst, followed_at FROM follow_edges), {E_CTE},
P AS (SELECT DISTINCT src, dst FROM E),
U AS (SELECT src AS id FROM E UNION SELECT dst FROM E)
SELECT (SELECT count(*) FROM follow_edges)::BIGINT AS rows,
       ((SELECT count(*) FROM follow_edges) - (SELECT count(*) FROM L))::BIGINT AS resent_rows,
       (SELECT count(*) FROM L WHERE src IS NULL OR dst IS NULL)::BIGINT AS null_endpoint_lines,
       (SELECT count(*) FROM E)::BIGINT AS edges,
       (SELECT count(*) FROM P)::BIGINT AS distinct_pairs,
       (SELECT count(*) FROM E WHERE src = dst)::BIGINT AS self_follows,
       (SELECT count(*) FROM U)::BIGINT AS users,
       (SELECT count(*) FROM U WHERE id NOT IN (SELECT src FROM E))::BIGINT AS dangling_users,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM E GROUP BY dst)), 0)::BIGINT AS max_in_degree,
       (SELECT count(*) FROM L WHERE followed_at IS NULL)::BIGINT AS null_followed_at"""


def late_follows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines more than a day behind the latest event time seen earlier in input order."""
    lines = read_follow_edges(spark, sf_dir).select("line_id", "src", "dst", "followed_at").distinct()
    return timeline.late_follows(lines, 24 * 3600)


LATE_FOLLOWS_SQL = """WITH L AS (SELECT DISTINCT line_id, src, dst, followed_at FROM follow_edges),
H AS (SELECT *, max(followed_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM L)
SELECT line_id, src, dst, followed_at, ((epoch_us(high) - epoch_us(followed_at)) // 1000000)::BIGINT AS lag_seconds
FROM H WHERE followed_at IS NOT NULL AND high IS NOT NULL AND epoch_us(high) - epoch_us(followed_at) > 86400000000"""


def daily_new_followers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """New follows per user and UTC day, kept by a restartable stream over the edge table."""
    out = work_dir(spark, "daily_new_followers")
    return streams.daily_new_followers_stream(
        spark, table_path(sf_dir, "follow_edges"), f"{out}/table", f"{out}/checkpoint"
    )


DAILY_NEW_FOLLOWERS_SQL = """WITH L AS (SELECT DISTINCT line_id, src, dst, followed_at FROM follow_edges
                   WHERE src IS NOT NULL AND dst IS NOT NULL AND followed_at IS NOT NULL)
SELECT dst AS user_id, CAST(timezone('UTC', followed_at) AS DATE) AS day, count(*)::BIGINT AS follows
FROM L GROUP BY 1, 2"""


def follower_surge_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which an account suddenly gained far more followers, kept by a restartable stream."""
    out = work_dir(spark, "follower_surge_alerts")
    return streams.follower_surge_alerts_stream(spark, table_path(sf_dir, "follow_edges"), f"{out}/table", f"{out}/checkpoint")


FOLLOWER_SURGE_ALERTS_SQL = f"""WITH D AS ({DAILY_NEW_FOLLOWERS_SQL}),
B AS (SELECT *, coalesce((SELECT sum(follows) FROM D p WHERE p.user_id = D.user_id AND p.day BETWEEN D.day - 28 AND D.day - 1), 0)::BIGINT AS before FROM D)
SELECT * FROM B WHERE follows >= 5 AND 28 * follows > 3 * before"""


def follow_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The periods in which each user followed each account."""
    edges = edge_bag(read_follow_edges(spark, sf_dir), extra=("followed_at",), by="src")
    return timeline.follow_periods(edges, read_follow_removals(spark, sf_dir))


FOLLOW_PERIODS_SQL = """WITH E AS (SELECT DISTINCT line_id, src, dst, followed_at FROM follow_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND followed_at IS NOT NULL),
N AS (SELECT E.line_id, E.src, E.dst, E.followed_at, min(r.removed_at) AS ended_at
      FROM E LEFT JOIN follow_removals r ON r.src = E.src AND r.dst = E.dst AND r.removed_at >= E.followed_at
      GROUP BY ALL)
SELECT src, dst, min(followed_at) AS started_at, ended_at, count(*)::BIGINT AS lines FROM N GROUP BY src, dst, ended_at"""


def follow_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each month's follows that still stood one, three, six and twelve months later."""
    times = read_follow_edges(spark, sf_dir).select("followed_at").union(read_follow_removals(spark, sf_dir).select("removed_at"))
    return timeline.follow_retention(follow_periods(spark, sf_dir), times.agg(F.max("followed_at")))


FOLLOW_RETENTION_SQL = f"""WITH P AS ({FOLLOW_PERIODS_SQL}),
S AS (SELECT greatest((SELECT max(followed_at) FROM follow_edges), (SELECT max(removed_at) FROM follow_removals)) AS seen_until),
A AS (SELECT P.*, age_days, started_at + age_days * INTERVAL 24 HOUR AS later
      FROM P, S, (SELECT unnest([30, 90, 180, 365])::INT AS age_days) WHERE started_at + age_days * INTERVAL 24 HOUR <= seen_until)
SELECT date_trunc('month', started_at)::DATE AS month, age_days, count(*)::BIGINT AS follows,
  count(*) FILTER (ended_at IS NULL OR ended_at > later)::BIGINT AS kept,
  count(*) FILTER (ended_at IS NULL OR ended_at > later) / count(*) AS share
FROM A GROUP BY 1, 2"""


def distinct_followers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct followers per followed user (HyperLogLog++)."""
    return sketches.distinct_followers_approx(read_follow_edges(spark, sf_dir))


def top_followed_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Heavily followed users from per-task Misra-Gries summaries."""
    return sketches.top_followed_approx(_edges(spark, sf_dir), phi=0.001)


def in_degree_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate follower-count quantiles over all users."""
    return sketches.in_degree_quantiles_approx(_edges(spark, sf_dir))


# -- text formats, ingestion ----------------------------------------------------------------


def read_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the received lines as edge text, then scan it in drop mode."""
    staged = work_dir(spark, "edge_text")
    read_edge_lines(spark, sf_dir).select(F.col("line").alias("value")).write.option("lineSep", "\n").text(staged)
    return edge_text.read_edges(spark, staged, mode=edge_text.DROP)


READ_EDGES_SQL = f"SELECT {PARSED} FROM edge_lines WHERE {WELL_FORMED}"

MALFORMED_REASON_SQL = """CASE
  WHEN len(string_split(line, ',')) <> 2 THEN 'fields'
  WHEN NOT (regexp_full_match(split_part(line, ',', 1), '[0-9]+')
            AND regexp_full_match(split_part(line, ',', 2), '[0-9]+')) THEN 'not_integer'
  ELSE 'overflow' END"""


def malformed_edge_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Received lines that are not edges, with a reason, written to a quarantine table."""
    quarantine = work_dir(spark, "quarantine")
    classified = edge_text.classify_edge_lines(read_edge_lines(spark, sf_dir))
    edge_text.malformed_lines(classified).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


MALFORMED_EDGE_LINES_SQL = f"""SELECT line_id, file_name, line_no, line, {MALFORMED_REASON_SQL} AS reason
FROM edge_lines WHERE line <> '' AND NOT ({WELL_FORMED})"""


def edge_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse received lines, quarantine malformed ones, append typed edges to a table."""
    out = work_dir(spark, "edge_ingest")
    ingest.ingest_edge_lines(spark, read_edge_lines(spark, sf_dir), f"{out}/edges", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/edges")


EDGE_FILE_INGEST_SQL = f"SELECT line_id, file_name, line_no, {PARSED} FROM edge_lines WHERE {WELL_FORMED}"


def read_rank_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the rank state through its tab-separated text form."""
    out = work_dir(spark, "rank_state_text")
    text_io.write_rank_state(read_rank_state_table(spark, sf_dir), out)
    return text_io.read_rank_state(spark, out)


READ_RANK_STATE_SQL = "SELECT id, neighbor, rank FROM rank_state"


def export_counts_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follower counts written as ``user_id,followers`` lines, read back."""
    return exports.export_counts(spark, _edges(spark, sf_dir), work_dir(spark, "counts_csv"), "csv")


EXPORT_COUNTS_CSV_SQL = f"WITH {E_CTE} SELECT CAST(dst AS VARCHAR) || ',' || CAST(count(*) AS VARCHAR) AS line FROM E GROUP BY dst"


def export_counts_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follower counts written as ``user_id<TAB>followers`` lines, read back."""
    return exports.export_counts(spark, _edges(spark, sf_dir), work_dir(spark, "counts_tsv"), "tsv")


EXPORT_COUNTS_TSV_SQL = (
    f"WITH {E_CTE} SELECT CAST(dst AS VARCHAR) || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM E GROUP BY dst"
)


def export_counts_tuples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follower counts written as ``(user_id,followers)`` lines, read back."""
    return exports.export_counts(spark, _edges(spark, sf_dir), work_dir(spark, "counts_tuples"), "tuples")


EXPORT_COUNTS_TUPLES_SQL = (
    f"WITH {E_CTE} SELECT '(' || CAST(dst AS VARCHAR) || ',' || CAST(count(*) AS VARCHAR) || ')' AS line "
    "FROM E GROUP BY dst"
)


def export_counts_key_sorted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follower counts in 4 files, each ascending by user id as text, read back with positions."""
    return exports.export_counts_key_sorted(spark, _edges(spark, sf_dir), work_dir(spark, "counts_sorted"), 4)


def export_triangle_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The capped bag triangle count written as a two-line report and read back."""
    out = work_dir(spark, "triangle_report")
    return triangle_jobs.triangle_report_roundtrip(spark, _edges(spark, sf_dir, SHUFFLE_CAP), out)


EXPORT_TRIANGLE_REPORT_SQL = f"""WITH {E_CTE}, {_capped_cte("C", SHUFFLE_CAP)}
SELECT 'Number of triangles:' AS label, (count(*) // 3)::BIGINT AS triangles
FROM C a JOIN C b ON a.dst = b.src JOIN C c ON b.dst = c.src AND c.dst = a.src"""


def two_hop_endpoints_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capped walk endpoints staged as CSV and scanned back."""
    staging = work_dir(spark, "walk_endpoints")
    return exports.stage_walk_endpoints(spark, _edges(spark, sf_dir, CLOSING_CAP), staging)


TWO_HOP_ENDPOINTS_EXPORT_SQL = f"""WITH {E_CTE}, {_capped_cte("C", CLOSING_CAP)}
SELECT a.src, b.dst FROM C a JOIN C b ON a.dst = b.src"""


def follows_view_from_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A follow graph derived from the order tables: customer follows part."""
    return derive_follows(read_table(spark, sf_dir, "orders"), read_table(spark, sf_dir, "lineitem"))


FOLLOWS_VIEW_FROM_ORDERS_SQL = """SELECT (o_custkey + 1)::BIGINT AS src, (l_partkey + 1)::BIGINT AS dst,
       ((l_orderkey * 8 + l_linenumber) * 1000000 + l_partkey)::BIGINT AS ord
FROM lineitem JOIN orders ON l_orderkey = o_orderkey"""


def follower_counts_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of the edge table, then the received files merged in exactly once."""
    out = work_dir(spark, "counts_incremental")
    table = f"{out}/counts"
    incremental.create_count_table(spark, table, degrees.follower_counts(_edges(spark, sf_dir)))
    incremental.merge_received_lines(spark, table, read_edge_lines(spark, sf_dir), f"{out}/quarantine")
    return incremental.read_counts(spark, table)


FOLLOWER_COUNTS_INCREMENTAL_SQL = f"""WITH {E_CTE},
B AS (SELECT dst AS user_id, count(*) AS n FROM E GROUP BY dst),
NL AS (SELECT file_name, line_no, arg_min(line, received_at) AS line FROM edge_lines GROUP BY file_name, line_no),
W AS (SELECT {PARSED} FROM NL WHERE {WELL_FORMED}),
A AS (SELECT dst AS user_id, count(*) AS n FROM W GROUP BY dst)
SELECT user_id, (coalesce(B.n, 0) + coalesce(A.n, 0))::BIGINT AS followers FROM B FULL JOIN A USING (user_id)"""


# -- streams --------------------------------------------------------------------------------


def follower_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follower counts kept by a restartable stream over the edge table."""
    out = work_dir(spark, "follower_counts_stream")
    return streams.follower_counts_stream(spark, table_path(sf_dir, "follow_edges"), f"{out}/table", f"{out}/checkpoint")


FOLLOWER_COUNTS_STREAM_SQL = FOLLOWER_COUNTS_SQL


def edge_lines_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Received lines ingested as a stream, once per file line."""
    out = work_dir(spark, "edge_lines_stream")
    return streams.edge_lines_stream_ingest(spark, table_path(sf_dir, "edge_lines"), f"{out}/work", f"{out}/checkpoint")


EDGE_LINES_STREAM_INGEST_SQL = f"""WITH F AS (SELECT * FROM edge_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at, line_id) = 1)
SELECT file_name, line_no, line_id, {PARSED} FROM F WHERE {WELL_FORMED}"""


def triangles_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The capped bag triangle count kept by a restartable stream."""
    out = work_dir(spark, "triangles_stream")
    return streams.triangles_stream(spark, table_path(sf_dir, "follow_edges"), f"{out}/table", f"{out}/checkpoint")


TRIANGLES_STREAM_SQL = TRIANGLES_SHUFFLE_SQL


def _follow_and_removal_files(sf_dir: str) -> tuple[str, str]:
    return table_path(sf_dir, "follow_edges"), table_path(sf_dir, "follow_removals")


def current_follower_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follower counts kept by a restartable stream of follows and unfollows."""
    out = work_dir(spark, "current_follower_counts")
    return streams.current_follower_counts_stream(spark, *_follow_and_removal_files(sf_dir), f"{out}/table", f"{out}/checkpoint")


STANDING_CTE = f"""{E_CTE.replace("src, dst FROM", "src, dst, followed_at FROM")},
A AS (SELECT * FROM E WHERE NOT EXISTS (SELECT 1 FROM follow_removals r
      WHERE r.src = E.src AND r.dst = E.dst AND (E.followed_at IS NULL OR r.removed_at >= E.followed_at)))"""
CURRENT_FOLLOWER_COUNTS_STREAM_SQL = f"""WITH {STANDING_CTE}
SELECT dst AS user_id, count(*)::BIGINT AS followers FROM A GROUP BY dst"""


def current_triangles_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The uncapped bag triangle count kept by a restartable stream of follows and unfollows."""
    out = work_dir(spark, "current_triangles")
    return streams.current_triangles_stream(spark, *_follow_and_removal_files(sf_dir), f"{out}/table", f"{out}/checkpoint")


CURRENT_TRIANGLES_STREAM_SQL = f"""WITH {STANDING_CTE}
SELECT count(*)::BIGINT AS matches, (count(*) // 3)::BIGINT AS triangles
FROM A a JOIN A b ON a.dst = b.src JOIN A c ON b.dst = c.src AND c.dst = a.src"""


# -- ranks ----------------------------------------------------------------------------------


def _unrolled_rank_sql(iterations: int, damping: float) -> str:
    """Rank iterations over the follow graph, one materialised CTE per iteration."""
    parts = [
        E_CTE,
        "V AS (SELECT src AS id FROM E UNION SELECT dst FROM E)",
        "N AS (SELECT count(*)::DOUBLE AS n FROM V)",
        "OD AS (SELECT src, count(*)::DOUBLE AS d FROM E GROUP BY src)",
        "T AS (SELECT E.src, E.dst, 1.0 / OD.d AS share FROM E JOIN OD USING (src))",
        "DG AS (SELECT id FROM V WHERE id NOT IN (SELECT src FROM OD))",
        "R0 AS MATERIALIZED (SELECT id, 1.0 / (SELECT n FROM N) AS rank FROM V)",
    ]
    for t in range(1, iterations + 1):
        prev = f"R{t - 1}"
        parts.append(
            f"R{t} AS MATERIALIZED (SELECT V.id, {1.0 - damping!r} / (SELECT n FROM N) + {damping!r} * "
            f"(coalesce(s.recv, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM {prev} SEMI JOIN DG USING (id)) "
            f"/ (SELECT n FROM N)) AS rank FROM V LEFT JOIN (SELECT T.dst AS id, sum({prev}.rank * T.share) AS recv "
            f"FROM T JOIN {prev} ON T.src = {prev}.id GROUP BY T.dst) s USING (id))"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT id, rank FROM R{iterations}"


def _unrolled_sink_rank_sql(iterations: int) -> str:
    """Same-iteration sink rank over the rank-state graph, one materialised CTE per iteration."""
    parts = [
        S_CTE,
        "E AS (SELECT id AS src, neighbor AS dst FROM S WHERE id <> 0)",
        "V AS (SELECT src AS id FROM E UNION SELECT dst FROM E WHERE dst <> 0)",
        "N AS (SELECT count(*)::DOUBLE AS n FROM V)",
        "OD AS (SELECT src, count(*)::DOUBLE AS d FROM E GROUP BY src)",
        "T AS (SELECT E.src, E.dst, 1.0 / OD.d AS share FROM E JOIN OD USING (src))",
        "DG AS (SELECT id FROM V WHERE id NOT IN (SELECT src FROM OD))",
        "R0 AS MATERIALIZED (SELECT id, 1.0 / (SELECT n FROM N) AS rank FROM V)",
    ]
    for t in range(1, iterations + 1):
        p = f"R{t - 1}"
        parts.append(
            f"L{t} AS MATERIALIZED (SELECT (SELECT coalesce(sum(rank), 0.0) FROM {p} SEMI JOIN DG USING (id)) + "
            f"(SELECT coalesce(sum({p}.rank * T.share), 0.0) FROM T JOIN {p} ON T.src = {p}.id WHERE T.dst = 0) AS lost)"
        )
        parts.append(
            f"R{t} AS MATERIALIZED (SELECT V.id, coalesce(s.recv, 0.0) + (SELECT lost FROM L{t}) / (SELECT n FROM N) "
            f"AS rank FROM V LEFT JOIN (SELECT T.dst AS id, sum({p}.rank * T.share) AS recv FROM T JOIN {p} "
            f"ON T.src = {p}.id WHERE T.dst <> 0 GROUP BY T.dst) s USING (id))"
        )
    return (
        "WITH " + ",\n".join(parts)
        + f"\nSELECT id, rank FROM R{iterations} UNION ALL SELECT 0::BIGINT, lost FROM L{iterations}"
    )


def rank_state_sink_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Undamped rank over the rank-state graph (``id -> neighbor``) for 10 iterations, rank
    sent to neighbour 0 shared in the same iteration; the row for 0 reports the last
    shared amount."""
    state = _state(spark, sf_dir)
    edges = state.select(F.col("id").alias("line_id"), F.col("id").alias("src"), F.col("neighbor").alias("dst"))
    return rank.rank_with_sink(edges, 0, 10)


RANK_STATE_SINK_RANK_SQL = _unrolled_sink_rank_sql(10)


def first_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 101 ranks of the rank-state graph by id as text; writes ``(id,rank)`` lines."""
    first = materialize(rank.first_ranks(rank_state_sink_rank(spark, sf_dir), 101))
    text_io.write_tuples(first, "id", "rank", work_dir(spark, "first_ranks"))
    return first


FIRST_RANKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CAST(id AS VARCHAR)) AS INTEGER) AS position, id, rank
FROM ({RANK_STATE_SINK_RANK_SQL.strip().rstrip(";")}) ORDER BY position LIMIT 101
"""


def pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Undamped rank of every user after 10 iterations; writes ``id<TAB>rank`` lines."""
    ranks = rank.pagerank(edge_bag(read_follow_edges(spark, sf_dir), by="src"), 10)
    out = work_dir(spark, "pagerank")
    text_io.write_tsv(ranks, "id", "rank", out)
    return ranks


PAGERANK_SQL = _unrolled_rank_sql(10, 1.0)


def pagerank_damped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank with damping 0.85 after 20 iterations."""
    return rank.pagerank_damped(edge_bag(read_follow_edges(spark, sf_dir), by="src"), 0.85, 20)


PAGERANK_DAMPED_SQL = _unrolled_rank_sql(20, 0.85)


def pagerank_until_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Undamped rank iterated until the L1 change drops below 1e-9 (at most 100 iterations)."""
    return rank.pagerank_until_converged(edge_bag(read_follow_edges(spark, sf_dir), by="src"), 1e-9, 100)


def initial_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uniform starting rank for every user plus the sink row."""
    return rank.initial_ranks(read_follow_edges(spark, sf_dir))


INITIAL_RANKS_SQL = """WITH V AS (SELECT src AS id FROM follow_edges WHERE src IS NOT NULL
                   UNION SELECT dst FROM follow_edges WHERE dst IS NOT NULL)
SELECT id, 1.0 / (SELECT count(*) FROM V) AS rank FROM V UNION ALL SELECT 0::BIGINT, 0.0"""


def edges_with_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each edge row with the rank of its follower from the rank state."""
    return rank.edges_with_rank(_edges(spark, sf_dir), _state(spark, sf_dir))


EDGES_WITH_RANK_SQL = f"""WITH {E_CTE}, {S_CTE}
SELECT E.line_id, E.src, E.dst, S.rank FROM E JOIN S ON E.src = S.id"""


def _unrolled_lagged_sql(iterations: int, pending: float) -> str:
    parts = [S_CTE, "N AS (SELECT count(*)::DOUBLE AS n FROM S)", "S0 AS MATERIALIZED (SELECT * FROM S)"]
    parts.append(f"Q0 AS MATERIALIZED (SELECT {pending!r}::DOUBLE AS q)")
    for t in range(1, iterations + 1):
        p = f"S{t - 1}"
        parts.append(
            f"S{t} AS MATERIALIZED (SELECT s.id, s.neighbor, CASE WHEN s.id = 0 THEN 0.0 ELSE coalesce(i.inc, 0.0) END "
            f"+ (SELECT q FROM Q{t - 1}) / (SELECT n FROM N) AS rank FROM {p} s LEFT JOIN "
            f"(SELECT neighbor AS id, sum(rank) AS inc FROM {p} WHERE neighbor <> 0 GROUP BY neighbor) i USING (id))"
        )
        parts.append(
            f"Q{t} AS MATERIALIZED (SELECT coalesce(sum(trunc(rank * 10000)), 0) / 10000.0 AS q "
            f"FROM {p} WHERE neighbor = 0)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT id, neighbor, rank FROM S{iterations}"


def pagerank_lagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten lagged one-neighbour iterations, a text snapshot after each."""
    out = work_dir(spark, "pagerank_lagged")
    return lagged_rank.pagerank_lagged_job(spark, read_rank_state_table(spark, sf_dir), f"{out}/state", 10)


PAGERANK_LAGGED_SQL = _unrolled_lagged_sql(10, 0.0)


def pagerank_lagged_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five lagged iterations resumed from the saved state with pending mass 0.01."""
    out = work_dir(spark, "pagerank_lagged_resume")
    return lagged_rank.pagerank_lagged_resume_job(spark, read_rank_state_table(spark, sf_dir), 0.01, f"{out}/state", 5)


PAGERANK_LAGGED_RESUME_SQL = _unrolled_lagged_sql(5, 0.01)


def pagerank_lagged_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lagged iteration run directly on repeated ids, one row per id surviving each pass."""
    out = work_dir(spark, "pagerank_lagged_raw")
    return lagged_rank.pagerank_lagged_raw_job(spark, read_rank_state_table(spark, sf_dir), f"{out}/state", 10)


def rank_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank messages of the state: rank to the neighbour, 0.0 to itself."""
    return rank_state.rank_contributions(_state(spark, sf_dir))


RANK_CONTRIBUTIONS_SQL = f"""WITH {S_CTE}
SELECT neighbor AS id, rank AS contribution FROM S UNION ALL SELECT id, 0.0 FROM S"""


def incoming_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank arriving at each neighbour id."""
    return rank_state.incoming_rank(_state(spark, sf_dir))


INCOMING_RANK_SQL = f"WITH {S_CTE} SELECT neighbor AS id, sum(rank) AS incoming FROM S GROUP BY neighbor"


def dangling_mass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total rank the state sends to the sink 0."""
    return rank_state.dangling_mass(_state(spark, sf_dir))


DANGLING_MASS_SQL = f"WITH {S_CTE} SELECT coalesce(sum(rank), 0.0) AS dangling FROM S WHERE neighbor = 0"


def dangling_mass_fixed_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank sent to the sink with each message truncated to 1/10000."""
    return rank_state.dangling_mass_fixed_point(_state(spark, sf_dir), 10000)


DANGLING_MASS_FIXED_POINT_SQL = f"""WITH {S_CTE}
SELECT coalesce(sum(trunc(rank * 10000)), 0) / 10000.0 AS dangling FROM S WHERE neighbor = 0"""


def state_node_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the rank state and ids occurring once."""
    return rank_state.node_count(read_rank_state_table(spark, sf_dir))


STATE_NODE_COUNT_SQL = """SELECT (SELECT count(*) FROM rank_state)::BIGINT AS node_rows,
       (SELECT count(*) FROM (SELECT id FROM rank_state GROUP BY id HAVING count(*) = 1))::BIGINT AS unique_ids"""


def merge_rank_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incoming rank merged back into the state."""
    return rank_state.merge_rank_state(_state(spark, sf_dir))


MERGE_RANK_STATE_SQL = f"""WITH {S_CTE}
SELECT s.id, s.neighbor, CASE WHEN s.id = 0 THEN 0.0 ELSE coalesce(i.inc, 0.0) END AS rank
FROM S s LEFT JOIN (SELECT neighbor AS id, sum(rank) AS inc FROM S GROUP BY neighbor) i USING (id)"""


def redistribute_mass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A dangling mass of 0.01 spread over the state, sink row unchanged."""
    return rank_state.redistribute_mass(_state(spark, sf_dir), 0.01)


REDISTRIBUTE_MASS_SQL = f"""WITH {S_CTE}
SELECT id, CASE WHEN id = 0 THEN rank ELSE rank + 0.01 / (SELECT count(*) FROM S) END AS rank FROM S"""


def lookup_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranks of a fixed list of ids."""
    return rank_state.lookup_ranks(read_rank_state_table(spark, sf_dir), list(LOOKUP_IDS))


LOOKUP_RANKS_SQL = f"SELECT id, rank FROM rank_state WHERE id IN {tuple(LOOKUP_IDS)!r}"
