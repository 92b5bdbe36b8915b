"""The exact point-set queries stated by brute force in DuckDB SQL; the tests compare the two."""

_FINITE_POINTS_SQL = "select * from point_sets where isfinite(x) and isfinite(y)"


def _standardise_sql(axis: str) -> str:
    return f"""if(min({axis}) over own = max({axis}) over own, 0,
                  ({axis} - avg({axis}) over own) / stddev_pop({axis}) over own)"""


AFFINE_POINTS_SQL = f"""
    select point_id, set_id, u, v, {_standardise_sql('u')} as u_scaled, {_standardise_sql('v')} as v_scaled
    from (select *, 0.6::double * x - 0.4::double * y as u, -0.6::double * x + 0.8::double * y as v
          from ({_FINITE_POINTS_SQL}))
    window own as (partition by set_id)"""

_ALL_PAIRS_SQL = f"""
    with points as (
        select point_id, set_id, {_standardise_sql('x')} as x, {_standardise_sql('y')} as y, count(*) over own as n
        from ({_FINITE_POINTS_SQL}) window own as (partition by set_id))
    select set_id, a.point_id as a, b.point_id as b, 0.3 * sqrt(least(1, 500 / a.n)) as radius,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) as distance
    from points a join points b using (set_id)"""

KNN_GRAPH_SQL = f"""
    select a as point_id, (row_number() over (partition by a order by round(distance, 9), b))::int neighbour_no,
           set_id, b as neighbour_id, distance
    from ({_ALL_PAIRS_SQL}) where a <> b qualify neighbour_no <= 3"""

SYMMETRIC_GRAPH_SQL = f"""
    with links as ({KNN_GRAPH_SQL})
    select src, dst, set_id, count(*) / 2 as weight
    from (select point_id as src, neighbour_id as dst, set_id from links
          union all select neighbour_id, point_id, set_id from links)
    group by all"""

EPS_NEIGHBOURS_SQL = f"""
    select a as point_id_a, b as point_id_b, set_id, distance
    from ({_ALL_PAIRS_SQL}) where a < b and distance <= radius"""

CLUSTER_DBSCAN_SQL = f"""
    with recursive near as materialized (select set_id, a, b from ({_ALL_PAIRS_SQL}) where distance <= radius),
    counted as (select set_id, a, count(*) as neighbours from near group by all),
    near_core as materialized (select a, b from near where b in (select a from counted where neighbours >= 5)),
    chained (cluster, b) as (
        select a, a from near_core group by a having min(b) = a
        union select cluster, near_core.b from chained join near_core on chained.b = near_core.a),
    clusters as (select a, min(cluster) as cluster from near_core join chained using (b) group by a)
    select a as point_id, set_id, neighbours,
           case when neighbours >= 5 then 'core' when cluster is null then 'noise' else 'border' end as role,
           coalesce(cluster, -1) as cluster
    from counted left join clusters using (a)"""
