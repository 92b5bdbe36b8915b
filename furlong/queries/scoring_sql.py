"""Independent DuckDB SQL implementations of the scoring queries, used as a reference in tests."""

from furlong.schemas import SPECIALITIES

_RUNNER_KEY_SQL = "race_date, reunion, course, numero"

PLACE_PAYOUTS_SQL = f"""
    select folder, specialite as result_specialite, {_RUNNER_KEY_SQL}, pari, if(isfinite(rapport), rapport, null) rapport
    from payouts where pari is distinct from 'E_SIMPLE_GAGNANT'"""

BEST_RETURNS_SQL = f"select {_RUNNER_KEY_SQL}, max(rapport) as rapport from ({PLACE_PAYOUTS_SQL}) group by all"

TAKINGS_SQL = """
    count(*) as played, count(rapport) as paid, coalesce(sum(rapport), 0) as gain,
    count(rapport) / count(*) as pct"""

SCORE_DETAIL_SQL = f"""
    select folder, result_specialite, index_classifier, {_RUNNER_KEY_SQL}, place, nom, hippo_code, pari, rapport
    from picks
    join (select distinct folder, specialite as result_specialite from payouts
          where specialite in {SPECIALITIES}) using (folder)
    left join ({PLACE_PAYOUTS_SQL}) using (folder, result_specialite, {_RUNNER_KEY_SQL})"""


def _folder_part_sql(position: int) -> str:
    part_sql = f"string_split(folder, ' ')[{position}]"
    return f"if(regexp_full_match({part_sql}, '[0-9]{{1,4}}'), try_cast({part_sql} as int), null)"


SCORE_SUMMARY_SQL = f"""
    with detail as ({SCORE_DETAIL_SQL})
    select folder, {_folder_part_sql(2)} as year, {_folder_part_sql(1)} as month, result_specialite, index_classifier,
           is_total, coalesce(sum(rapport), 0) as gain, count(*) as played, count(rapport) as paid,
           count(rapport) / count(*) as pct
    from (select *, false as is_total from detail
          union all select * replace ('' as index_classifier), true from detail)
    group by folder, result_specialite, index_classifier, is_total"""

PAID_PICKS_SQL = f"""
    select folder, index_classifier, concat_ws('-', race_date, reunion, reunion, course, numero) as runner_ref,
           nom, hippo_code, pari, rapport
    from picks join ({PLACE_PAYOUTS_SQL}) using (folder, {_RUNNER_KEY_SQL})"""

SCORE_OWN_SPECIALITY_SQL = f"""
    select index_classifier, specialite, count(distinct (race_date, reunion, course)) as races, {TAKINGS_SQL},
           gain / played as return_rate
    from (select distinct index_classifier, replace(specialite, ' ', '_') as specialite, {_RUNNER_KEY_SQL}
          from picks where numero is not null)
    left join ({BEST_RETURNS_SQL}) using ({_RUNNER_KEY_SQL})
    group by index_classifier, specialite"""

SCORE_BY_TRACK_SQL = f"""
    select index_classifier, hippo_code, discipline, {TAKINGS_SQL}, gain / played as return_rate
    from (select distinct index_classifier, {_RUNNER_KEY_SQL} from picks where numero is not null)
    left join ({BEST_RETURNS_SQL}) using ({_RUNNER_KEY_SQL})
    left join (from race_list qualify line_id = max(line_id) over (partition by race_date, reunion, course))
        using (race_date, reunion, course)
    group by index_classifier, hippo_code, discipline"""

DISTINCT_CLASSIFIERS_SQL = """
    select folder, index_classifier, count(*) as picks, count(distinct (race_date, reunion, course)) as races,
           min(race_date) as first_day, max(race_date) as last_day
    from picks group by all"""

CAP_PICKS_PER_RACE_SQL = """
    select *, (count(*) over (partition by folder, index_classifier, race_date, reunion, course))::int race_picks
    from picks where place = 1 qualify race_picks <= 3"""


def _load_stats_sql(table: str, reject_condition: str, dedup_key: str) -> str:
    return f"""
        select '{table}' as target, folder, count(*) as rows_read, count(*) filter ({reject_condition}) as rows_rejected,
               count(distinct {dedup_key}) filter (not ({reject_condition})) as rows_stored
        from {table} group by folder"""


LOAD_WAREHOUSE_SQL = f"""
    select target, folder, rows_read, rows_rejected, rows_read - rows_rejected - rows_stored as rows_repeated,
           rows_stored
    from ({_load_stats_sql('picks', 'numero is null', 'picks')}
          union all {_load_stats_sql('payouts', 'numero is null', 'payouts')}
          union all {_load_stats_sql('race_list', 'reunion + course is null', '(race_date, reunion, course)')})"""
