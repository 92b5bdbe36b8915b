"""The feature queries stated independently in DuckDB SQL; the tests compare the two."""

from collections.abc import Sequence

from furlong.functions.codes import SEXES, SHOEINGS
from furlong.schemas import MEASURES, NUMERIC_FEATURES, SPECIALITIES

_RACE_KEY_SQL = "specialite, race_date, reunion, course"


def each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Spell a piece of SQL once per column."""
    return separator.join(template.format(name) for name in names)


_FINITE_MEASURES = each("if(isfinite({0}::double), {0}::double, null) as {0}", MEASURES)


def _form_score_sql(table: str) -> str:
    return f"""
        select *, if(tokens = 0, 11, points / tokens) as score
        from (select *, len(finishes)::int as tokens,
                     coalesce(list_sum(list_transform(
                         regexp_extract_all(regexp_extract(array_to_string(finishes, ''), '^[0-9DTAR]*'), '.'),
                         lambda c: case when c = 'D' then 6 when c in ('0', 'T', 'A', 'R') then 11
                                        else ascii(c) - 48 end)), 0)::int as points
              from (select *, regexp_extract_all(coalesce(musique, ''),
                                                 '([0-9,DTARdtar])[amhscpoAMHSCPO,]', 1) as finishes
                    from {table}))"""


def _features_sql(table: str) -> str:
    return f"""
        select line_id, {_RACE_KEY_SQL}, nom, numero as runner, {_FINITE_MEASURES},
               coalesce(list_position({list(SEXES)}, sexe) - 1, -1)::double as sexe, score as musique, hippo_code,
               coalesce(list_position({list(SHOEINGS)}, deferre) - 1, 0)::int as deferre,
               coalesce(ordre_arrivee in (1, 2), false)::int as label
        from ({_form_score_sql(table)}) where specialite in {SPECIALITIES}"""


CONVERTED_CARDS_SQL = _features_sql("race_cards")

SPLIT_HISTORY_SQL = f"""
    select *, row_number() over (partition by specialite order by line_id) as row_no,
           5 * row_number() over (partition by specialite order by line_id desc)
               < count(*) over (partition by specialite) + 5 as held_out
    from ({_features_sql('runner_history')})"""

FORM_SCORE_SQL = (
    f"select line_id, tokens, points, score from ({_form_score_sql('runner_history')})"
)

FORM_TOKENS_SQL = """
    select line_id, token_no, token, upper(token[1]) as finish, lower(token[2]) as discipline
    from (select line_id, generate_subscripts(tokens, 1)::int as token_no, unnest(tokens) as token
          from (select line_id, regexp_extract_all(musique, '[0-9,DTAdta][amhscAMHSC,]') as tokens
                from runner_history))"""

TRAINING_SET_SQL = f"""
    select line_id, specialite, {each('{0}', NUMERIC_FEATURES)}, hippo_code, deferre, label
    from ({SPLIT_HISTORY_SQL})"""

PREDICTION_SET_SQL = f"""
    select line_id, {_RACE_KEY_SQL},
           (row_number() over (partition by {_RACE_KEY_SQL} order by numero nulls last, line_id))::int as card_no,
           (count(*) over (partition by {_RACE_KEY_SQL}))::int as field_size,
           nom, {each('{0}', NUMERIC_FEATURES)}, hippo_code, deferre
    from ({CONVERTED_CARDS_SQL})"""

DISTINCT_RACES_SQL = f"""
    select specialite,
           row_number() over (partition by specialite
                              order by race_date, reunion, course, hippo_code nulls last) as race_no,
           race_date, reunion, course, hippo_code, count(*) as n_lines, count(distinct numero) as runners
    from race_cards group by {_RACE_KEY_SQL}, hippo_code"""

LABEL_COUNTS_BY_TRACK_SQL = f"""
    select specialite, hippo_code, count(*) as runners, count(distinct (race_date, reunion, course)) as races,
           count(*) filter (ordre_arrivee in (1, 2)) as placed, count(*) filter (ordre_arrivee = 4) as fourth,
           count(*) filter (coalesce(ordre_arrivee, 0) = 0) as unranked, placed / runners as place_rate,
           avg(score) as mean_form
    from ({_form_score_sql('runner_history')}) group by specialite, hippo_code"""

MEASURE_VALUES_SQL = f"""
    from (select specialite, hippo_code, {_FINITE_MEASURES} from runner_history)
    unpivot include nulls (value for measure in ({each('{0}', MEASURES)}))"""

MEASURE_SUMMARY_SQL = f"""
    select specialite, measure, count(value) as n, coalesce(sum(value), 0) as total, avg(value) as mean,
           stddev_samp(value) as std, min(value) as minimum, quantile_cont(value, 0.25) as q1,
           quantile_cont(value, 0.5) as median, quantile_cont(value, 0.75) as q3, max(value) as maximum
    from ({MEASURE_VALUES_SQL}) group by all"""

ORDERED_SPLIT_SQL = (
    f"select line_id, specialite, row_no, held_out from ({SPLIT_HISTORY_SQL})"
)

STRATIFIED_FOLDS_SQL = f"""
    select line_id, specialite, label,
           (ntile(5) over (partition by specialite, label order by line_id) - 1)::int as fold
    from ({SPLIT_HISTORY_SQL}) where not held_out"""


def standardise_sql(rows: str) -> str:
    """Scale converted rows by the history's training rows."""
    filled = (
        f"select * replace ({each('coalesce({0}, -999) as {0}', NUMERIC_FEATURES)})"
    )
    moments = "avg({0}) as mean_{0}, if(min({0}) = max({0}), 1, stddev_pop({0})) as deviation_{0}"
    return f"""
        select rows.* replace ({each('({0} - mean_{0}) / deviation_{0} as {0}', NUMERIC_FEATURES)})
        from ({filled} from ({rows})) as rows
        join (select specialite, {each(moments, NUMERIC_FEATURES)}
              from ({filled} from ({SPLIT_HISTORY_SQL})) where not held_out group by specialite)
            using (specialite)"""


SCALE_STANDARD_SQL = f"""
    select line_id, specialite, held_out, {each('{0}', NUMERIC_FEATURES)}
    from ({standardise_sql(SPLIT_HISTORY_SQL)})"""

_MEAN_IMPUTE_TEMPLATE = (
    "coalesce({0}, avg({0}) over (partition by specialite), 0) as {0}"
)
_ROBUST_SCALE_TEMPLATE = (
    "({0} - q_{0}[2]) / if(q_{0}[3] = q_{0}[1], 1, q_{0}[3] - q_{0}[1]) as {0}"
)

SCALE_ROBUST_SQL = f"""
    with filled as (select line_id, specialite, {each(_MEAN_IMPUTE_TEMPLATE, NUMERIC_FEATURES)} from ({SPLIT_HISTORY_SQL}))
    select line_id, specialite, {each(_ROBUST_SCALE_TEMPLATE, NUMERIC_FEATURES)}
    from filled
    join (select specialite, {each('quantile_cont({0}, [0.25, 0.5, 0.75]) as q_{0}', NUMERIC_FEATURES)}
          from filled group by specialite) using (specialite)"""

SCALE_MINMAX_SQL = f"""
    with split as ({SPLIT_HISTORY_SQL})
    select line_id, specialite, held_out,
           {each('({0} - low_{0}) / if(high_{0} = low_{0}, 1, high_{0} - low_{0}) as {0}', MEASURES)}
    from split
    left join (select specialite, {each('min({0}) as low_{0}, max({0}) as high_{0}', MEASURES)}
               from split where not held_out group by specialite) using (specialite)"""

ONE_HOT_ENCODE_SQL = f"""
    with seen as (
        select specialite, list_sort(list(distinct hippo_code), 'asc', 'nulls last') as tracks,
               list_sort(list(distinct deferre)) as shoeings
        from ({SPLIT_HISTORY_SQL}) group by specialite),
    slots as (
        select line_id, specialite, (len(tracks) + len(shoeings))::int as width,
               (list_position(tracks, hippo_code) - 1)::int as track_slot,
               (len(tracks) + list_position(shoeings, deferre) - 1)::int as shoeing_slot
        from ({CONVERTED_CARDS_SQL}) join seen using (specialite))
    select *, list_transform(range(width),
                             lambda slot: coalesce(slot in (track_slot, shoeing_slot), false)::int) as indicators
    from slots"""


def _label_codes_sql(column: str, name: str) -> str:
    return f"""
        select {column}, (row_number() over (order by {column}) - 1)::int as {name}
        from runner_history where {column} is not null group by {column}"""


LABEL_ENCODE_SQL = f"""
    select source, line_id, hippo_index, deferre_index
    from (select 'history' as source, * from runner_history union all select 'card', * from race_cards)
    left join ({_label_codes_sql('hippo_code', 'hippo_index')}) using (hippo_code)
    left join ({_label_codes_sql('deferre', 'deferre_index')}) using (deferre)"""

POLYNOMIAL_TERMS_SQL = f"""
    select line_id,
           [1::double] || m || flatten(list_transform(m, lambda a, i: list_transform(m[i:], lambda b: a * b))) terms
    from (select line_id, [{each('{0}::double', MEASURES)}] as m from runner_history
          where {each('isfinite({0}::double)', MEASURES, ' and ')})"""


def _rival_pairs_sql(rows: str, vector: str) -> str:
    return f"""
        with lines as (select line_id, {_RACE_KEY_SQL}, runner, {vector} as vector from ({rows}))
        select a.line_id as line_id_a, b.line_id as line_id_b, list_avg(a.vector) as mean_u,
               list_avg(b.vector) as mean_v, unnest(a.vector) as u, unnest(b.vector) as v
        from lines a join lines b using ({_RACE_KEY_SQL}) where a.line_id < b.line_id and a.runner <> b.runner"""


RIVAL_DISTANCES_SQL = f"""
    select line_id_a, line_id_b, sqrt(sum((u - v) ^ 2)) as euclidean, sum((u - v) ^ 2) as sqeuclidean,
           sum(abs(u - v)) as manhattan, max(abs(u - v)) as chebyshev,
           1 - sum(u * v) / nullif(sqrt(sum(u * u) * sum(v * v)), 0) as cosine,
           1 - sum((u - mean_u) * (v - mean_v))
               / nullif(sqrt(sum((u - mean_u) ^ 2) * sum((v - mean_v) ^ 2)), 0) as correlation,
           if(sum(abs(u + v)) > 1e-13 * manhattan, manhattan / sum(abs(u + v)), null) as braycurtis,
           coalesce(sum(abs(u - v) / nullif(abs(u) + abs(v), 0)), 0) as canberra, avg((u <> v)::int) as hamming
    from ({_rival_pairs_sql(standardise_sql(SPLIT_HISTORY_SQL), f"[{each('{0}', NUMERIC_FEATURES)}]")})
    group by line_id_a, line_id_b"""

_BOOLEAN_VECTOR_SQL = (
    f"[{each('coalesce(isfinite({0}::double) and {0} <> 0, false)::int', MEASURES)}]"
)

RIVAL_DISTANCES_BOOLEAN_SQL = f"""
    select line_id_a, line_id_b, m / 15 as matching, coalesce(m / nullif(2 * a + m, 0), 0) as dice,
           coalesce(m / nullif(a + m, 0), 0) as jaccard, (m - a + 15) / (m + 15) as kulsinski,
           2 * m / (a + d + 2 * m) as rogerstanimoto, 2 * m / (a + d + 2 * m) as sokalmichener,
           (15 - a) / 15 as russellrao, coalesce(2 * m / nullif(a + 2 * m, 0), 0) as sokalsneath,
           coalesce(2 * b * c / nullif(a * d + b * c, 0), 0) as yule
    from (select line_id_a, line_id_b, count(*) filter (u + v = 2) as a, count(*) filter (u > v) as b,
                 count(*) filter (u < v) as c, count(*) filter (u + v = 0) as d, count(*) filter (u <> v) as m
          from ({_rival_pairs_sql('select *, numero as runner from race_cards', _BOOLEAN_VECTOR_SQL)}) group by all)"""
