"""Independent DuckDB SQL implementations of the ingest queries, used as a reference in tests."""

from furlong.schemas import PRIZE_MONEY, RUNNER_COLUMNS

_SPECIALITIES = "('TROT_ATTELE', 'TROT_MONTE', 'PLAT', 'OBSTACLE')"
_JSON_TYPES = {
    "int": "('BIGINT', 'UBIGINT')",
    "bigint": "('BIGINT', 'UBIGINT')",
    "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "boolean": "('BOOLEAN')",
}
_PRIZE_FIELDS = (
    "gainsCarriere",
    "gainsVictoires",
    "gainsPlace",
    "gainsAnneeEnCours",
    "gainsAnneePrecedente",
)
_NESTED_FIELDS = {
    "rapport": "dernierRapportDirect.rapport",
    **{
        name: f"gainsParticipant.{field}"
        for name, field in zip(PRIZE_MONEY, _PRIZE_FIELDS, strict=True)
    },
}
_RACE_COLUMNS = (
    "race_date",
    "reunion",
    "course",
    "hippo_code",
    "hippo_nom",
    "distance",
)
_ENTRY_COLUMNS = [name for name in RUNNER_COLUMNS if name not in _RACE_COLUMNS]


def _json_field_sql(json_col: str, path: str, data_type: str = "string") -> str:
    text_sql = f"json_extract_string({json_col}, '$.{path}')"
    if data_type == "string":
        return text_sql
    return f"case when json_type({json_col}, '$.{path}') in {_JSON_TYPES[data_type]} then try_cast({text_sql} as {data_type}) end"


def _entry_field_sql(name: str) -> str:
    first, *rest = name.split("_")
    return _json_field_sql(
        "item",
        _NESTED_FIELDS.get(name, first + "".join(map(str.title, rest))),
        RUNNER_COLUMNS[name],
    )


def _validate_documents_sql(table: str, request_key_col: str, array_path: str) -> str:
    return rf"""
        select doc_id, race_date, {request_key_col} as asked_for, fetched_at, http_status,
               case when http_status is null then 'no_answer'
                    when http_status <> 200 then 'http_error'
                    when regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') then 'empty_body'
                    when doc is null then 'bad_json'
                    when json_type(doc, '{array_path}') is distinct from 'ARRAY' then 'no_list' end as reason,
               json_extract(doc, '{array_path}[*]') as items
        from (select *, case when json_valid(body) then body end as doc from (select distinct * from {table}))"""


def _latest_items_sql(validated_sql: str) -> str:
    return f"""
        select doc_id, race_date, asked_for, unnest(items) as item, generate_subscripts(items, 1) as item_no
        from (select * from ({validated_sql}) where reason is null
              qualify row_number() over (partition by race_date, asked_for
                                         order by fetched_at desc, doc_id desc) = 1)"""


def _explode_races_sql(table: str) -> str:
    meetings_sql = _latest_items_sql(
        _validate_documents_sql(table, "feed", "$.programme.reunions")
    )
    return f"select race_date, item as meeting, unnest(json_extract(item, '$.courses[*]')) race from ({meetings_sql})"


def _active_races_sql(table: str) -> str:
    return f"""
        select distinct race_date, {_json_field_sql('race', 'numReunion', 'bigint')} as reunion,
               {_json_field_sql('race', 'numExterne', 'int')} as course,
               lower({_json_field_sql('race', 'specialite')}) as specialite,
               {_json_field_sql('race', 'distance', 'int')} as distance,
               {_json_field_sql('meeting', 'hippodrome.code')} as hippo_code,
               {_json_field_sql('meeting', 'hippodrome.libelleCourt')} as hippo_nom
        from ({_explode_races_sql(table)})
        where {_json_field_sql('meeting', 'statut')} is distinct from 'ANNULEE'
          and {_json_field_sql('race', 'statut')} is distinct from 'COURSE_ANNULEE'
          and {_json_field_sql('race', 'specialite')} in {_SPECIALITIES} and reunion is not null and course is not null"""


def _entries_sql(table: str) -> str:
    return f"""
        with typed as (
            select doc_id, race_date, asked_for as race_ref, item_no::int as entry_no,
                   {', '.join(f'{_entry_field_sql(name)} as {name}' for name in _ENTRY_COLUMNS)},
                   json_type(item, '$.dernierRapportDirect') is not distinct from 'OBJECT' as has_odds,
                   json_type(item, '$.gainsParticipant') is not distinct from 'OBJECT' as has_prizes
            from ({_latest_items_sql(_validate_documents_sql(table, 'race_ref', '$.participants'))})),
        priced as (select *, not has_odds and bool_or(has_odds) over (partition by doc_id) unpriced from typed)
        select *, case when unpriced then 'unpriced'
                       when has_odds and rapport is null then 'malformed'
                       when ({' + '.join(PRIZE_MONEY)}) is null
                            and bool_or(has_prizes and not unpriced) over (partition by doc_id) then 'malformed'
                       else 'ok' end as verdict
        from priced"""


def _valid_entries_sql(programme_table: str, runner_table: str) -> str:
    counts_sql = ", ".join(
        f"count({name}) over (partition by doc_id) as n_{name}"
        for name in _ENTRY_COLUMNS
    )
    return f"""
        select * from (select *, 'R' || reunion || '/C' || course as race_ref from ({_active_races_sql(programme_table)}))
        join (select *, {counts_sql}, entry_no = min(entry_no) over (partition by doc_id) as leads
              from ({_entries_sql(runner_table)}) where verdict = 'ok') using (race_date, race_ref)"""


def _runner_rows_sql(programme_table: str, runner_table: str) -> str:
    def column_sql(name: str, data_type: str) -> str:
        value_sql = (
            name
            if name in _RACE_COLUMNS
            else f"if(n_{name} = 0, 0::{data_type}, {name})"
        )
        return (
            f"nullif({value_sql}, '') as {name}"
            if data_type == "string"
            else f"{value_sql} as {name}"
        )

    select_list = ", ".join(
        column_sql(name, data_type) for name, data_type in RUNNER_COLUMNS.items()
    )
    return f"select specialite, {select_list} from ({_valid_entries_sql(programme_table, runner_table)})"


FETCH_DAY_SQL = "make_timestamp(epoch_us(fetched_at))::date"
CHECKED_PROGRAMMES_SQL = _validate_documents_sql(
    "programme_docs", "feed", "$.programme.reunions"
)
CHECKED_RUNNERS_SQL = _validate_documents_sql(
    "runner_docs", "race_ref", "$.participants"
)
CHECKED_DIVIDENDS_SQL = _validate_documents_sql("payout_docs", "race_ref", "$")

PROGRAMME_RACES_SQL = _active_races_sql("programme_docs")

RUNNER_ENTRIES_SQL = f"""
    select race_date, race_ref, entry_no, doc_id, numero, nom, rapport, gain_carriere, verdict
    from ({_entries_sql('runner_docs')})"""

INGEST_HISTORY_SQL = _runner_rows_sql("programme_docs", "runner_docs")

INGEST_RACE_CARDS_SQL = _runner_rows_sql(
    f"(from programme_docs where {FETCH_DAY_SQL} <= race_date)",
    f"(from runner_docs where {FETCH_DAY_SQL} <= race_date)",
)

PAYOUTS_WITH_DOCUMENT_SQL = f"""
    with races as (
        select distinct lower({_json_field_sql('race', 'specialite')}) as specialite, race_date,
               {_json_field_sql('meeting', 'numExterne', 'bigint')} as reunion,
               {_json_field_sql('race', 'numExterne', 'int')} as course
        from ({_explode_races_sql('programme_docs')}) where {_json_field_sql('race', 'specialite')} in {_SPECIALITIES}),
    entries as (
        select doc_id, race_date, asked_for, {_json_field_sql('item', 'typePari')} as bet,
               unnest(json_extract(item, '$.rapports[*]')) as entry
        from ({_latest_items_sql(CHECKED_DIVIDENDS_SQL)})),
    codes as (select *, trim(unnest(json_extract_string(entry, '$.combinaison[*]'))) as code from entries)
    select races.*,
           case when bet in ('E_SIMPLE_GAGNANT', 'SIMPLE_GAGNANT_INTERNATIONAL') then 'E_SIMPLE_GAGNANT'
                when bet in ('E_SIMPLE_PLACE', 'SIMPLE_PLACE_INTERNATIONAL') then 'E_SIMPLE_PLACE' end as pari,
           try_cast(code as int) as numero, {_json_field_sql('entry', 'dividendePourUnEuro', 'double')} / 100 as rapport,
           doc_id
    from races join codes on codes.race_date = races.race_date and asked_for = 'R' || reunion || '/C' || course
    where pari is not null and rapport is not null and regexp_full_match(code, '[+-]?[0-9]+')"""

INGEST_PAYOUTS_SQL = f"select * exclude (doc_id) from ({PAYOUTS_WITH_DOCUMENT_SQL})"

INGEST_RACE_CATALOGUE_SQL = f"""
    select distinct race_date, {_json_field_sql('race', 'numReunion', 'bigint')} as reunion,
           {_json_field_sql('race', 'numOrdre', 'int')} as course,
           nullif({_json_field_sql('race', 'libelle')}, '') as libelle,
           nullif({_json_field_sql('race', 'libelleCourt')}, '') as libelle_court,
           {_json_field_sql('race', 'montantPrix', 'double')} as montant_prix,
           {_json_field_sql('race', 'distance', 'int')} as distance,
           nullif({_json_field_sql('race', 'distanceUnit')}, '') as distance_unit,
           nullif({_json_field_sql('race', 'discipline')}, '') as discipline,
           nullif({_json_field_sql('race', 'specialite')}, '') as specialite,
           {_json_field_sql('race', 'nombreDeclaresPartants', 'int')} as nombre_declares_partants,
           try_cast(json_extract(race, '$.ordreArrivee') as int[][]) as ordre_arrivee,
           nullif({_json_field_sql('race', 'hippodrome.codeHippodrome')}, '') as hippo_code,
           nullif({_json_field_sql('race', 'hippodrome.libelleCourt')}, '') as hippo_court,
           nullif({_json_field_sql('race', 'hippodrome.libelleLong')}, '') as hippo_long
    from ({_explode_races_sql('programme_docs')})"""

BACKFILL_RESUME_SQL = f"""
    with days as (
        select unnest(generate_series(min(race_date), max(race_date), interval 1 day))::date as race_date
        from programme_docs),
    fetched as (select race_date, bool_or(reason is null) as usable from ({CHECKED_PROGRAMMES_SQL}) group by all),
    counts as (
        select race_date, count(distinct (reunion, course)) as races, count(*) as runners
        from ({INGEST_HISTORY_SQL}) group by all)
    select race_date,
           case when usable is null then 'missing' when not usable then 'failed'
                when runners is null then 'empty' else 'loaded' end as status,
           coalesce(races, 0) as races, coalesce(runners, 0) as runners
    from days left join fetched using (race_date) left join counts using (race_date)"""

_ALL_CHECKED_DOCUMENTS_SQL = f"""
    select 'programme_docs' as source, * from ({CHECKED_PROGRAMMES_SQL})
    union all select 'runner_docs', * from ({CHECKED_RUNNERS_SQL})
    union all select 'payout_docs', * from ({CHECKED_DIVIDENDS_SQL})"""

INGEST_REJECTS_SQL = f"""
    select source, doc_id, race_date, asked_for, http_status, reason,
           bool_or(reason is null) over (partition by source, race_date, asked_for) as recovered
    from ({_ALL_CHECKED_DOCUMENTS_SQL}) qualify reason is not null"""

_FIELD_STATUS_STRUCTS = ", ".join(
    f"struct_pack(column_name := '{name}', defaulted := n_{name} = 0, absent := {name} is null)"
    for name in _ENTRY_COLUMNS
)

MISSING_FIELD_REPORT_SQL = f"""
    select specialite, column_name, count(*) filter (leads) as races,
           count(*) filter (leads and defaulted) as races_defaulted,
           count(*) filter (defaulted) as rows_defaulted, count(*) filter (absent and not defaulted) as rows_null
    from (select specialite, leads, unnest([{_FIELD_STATUS_STRUCTS}], recursive := true)
          from ({_valid_entries_sql('programme_docs', 'runner_docs')}))
    group by all"""

FETCH_GAPS_SQL = f"""
    with wanted as (
        select distinct race_date, reunion, course, 'R' || reunion || '/C' || course as asked_for,
               unnest(['runner_docs', 'payout_docs']) as source
        from ({PROGRAMME_RACES_SQL}))
    select race_date, reunion, course, source, count(doc_id) as attempts,
           make_timestamp(epoch_us(max(fetched_at))) as last_attempt,
           first(http_status order by fetched_at desc, doc_id desc) as last_status
    from wanted left join ({_ALL_CHECKED_DOCUMENTS_SQL}) using (source, race_date, asked_for)
    group by all having count(doc_id) = count(reason)"""


def _parse_date_sql(date_col: str) -> str:
    return f"""case when regexp_full_match({date_col}, '[0-9]{{8}}') and {date_col}[5:8] <> '0000'
                    then try_cast({date_col}[5:8] || '-' || {date_col}[3:4] || '-' || {date_col}[1:2] as date) end"""


PARSE_REQUEST_DATES_SQL = f"""
    with plain as (select *, replace(start_text, '/', '') as typed from run_requests),
    long as (
        select *, if(length(typed) = 6, typed[1:4] || printf('%02d', year(run_date) // 100) || typed[5:6], typed) code
        from plain)
    select request_id,
           if(start_text is null, run_date - (job = 'results')::int, {_parse_date_sql('code')}) as start_date,
           {_parse_date_sql('end_text')} as end_date, strftime(start_date, '%d%m%Y') as start_code,
           start_date is not null and (end_text is null or end_date is not null) as valid
    from long"""

REQUEST_DAYS_SQL = f"""
    with ranges as (
        select request_id, start_date, coalesce(step_days, 1) as step,
               coalesce(end_date, start_date + day_count, run_date - 1) - start_date as length
        from run_requests join ({PARSE_REQUEST_DATES_SQL}) using (request_id) where valid and step > 0),
    days as (select *, unnest(range(0, length, step))::int as after from ranges)
    select request_id, start_date + after as race_date, after // step + 1 as day_no,
           strftime(start_date + after, '%d%m%Y') as day_code,
           start_date + after in (select race_date from ({CHECKED_PROGRAMMES_SQL}) where reason is null) as landed
    from days"""
