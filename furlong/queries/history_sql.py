"""The history queries stated independently in DuckDB SQL; the tests compare the two."""

from furlong.queries.ingest_sql import INGEST_HISTORY_SQL
from furlong.schemas import RUNNER_COLUMNS, SPECIALITIES

HISTORY_UPSERT_SQL = f"""
    with fresh as (select race_date, reunion, course, ordre_arrivee, rapport from ({INGEST_HISTORY_SQL})),
    merged as (
        select race_date, reunion, course, ordre_arrivee, rapport, 'kept' as outcome
        from runner_history anti join fresh using (race_date, reunion, course)
        union all select *, 'replaced' from fresh semi join runner_history using (race_date, reunion, course)
        union all select *, 'inserted' from fresh anti join runner_history using (race_date, reunion, course))
    select race_date, reunion, course, outcome, count(*) as runners,
           count(*) filter (ordre_arrivee in (1, 2)) as placed,
           coalesce(sum(rapport) filter (isfinite(rapport)), 0) as rapport_sum
    from merged group by all"""

HISTORY_COMPACT_SQL = """
    select *, count(*) over runner as copies from runner_history
    window runner as (partition by race_date, reunion, course, numero, if(numero is null, line_id, 0))
    qualify line_id = max(line_id) over runner"""

_FILE_NAME_PATTERN = rf"(participants|topredict)_({'|'.join(SPECIALITIES)})\.csv"

DISCOVER_FILES_SQL = f"""
    select file_path, coalesce(array_to_string(pieces[:-2], '/'), '') as folder,
           nullif(regexp_extract(pieces[-1], '{_FILE_NAME_PATTERN}', 1), '') as kind,
           nullif(regexp_extract(pieces[-1], '{_FILE_NAME_PATTERN}', 2), '') as specialite, n_lines
    from (select file_path, string_split(file_path, '/') as pieces, count(*) as n_lines
          from history_lines group by file_path)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^;"]*);'
_TYPE_PATTERNS = {
    "date": r"\d{4}-\d\d-\d\d",
    "int": r"-?\d+(\.0)?",
    "bigint": r"-?\d+(\.0)?",
    "double": r"[-+]?[\d.]+([eE][-+]?\d{1,2})?",
    "boolean": "True|False",
    "string": "(?s).*",
}
_TYPED_FIELDS = ", ".join(
    f"if(regexp_full_match(f[{index}], '{_TYPE_PATTERNS[kind]}'), try_cast(f[{index}] as {kind}), null) as {name}"
    for index, (name, kind) in enumerate(RUNNER_COLUMNS.items(), 1)
)
_ALL_FIELDS_VALID = " and ".join(
    f"({name} is null) = (f[{index}] is null)"
    for index, name in enumerate(RUNNER_COLUMNS, 1)
)

READ_HISTORY_CSV_SQL = f"""
    with cut as (
        select line_id, specialite,
               list_transform(regexp_extract_all(line_text || ';', '{_CSV_FIELD_PATTERN}', 1),
                              lambda x: nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')) as f
        from history_lines join ({DISCOVER_FILES_SQL}) using (file_path)
        where kind = 'participants' and regexp_full_match(line_text || ';', '(?:{_CSV_FIELD_PATTERN}){{32}}'))
    select line_id, specialite, {_TYPED_FIELDS} from cut
    where {_ALL_FIELDS_VALID} and race_date is not null and reunion is not null and course is not null"""

_ROUND_TRIP_TEMPLATES = {
    "string": "nullif({0}, '') as {0}",
    "double": "if(isfinite({0}), {0}, null) as {0}",
}

EXPORT_HISTORY_CSV_SQL = f"""
    select specialite, {', '.join(_ROUND_TRIP_TEMPLATES.get(kind, '{0}').format(name) for name, kind in RUNNER_COLUMNS.items())}
    from runner_history where specialite in {SPECIALITIES}"""

LIMIT_HISTORY_ROWS_SQL = """
    select line_id, specialite, (row_number() over (partition by specialite order by line_id))::int as row_no,
           race_date, reunion, course, numero, nom, ordre_arrivee
    from runner_history qualify row_no <= 1000"""
