"""DuckDB SQL for the expected final output of the streaming queries, used as a reference in tests."""

from furlong.queries.ingest_sql import (
    CHECKED_RUNNERS_SQL,
    FETCH_DAY_SQL,
    INGEST_HISTORY_SQL,
    PAYOUTS_WITH_DOCUMENT_SQL,
)
from furlong.queries.scoring_sql import PLACE_PAYOUTS_SQL, TAKINGS_SQL

STREAM_INGEST_HISTORY_SQL = INGEST_HISTORY_SQL

STREAM_INGEST_PAYOUTS_SQL = PAYOUTS_WITH_DOCUMENT_SQL

STREAM_DEDUP_PICKS_SQL = "select distinct * from picks"

STREAM_FETCH_HEALTH_SQL = f"""
    select {FETCH_DAY_SQL} as fetch_day, sum(copies)::bigint as deliveries, count(*) as fetches,
           count(*) filter (reason is null) as usable, count(*) filter (reason = 'no_answer') as no_answer,
           count(*) filter (reason = 'http_error') as http_error,
           count(*) filter (reason = 'empty_body') as empty_body,
           count(*) filter (reason = 'bad_json') as bad_json, count(*) filter (reason = 'no_list') as no_list
    from ({CHECKED_RUNNERS_SQL})
    join (select doc_id, count(*) as copies from runner_docs group by doc_id) using (doc_id)
    group by fetch_day"""

STREAM_SCORE_SQL = f"""
    select folder, index_classifier, {TAKINGS_SQL}
    from (select distinct folder, index_classifier, race_date, reunion, course, numero
          from picks where numero is not null)
    left join (select folder, race_date, reunion, course, numero, max(rapport) as rapport
               from ({PLACE_PAYOUTS_SQL}) group by all) using (folder, race_date, reunion, course, numero)
    group by folder, index_classifier"""
