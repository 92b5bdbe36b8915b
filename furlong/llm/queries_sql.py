"""DuckDB reference SQL for the corpus queries that have a single exact result."""

BEST_MATCHES_SQL = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(64 * x::double)::bigint) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), scored as (
    select q.vec_id as query_id, c.vec_id,
        coalesce(list_sum(list_transform(q.vector, lambda x, i: x * c.vector[i])), 0)::bigint as score
    from vectors q join vectors c on q.vec_id != c.vec_id
    where q.vec_id % 20 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scored
qualify rank <= 20
"""

NEAR_COPY_GROUPS_SQL = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), shingles as (
    select distinct doc_id,
        unnest(list_transform(range(greatest(len(words) - 2, 1)), lambda i: array_to_string(words[i + 1:i + 3], ' ')))
        as shingle
    from worded
    where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
), shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as common
    from shingles a join shingles b using (shingle)
    group by all
), links as (
    select one, other
    from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, member) as (
    select doc_id, doc_id from documents
    union
    select doc_id, other from reached join links on one = member
)
select doc_id, n_shingles, min(member) as component_id from sizes join reached using (doc_id) group by all
"""
