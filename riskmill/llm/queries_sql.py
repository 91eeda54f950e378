"""Brute-force (all-pairs) DuckDB implementations of the corpus queries that can be expressed in plain SQL."""

NEAR_DUPLICATE_GROUPS = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from worded
), shingles as (
    select distinct doc_id,
           concat_ws(' ', word, lead(word, 1) over w, lead(word, 2) over w, lead(word, 3) over w) as shingle
    from placed
    window w as (partition by doc_id order by place)
    qualify place <= greatest(n_words - 3, 1)
), sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
), shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as n_shared
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id
    group by all
), links as (
    select one, other
    from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select reached.doc_id, links.other from reached join links on links.one = reached.other
)
select doc_id, n_shingles, min(other) as component_id from sizes join reached using (doc_id) group by all
"""

URL_VERDICTS = """
with rules(verdict, host, path) as (
    values ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses as (
    select page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, a.host, a.path, r.host || r.path as rule,
       coalesce(r.verdict, case when a.host = '' then 'block' else 'allow' end) as verdict
from addresses a
left join rules r on ends_with('.' || a.host, '.' || r.host) and starts_with(a.path, r.path)
qualify row_number() over (partition by page_id order by length(r.host || r.path) desc) = 1
"""
