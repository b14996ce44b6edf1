"""Brute-force SQL statements of the persona-file queries, written independently of the Spark plans.

They run on DuckDB over views named like the tables and state what the jobs must return.
"""

USER_LABELS_SQL = """
select line_id, regexp_extract(file, '_(train|valid)$', 1) split,
       string_split(line, '||')[1] uid, string_split(line, '||')[2] gender,
       try_cast(string_split(line, '||')[3] as integer) birth_year, string_split(line, '||')[4] location
from persona_lines where file in ('users_train', 'users_valid') and line <> ''
"""

ADJACENCY_SQL = """
with l as (
  select line_id, string_split(line, ' ') p from persona_lines where file in ('fans_train', 'fans_valid') and line <> ''),
latest as (select p[1] uid, arg_max(p, line_id) p from l group by p[1])
select uid, cast(i - 2 as integer) pos, p[i] fan from latest, range(2, len(p) + 1) t(i)
"""

STATUS_LINES_SQL = """
with l as (
  select line_id, regexp_extract(file, '_(train|valid)$', 1) split,
         regexp_extract(line, '^([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', ['a', 'b', 'c', 'd', 'e', 'f']) m,
         regexp_matches(line, '^([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),(.*)$') ok
  from persona_lines where file in ('statuses_train', 'statuses_valid') and line <> '')
select line_id, split, m.a uid, try_cast(m.b as bigint) retweet_cnt, try_cast(m.c as bigint) review_cnt,
       m.d source, m.e time, m.f content
from l where ok
"""

_REGIONS = """
  ('辽宁', '东北'), ('吉林', '东北'), ('黑龙江', '东北'),
  ('河北', '华北'), ('山西', '华北'), ('内蒙古', '华北'), ('北京', '华北'), ('天津', '华北'),
  ('山东', '华东'), ('江苏', '华东'), ('安徽', '华东'), ('浙江', '华东'), ('台湾', '华东'), ('福建', '华东'), ('江西', '华东'), ('上海', '华东'),
  ('河南', '华中'), ('湖北', '华中'), ('湖南', '华中'),
  ('广东', '华南'), ('广西', '华南'), ('海南', '华南'), ('香港', '华南'), ('澳门', '华南'),
  ('云南', '西南'), ('重庆', '西南'), ('贵州', '西南'), ('四川', '西南'), ('西藏', '西南'),
  ('新疆', '西北'), ('陕西', '西北'), ('宁夏', '西北'), ('青海', '西北'), ('甘肃', '西北'),
  ('其他', '境外'), ('海外', '境外'), ('None', 'None')"""

DEMOGRAPHICS_SQL = f"""
with u as ({USER_LABELS_SQL}),
r(province, region) as (values {_REGIONS})
select u.line_id, u.uid, u.gender,
       case when birth_year is null then null when birth_year >= 1990 then '1990+'
            when birth_year >= 1980 then '1980-1989' else '1979-' end age,
       r.region
from u left join r on r.province = split_part(u.location, ' ', 1)
"""

USER_DOCUMENTS_SQL = f"""
with u as (select distinct split, uid from ({USER_LABELS_SQL})),
s as ({STATUS_LINES_SQL}),
t as (select split, uid, string_agg(content, '' order by line_id) text from s group by split, uid)
select u.split, u.uid, coalesce(t.text, '') text from u left join t using (split, uid)
"""

COMBINED_SQL = f"""
with d as ({USER_DOCUMENTS_SQL}),
v as (select uid, any_value(text) vt from d where split = 'valid' and text <> '' group by uid)
select d.split, d.uid, coalesce(v.vt, d.text) text from d left join v using (uid)
"""

# Word characters as Java's Unicode-aware \\w understands them.
_WORD = "[\\p{L}\\p{Mn}\\p{Mc}\\p{Me}\\p{Nd}\\p{Pc}]"

TFIDF_SQL = f"""
with d as ({COMBINED_SQL}),
n as (select count(*) n from d),
tok as (select split, uid, unnest(regexp_extract_all(lower(text), '{_WORD}{_WORD}+')) term from d),
tf as (select split, uid, term, count(*) tf from tok group by all),
voc as (select term, sum(tf) total, count(*) df from tf group by term order by total desc, term limit 10000),
w as (select tf.split, tf.uid, tf.term, tf.tf * (ln((1 + n.n) / (1 + voc.df)) + 1) w from tf join voc using (term), n)
select split, uid, term, w / sqrt(sum(w * w) over (partition by split, uid)) weight from w
"""
