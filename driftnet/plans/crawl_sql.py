"""Brute-force SQL statements of the fetch-log queries, written independently of the Spark plans.

They run on DuckDB over views named like the tables and state what the jobs must return.
"""

ROUTED_SQL = """
select seq, url, meta['spider'] spider, status,
       case when meta['spider'] in ('people_html', 'people_api', 'people_follow') and url like '%/account/unhuman%' then 'drop'
            when status = 200 then 'parse'
            when meta['spider'] in ('movie_list', 'movie_html', 'movie_api') and status = 400 then 'backoff'
            when meta['spider'] in ('people_html', 'people_api', 'people_follow') and status = 400 then 'drop'
            when meta['spider'] in ('people_html', 'people_api', 'people_follow') and status between 401 and 499 then 'backoff'
            else 'retry' end action,
       case when (meta['spider'] in ('people_html', 'people_api', 'people_follow') and url like '%/account/unhuman%') or status = 200
                 then null
            when meta['spider'] in ('movie_list', 'movie_html', 'movie_api') and status = 400 then fetched_at + interval 300 second
            when meta['spider'] in ('people_html', 'people_api', 'people_follow') and status = 400 then null
            when meta['spider'] in ('people_html', 'people_api', 'people_follow') and status between 401 and 499
                 then fetched_at + interval 300 second
            else fetched_at end not_before
from responses
"""

ERROR_RATES_SQL = f"""
select a.spider, date_trunc('hour', r.fetched_at) as hour, count(*) fetches, count(*) filter (a.action <> 'parse') failed,
       count(*) filter (a.action <> 'parse') / count(*) error_rate
from ({ROUTED_SQL}) a join responses r using (seq) group by 1, 2
"""

VALIDATED_SQL = """
select seq, meta['spider'] spider,
       case when meta['spider'] is null then 'no_spider'
            when status is null or status not between 100 and 599 then 'bad_status'
            when status = 200 and meta['spider'] in ('movie_list', 'movie_api', 'people_api', 'people_follow', 'account', 'cards')
                 and not coalesce(json_valid(body) and json_type(body) in ('OBJECT', 'ARRAY'), false) then 'bad_json' end reason
from responses
"""

VALIDATION_SQL = f"select seq, spider, reason is null valid, reason from ({VALIDATED_SQL})"

LISTED_SQL = """
with pages as (
  select seq, meta['tag'] tag, try_cast(meta['offset'] as integer) "offset", body::json -> 'data' data
  from responses
  where status = 200 and meta['spider'] = 'movie_list' and json_valid(body) and json_type(body) = 'OBJECT'
    and json_type(body::json -> 'data') = 'ARRAY')
select seq, cast(i - 1 as integer) pos, tag, "offset",
       json_extract_string(data, '$[' || (i - 1) || '].id') movie_id,
       json_extract_string(data, '$[' || (i - 1) || '].url') url,
       json_extract_string(data, '$[' || (i - 1) || '].title') title,
       try_cast(json_extract_string(data, '$[' || (i - 1) || '].rate') as double) rate
from pages, range(1, cast(json_array_length(data) as bigint) + 1) t(i)
"""

NEXT_REQUESTS_SQL = """
with listing as (
  select seq, url, try_cast(meta['offset'] as integer) "offset", json_array_length(body::json -> 'data') n
  from responses
  where status = 200 and meta['spider'] = 'movie_list' and json_valid(body) and json_type(body) = 'OBJECT'
    and json_type(body::json -> 'data') = 'ARRAY'),
follow as (
  select seq, json_extract(body, '$.paging.is_end') is_end, json_extract_string(body, '$.paging.next') nxt
  from responses
  where status = 200 and meta['spider'] = 'people_follow' and json_valid(body) and json_type(body) = 'OBJECT'),
wanted as (
  select regexp_replace(url, 'page_start=[0-9]*', 'page_start=' || cast("offset" + 20 as varchar), 'g') url, 'listing' kind, seq
  from listing where n > 0
  union all
  select nxt, 'follow_page', seq from follow where is_end = 'false'::json and nxt is not null)
select url, arg_min(kind, seq) kind, min(seq) source_seq from wanted where url is not null group by url
"""

FOLLOW_EDGES_SQL = """
with pages as (
  select seq, meta['token'] token, meta['direction'] direction, body::json -> 'data' data
  from responses
  where status = 200 and meta['spider'] = 'people_follow' and json_valid(body) and json_type(body) = 'OBJECT'),
listed as (
  select seq, token, direction, json_extract_string(data, '$[' || (i - 1) || '].url_token') other
  from pages, range(1, cast(coalesce(json_array_length(data), 0) as bigint) + 1) t(i)),
edges as (
  select seq, case direction when 'followees' then token when 'followers' then other end follower,
              case direction when 'followees' then other when 'followers' then token end followee
  from listed)
select follower, followee, min(seq) first_seq from edges
where follower is not null and followee is not null and follower <> followee
group by follower, followee
"""

PAGE_TEXT_SQL = """
select seq, regexp_replace(body, '(<[^\\n>]*>)+', '', 'g') text
from responses
where status = 200 and meta['spider'] in ('movie_html', 'people_html', 'course_program', 'course_elect')
"""

ACCOUNTS_SQL = """
with a as (
  select seq, body::json -> 'data' d from responses
  where status = 200 and meta['spider'] = 'account' and json_valid(body) and json_type(body) = 'OBJECT'),
t as (
  select seq, i, json_extract_string(d, '$.tabsInfo.tabs[' || (i - 1) || '].title') title,
         json_extract_string(d, '$.tabsInfo.tabs[' || (i - 1) || '].containerid') cid
  from a, range(1, cast(coalesce(json_array_length(d, '$.tabsInfo.tabs'), 0) as bigint) + 1) r(i))
select seq, json_extract_string(d, '$.userInfo.id') uid, json_extract_string(d, '$.userInfo.screen_name') screen_name,
       json_extract_string(d, '$.userInfo.description') description,
       (select t.cid from t where t.seq = a.seq and t.title = '微博' order by t.i limit 1) container_id
from a
"""

FRONTIER_SQL = """
with pages as (
  select seq, body::json -> 'data' data
  from responses
  where status = 200 and meta['spider'] = 'movie_list' and json_valid(body) and json_type(body) = 'OBJECT'
    and json_type(body::json -> 'data') = 'ARRAY'),
listed as (
  select seq, json_extract_string(data, '$[' || (i - 1) || '].id') movie_id
  from pages, range(1, cast(json_array_length(data) as bigint) + 1) t(i)),
catalog as (
  select distinct meta['id'] doc_id from responses
  where status = 200 and meta['id'] is not null
    and ((meta['spider'] = 'movie_html' and regexp_matches(body, '(?s)<div id="info">(.*?)</div>'))
      or (meta['spider'] = 'movie_api' and json_valid(body) and json_type(body) = 'OBJECT')))
select p.seq,
       cast(count(l.movie_id) as integer) seen,
       cast(count(c.doc_id) as integer) skipped,
       coalesce(list_sort(list_distinct(list(l.movie_id) filter (where l.movie_id is not null and c.doc_id is null))), []) new_ids
from pages p left join listed l using (seq) left join catalog c on c.doc_id = l.movie_id
group by p.seq
"""

HTML_TABLE_ROWS_SQL = """
with p as (
  select seq, regexp_replace(body, '[\\r\\n\\t]', '', 'g') b from responses
  where status = 200 and meta['spider'] in ('course_program', 'course_elect')),
t as (select seq, regexp_extract_all(b, '(?i)<table[^>]*>(.*?)</table>', 1)[1] tbl from p),
r as (select seq, regexp_extract_all(tbl, '(?i)<tr[^>]*>(.*?)</tr>', 1) trs from t where tbl is not null),
c as (
  select seq, list_transform(trs, lambda x: list_transform(regexp_extract_all(x, '(?i)<td[^>]*>(.*?)</td>', 1),
                                                           lambda y: case when trim(y) = '&nbsp;' then '' else trim(y) end)) cells
  from r where len(trs) > 0)
select seq, cast(i - 1 as integer) "row", cells[1] header, cells[i] cells from c, range(2, cast(len(cells) as bigint) + 1) t(i)
"""

MOVIES_FROM_JSON_SQL = f"""
with listed as ({LISTED_SQL}),
latest as (
  select movie_id, url l_url, title l_title, rate l_rate
  from (select *, row_number() over (partition by movie_id order by seq desc, pos desc) rn from listed) where rn = 1),
d as (
  select seq, body::json j from responses
  where status = 200 and meta['spider'] = 'movie_api' and json_valid(body) and json_type(body) = 'OBJECT')
select d.seq, json_extract_string(j, '$.id') doc_id,
       coalesce(json_extract_string(j, '$.url'), l.l_url) url,
       coalesce(json_extract_string(j, '$.title'), l.l_title) title,
       coalesce(try_cast(json_extract_string(j, '$.rating.value') as double), l.l_rate) rate,
       coalesce(json_extract_string(j, '$.directors[*].name'), []) directors,
       coalesce(json_extract_string(j, '$.actors[*].name'), []) casts,
       coalesce(json_extract_string(j, '$.genres[*]'), []) genres,
       coalesce(json_extract_string(j, '$.countries[*]'), []) source,
       coalesce(json_extract_string(j, '$.languages[*]'), []) lang,
       coalesce(json_extract_string(j, '$.pubdate[*]'), []) release_date,
       coalesce(json_extract_string(j, '$.durations[*]'), []) runtime,
       coalesce(json_extract_string(j, '$.aka[*]'), []) aliases,
       '' imdb_url,
       coalesce(json_extract_string(j, '$.intro'), '') summary
from d left join latest l on l.movie_id = json_extract_string(j, '$.id')
"""

MICROBLOG_POSTS_SQL = """
with pages as (
  select seq, meta['uid'] uid, try_cast(meta['page'] as integer) page,
         case when json_valid(body) and json_type(body) = 'OBJECT' then json_extract(body, '$.data.cards') end cards
  from responses where status = 200 and meta['spider'] = 'cards'),
first as (select * from (select *, row_number() over (partition by uid, page order by seq) rn from pages) where rn = 1),
marked as (
  select *, coalesce(case when json_type(cards) = 'ARRAY' then json_array_length(cards) end, 0) = 0 empty from first),
cut as (select uid, min(case when empty then page end) cut from marked group by uid),
kept as (select m.* from marked m join cut using (uid) where m.page < 10 and (cut.cut is null or m.page < cut.cut) and not m.empty),
c as (
  select uid, page, cast(i - 1 as integer) idx, json_extract(cards, '$[' || (i - 1) || '].mblog') mb
  from kept, range(1, cast(json_array_length(cards) as bigint) + 1) t(i))
select uid, page, idx, json_extract_string(mb, '$.id') post_id,
       regexp_replace(json_extract_string(mb, '$.text'), '(<[^\\n>]*>)+', '', 'g') text,
       json_extract_string(mb, '$.source') source,
       list_concat(
         coalesce(list_transform(json_extract(mb, '$.pics[*]'),
                  lambda p: coalesce(json_extract_string(p, '$.large.url'), json_extract_string(p, '$.url'))), []),
         coalesce(list_transform(json_extract(mb, '$.retweeted_status.pics[*]'),
                  lambda p: coalesce(json_extract_string(p, '$.large.url'), json_extract_string(p, '$.url'))), [])) pictures
from c where json_type(mb) = 'OBJECT'
"""

PICTURE_MANIFEST_SQL = f"""
with p as ({MICROBLOG_POSTS_SQL})
select uid, post_id, cast(i - 1 as integer) "index", pictures[i] url,
       uid || '_pics/' || post_id || '_' || cast(i - 1 as varchar) || '.png' target
from p, range(1, cast(len(pictures) as bigint) + 1) t(i)
"""

PROFILES_FROM_JSON_SQL = """
with d as (
  select seq, body::json j from responses
  where status = 200 and meta['spider'] = 'people_api' and json_valid(body) and json_type(body) = 'OBJECT'
    and json_extract_string(body, '$.id') is not null)
select seq, json_extract_string(j, '$.id') doc_id, json_extract_string(j, '$.name') name,
       regexp_replace(json_extract_string(j, '$.headline'), '(<[^\\n>]*>)+', '', 'g') headline,
       try_cast(json_extract_string(j, '$.gender') as integer) gender,
       regexp_replace(json_extract_string(j, '$.description'), '(<[^\\n>]*>)+', '', 'g') description,
       coalesce(json_extract_string(j, '$.business.name'), '') business,
       coalesce(json_extract_string(j, '$.location[*].name'), []) locations,
       coalesce(list_transform(json_extract(j, '$.employment[*]'),
                lambda p: coalesce(json_extract_string(p, '$[0].name'), '') || '-' || coalesce(json_extract_string(p, '$[1].name'), '')), [])
         employments,
       coalesce(list_transform(json_extract(j, '$.education[*]'), lambda e: coalesce(json_extract_string(e, '$.name'), '') || '-'), [])
         educations,
       try_cast(json_extract_string(j, '$.voteup_count') as bigint) voteup_cnt,
       try_cast(json_extract_string(j, '$.follower_count') as bigint) follower_cnt,
       try_cast(json_extract_string(j, '$.following_count') as bigint) following_cnt,
       1 status
from d
"""

_PROGRAM_ROWS = f"""
with t as ({HTML_TABLE_ROWS_SQL.replace("('course_program', 'course_elect')", "('course_program')")})"""

PROGRAM_COURSES_SQL = f"""{_PROGRAM_ROWS}
select seq, "row", cells[1] cno, cells[2] cname, cells[3] plan, cells[4] ctype, cells[5] required, cells[6] credit,
       cells[7] "hour", cells[8] term, cells[9] note
from t
"""

SCHEDULES_SQL = f"""
with t as ({HTML_TABLE_ROWS_SQL.replace("('course_program', 'course_elect')", "('course_elect')")}),
n as (select seq, "row", cells[4] cno, cells[5] cname, cells[6] teacher, cells[7] tm, cells[15] action from t),
s as (
  select *, nullif(regexp_extract(tm, '([0-9]+-[0-9]+周)', 1), '') "weeks",
         regexp_extract_all(tm, '(星期[一二三四五])\\s*(上午|下午|晚上)([0-9]+(?:,[0-9]+)*)', 1) w,
         regexp_extract_all(tm, '(星期[一二三四五])\\s*(上午|下午|晚上)([0-9]+(?:,[0-9]+)*)', 2) p,
         regexp_extract_all(tm, '(星期[一二三四五])\\s*(上午|下午|晚上)([0-9]+(?:,[0-9]+)*)', 3) d
  from n)
select seq, "row", cno, cname, teacher,
       regexp_extract(coalesce(action, ''), 'select\\(''([0-9]*)''\\)', 1) action_id,
       "weeks",
       case when "weeks" is null then []
            else list_transform(range(1, len(w) + 1), lambda i: {{'weekday': w[i], 'part': p[i],
                 'periods': split_part(d[i], ',', 1) || '-' || string_split(d[i], ',')[-1]}}) end slots,
       case when "weeks" is null then tm end raw
from s
"""

COURSE_CLASHES_SQL = f"""
with s as ({SCHEDULES_SQL}),
c as (select seq, "row", cname, string_split(replace("weeks", '周', ''), '-')::bigint[] wk, unnest(slots) x from s where "weeks" is not null),
l as (select *, string_split(x.periods, '-')::bigint[] pd from c)
select distinct a.seq, a."row", b."row" other_row, a.cname, b.cname other_cname
from l a join l b on a.seq = b.seq and a."row" < b."row" and a.x.weekday = b.x.weekday and a.x.part = b.x.part
where a.wk[1] <= b.wk[2] and b.wk[1] <= a.wk[2] and a.pd[1] <= b.pd[2] and b.pd[1] <= a.pd[2]
"""

COURSE_FILTER_SQL = f"""
with s as ({SCHEDULES_SQL}),
needle as (select cname text from s order by seq, "row" limit 1)
select seq, "row", cno, cname, teacher,
       case when "weeks" is null then raw
            when len(slots) = 0 then "weeks"
            else "weeks" || ' ' || array_to_string(list_transform(slots, lambda x: concat_ws(' ', x.weekday, x.part, x.periods)), ' ') end
         schedule
from s, needle
where contains(s.cname, needle.text) and coalesce(teacher, '') <> ''
"""

REACHABLE_SQL = f"""
with recursive e as ({FOLLOW_EDGES_SQL}),
u as (select follower a, followee b from e union select followee, follower from e),
seeds as (select distinct follower token from e order by token limit 3),
walk(token, hops) as (
  select token, 0 from seeds
  union
  select u.b, w.hops + 1 from walk w join u on u.a = w.token where w.hops < 3)
select token, cast(min(hops) as integer) hops from walk group by token
"""

# Page state: the data-state attribute of div#data, with the common character references decoded.
PROFILES_FROM_HTML_SQL = """
with raw as (
  select seq, regexp_extract(body, '<div id="data"[^>]*?data-state="([^"]*)"', 1) s
  from responses where status = 200 and meta['spider'] = 'people_html'),
dec as (
  select seq, replace(replace(replace(replace(replace(replace(replace(s, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
         '&#39;', ''''), '&#x27;', ''''), '&nbsp;', ' '), '&amp;', '&') s from raw),
ok as (select seq, s::json j from dec where json_valid(s) and json_type(s) = 'OBJECT'),
u as (
  select seq, json_extract(j, '$.entities.users') users from ok where json_type(json_extract(j, '$.entities.users')) = 'OBJECT'),
f as (select seq, json_extract(users, '$."' || json_keys(users)[1] || '"') x from u where len(json_keys(users)) > 0)
select seq, json_extract_string(x, '$.urlToken') doc_id, json_extract_string(x, '$.name') name,
       regexp_replace(json_extract_string(x, '$.headline'), '(<[^\\n>]*>)+', '', 'g') headline,
       try_cast(json_extract_string(x, '$.gender') as integer) gender,
       regexp_replace(json_extract_string(x, '$.description'), '(<[^\\n>]*>)+', '', 'g') description,
       coalesce(json_extract_string(x, '$.business.name'), '') business,
       coalesce(json_extract_string(x, '$.locations[*].name'), []) locations,
       coalesce(list_transform(json_extract(x, '$.employments[*]'),
                lambda e: coalesce(json_extract_string(e, '$.company.name'), '') || '-' || coalesce(json_extract_string(e, '$.job.name'), '')), [])
         employments,
       coalesce(list_transform(json_extract(x, '$.educations[*]'),
                lambda e: coalesce(json_extract_string(e, '$.school.name'), '') || '-' || coalesce(json_extract_string(e, '$.major.name'), '')), [])
         educations,
       try_cast(json_extract_string(x, '$.voteUpCount') as bigint) voteup_cnt,
       try_cast(json_extract_string(x, '$.thankedCount') as bigint) thanked_cnt,
       try_cast(json_extract_string(x, '$.favoritedCount') as bigint) favorited_cnt,
       try_cast(json_extract_string(x, '$.answerCount') as bigint) answer_cnt,
       try_cast(json_extract_string(x, '$.questionCount') as bigint) question_cnt,
       try_cast(json_extract_string(x, '$.articlesCount') as bigint) article_cnt,
       try_cast(json_extract_string(x, '$.columnsCount') as bigint) column_cnt,
       try_cast(json_extract_string(x, '$.pinsCount') as bigint) pin_cnt,
       try_cast(json_extract_string(x, '$.favoriteCount') as bigint) favorite_cnt,
       try_cast(json_extract_string(x, '$.hostedLiveCount') as bigint) hosted_live_cnt,
       try_cast(json_extract_string(x, '$.participatedLiveCount') as bigint) participated_live_cnt,
       try_cast(json_extract_string(x, '$.followingTopicCount') as bigint) following_topic_cnt,
       try_cast(json_extract_string(x, '$.followingColumnsCount') as bigint) following_column_cnt,
       try_cast(json_extract_string(x, '$.followingQuestionCount') as bigint) following_question_cnt,
       try_cast(json_extract_string(x, '$.followingFavlistsCount') as bigint) following_fav_list_cnt,
       try_cast(json_extract_string(x, '$.followerCount') as bigint) follower_cnt,
       try_cast(json_extract_string(x, '$.followingCount') as bigint) following_cnt,
       1 status
from f where json_extract_string(x, '$.id') is not null
"""

NEIGHBOUR_SETS_SQL = f"""
with e as ({FOLLOW_EDGES_SQL}),
p as (select doc_id from ({PROFILES_FROM_HTML_SQL}) union select doc_id from ({PROFILES_FROM_JSON_SQL})),
t as (select doc_id from p where doc_id is not null union select follower from e union select followee from e)
select t.doc_id, t.doc_id not in (select doc_id from p where doc_id is not null) is_stub,
       coalesce((select list_sort(list(distinct follower)) from e where e.followee = t.doc_id), []) followers,
       coalesce((select list_sort(list(distinct followee)) from e where e.follower = t.doc_id), []) followings
from t
"""

PROFILE_STORE_SQL = f"""
with v as (
  select seq, doc_id, name, follower_cnt from ({PROFILES_FROM_HTML_SQL})
  union all
  select seq, doc_id, name, follower_cnt from ({PROFILES_FROM_JSON_SQL})),
first as (select * from (select *, row_number() over (partition by doc_id order by seq) rn from v where doc_id is not null) where rn = 1),
n as ({NEIGHBOUR_SETS_SQL})
select n.doc_id, f.seq, case when f.doc_id is not null then 1 end status, f.name, f.follower_cnt, n.followers, n.followings
from n left join first f using (doc_id)
"""

# The whole profile job routes first: profile fetches of sign-in redirect urls are dropped.
PROFILE_GRAPH_SQL = PROFILE_STORE_SQL.replace(
    "from responses", "from (select * from responses where url not like '%/account/unhuman%') responses"
)

RETRY_SCHEDULE_SQL = f"""
with f as (select r.url, r.action, r.not_before, row_number() over (partition by r.url order by s.fetched_at, s.seq) n
           from ({ROUTED_SQL}) r join responses s using (seq)),
d as (select url, max(n) n from f where action in ('parse', 'drop') group by url)
select f.url, count(*) filter (action = 'retry') retries, count(*) filter (action = 'backoff') backoffs, max(not_before) next_fetch
from f left join d using (url) where d.n is null or f.n > d.n group by f.url
"""
