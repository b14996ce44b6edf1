"""Brute-force SQL statements of the feed queries, written independently of the Spark plans.

They run on DuckDB over views named like the tables and state what the jobs must return.
"""

CURRENT_EDGES_SQL = """
with ranked as (
  select follower, followee, action, ts,
         row_number() over (partition by follower, followee order by ts desc, event_id desc) rn
  from follow_log)
select follower, followee, ts as since from ranked where rn = 1 and action = 'follow'
"""

DEGREE_COUNTS_SQL = f"""
with e as ({CURRENT_EDGES_SQL}),
u as (select follower uid from follow_log union select followee from follow_log union select uid from posts)
select u.uid,
       (select count(distinct follower) from e where e.followee = u.uid) as followers,
       (select count(distinct followee) from e where e.follower = u.uid) as followees
from u where u.uid is not null
"""

FOLLOWER_LISTS_SQL = f"""
with e as ({CURRENT_EDGES_SQL})
select followee as uid, list(follower order by since, cast(follower as varchar)) as neighbours
from e group by followee
"""

PUSHED_TIMELINES_SQL = """
with p as (select distinct tid, uid, ts from posts),
f as (select distinct event_id, follower, followee, action, ts from follow_log),
last as (
  select p.tid, p.uid, p.ts, f.follower, f.action,
         row_number() over (partition by p.tid, f.follower order by f.ts desc, f.event_id desc) rn
  from p join f on f.followee = p.uid and f.ts <= p.ts),
fol as (select tid, uid, ts, follower from last where rn = 1 and action = 'follow'),
cnt as (select tid, count(*) n from fol group by tid)
select uid as owner, tid, uid as author, ts from p
union
select fol.follower, fol.tid, fol.uid, fol.ts from fol left join cnt using (tid) where coalesce(cnt.n, 0) < 200
"""

REFRESHED_TIMELINES_SQL = f"""
with t as ({PUSHED_TIMELINES_SQL}),
e as ({CURRENT_EDGES_SQL}),
c as (select owner, max(ts) cursor from t group by owner),
p as (select distinct tid, uid, ts from posts)
select owner, tid, author, ts from t
union
select c.owner, p.tid, p.uid, p.ts from c join e on e.follower = c.owner join p on p.uid = e.followee and p.ts >= c.cursor
"""

HOME_TIMELINE_PAGES_SQL = f"""
with r as ({REFRESHED_TIMELINES_SQL}),
k as (select *, row_number() over (partition by owner order by ts desc, cast(tid as varchar) desc) pos from r),
p as (select distinct tid, body, location, original from posts)
select k.owner, cast(k.pos as integer) pos, k.tid, k.author, k.ts, p.body, p.location, coalesce(p.original, true) original
from k join p using (tid) where k.pos <= 20
"""

OWN_POSTS_PAGES_SQL = """
with p as (select distinct tid, uid, ts, body from posts),
k as (select *, row_number() over (partition by uid order by ts, tid) pos from p)
select uid, cast(pos as integer) pos, tid, ts, body from k where pos <= 20
"""

UNFOLLOW_RETRACTED_TIMELINES_SQL = f"""
with t as ({PUSHED_TIMELINES_SQL}),
u as (
  select f.follower, f.followee, f.ts to_ts,
         (select max(g.ts) from follow_log g
           where g.follower = f.follower and g.followee = f.followee and g.action = 'follow'
             and (g.ts < f.ts or (g.ts = f.ts and g.event_id < f.event_id))) from_ts
  from follow_log f where f.action = 'unfollow')
select * from t where not exists (
  select 1 from u where u.follower = t.owner and u.followee = t.author
    and u.from_ts is not null and t.ts >= u.from_ts and t.ts < u.to_ts)
"""

POSTS_SINCE_SQL = """
with p as (select distinct tid, uid, ts from posts where ts >= timestamp '2026-03-01 00:00:00')
select uid, cast(row_number() over (partition by uid order by ts desc, tid desc) as integer) rank, tid, ts from p
"""

TOMBSTONED_TIMELINES_SQL = f"""
with t as ({PUSHED_TIMELINES_SQL})
select * from t where tid not in (select tid from posts where body = '')
"""

HYDRATED_PAGES_SQL = f"""
with h as ({HOME_TIMELINE_PAGES_SQL}),
r as (select owner, pos, tid from h union all select distinct owner, 0, -1 from h),
p as (select distinct tid, uid, body, ts, location, original from posts)
select r.owner, r.pos, r.tid, p.uid, p.body, p.ts, p.location, p.original from r left join p using (tid)
"""

RECIPROCITY_SQL = f"""
with e as (select follower, followee from ({CURRENT_EDGES_SQL}) where follower <> followee)
select a.followee uid, count(*) followers, coalesce(list_sort(list(a.follower) filter (b.follower is not null)), []) mutual,
       count(b.follower) / count(*) share
from e a left join e b on a.follower = b.followee and a.followee = b.follower
group by a.followee
"""

SUGGESTED_FOLLOWS_SQL = f"""
with e as (select follower, followee from ({CURRENT_EDGES_SQL}) where follower <> followee),
c as (
  select a.follower uid, b.followee candidate, count(*) via
  from e a join e b on a.followee = b.follower
  where a.follower <> b.followee and not exists (select 1 from e k where k.follower = a.follower and k.followee = b.followee)
  group by all),
r as (select uid, row_number() over (partition by uid order by via desc, candidate) "rank", candidate, via from c)
select * from r where "rank" <= 10
"""

CURRENT_FEEDS_SQL = f"""
with e as ({CURRENT_EDGES_SQL}),
p as (select distinct * from posts where body is distinct from ''),
t as (
  select owner, tid from ({UNFOLLOW_RETRACTED_TIMELINES_SQL})
  union
  select follower, tid from e join p on p.uid = e.followee and p.ts >= e.since where follower <> followee),
r as (
  select owner, row_number() over (partition by owner order by p.ts desc, cast(tid as varchar) desc) pos, tid, p.uid author, p.ts, p.body, p.location
  from t join p using (tid))
select * from r where pos <= 20
"""

FOLLOWER_HISTORY_SQL = """
with f as (select distinct event_id, follower, followee, action = 'follow' is_on, ts from follow_log),
s as (select *, lag(is_on, 1, false) over (partition by follower, followee order by ts, event_id) was from f),
d as (select followee uid, cast(ts as date) as day, count(*) filter (is_on) gained, count(*) filter (not is_on) lost
      from s where is_on <> was group by 1, 2)
select uid, day, gained, lost, cast(sum(gained - lost) over (partition by uid order by day) as bigint) followers from d
"""

FEED_GAPS_SQL = f"""
with p as (select distinct tid, uid, ts from posts),
f as (select distinct event_id, follower, followee, action, ts from follow_log),
last as (
  select p.tid, p.uid, p.ts, f.follower, f.action,
         row_number() over (partition by p.tid, f.follower order by f.ts desc, f.event_id desc) rn
  from p join f on f.followee = p.uid and f.ts <= p.ts)
select follower as owner, uid as author, count(*) missing, min(ts) oldest, max(ts) newest
from last where rn = 1 and action = 'follow' and follower <> uid
  and (follower, tid) not in (select (owner, tid) from ({PUSHED_TIMELINES_SQL}))
group by 1, 2
"""

TRENDING_WORDS_SQL = """
with w as (select distinct cast(ts as date) as day, uid,
             unnest(regexp_extract_all(lower(body), '\\p{Han}|(?:[^\\P{L}\\p{Han}]|[\\p{N}_])+')) word from posts),
u as (select day, word, count(*) users from w group by 1, 2),
r as (select a.day, a.word, a.users, 7 * a.users / (coalesce(sum(b.users), 0) + 7) rise
      from u a left join u b on b.word = a.word and b.day between a.day - 7 and a.day - 1 group by 1, 2, 3),
k as (select *, row_number() over (partition by day order by rise desc, users desc, word) rank
      from r where day >= (select cast(min(ts) as date) + 7 from posts))
select day, cast(rank as integer) rank, word, users, rise from k where rank <= 10
"""
