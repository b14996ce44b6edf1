"""Brute-force SQL statements of the keyed event-log queries, written independently of the Spark plans.

They run on DuckDB over views named like the tables. The token bucket and the progress
reports are row-by-row recursions; the rest are plain window queries.
"""

# Token bucket at 5 requests per second; tokens are scaled by 1,000,000 to stay exact.
ADMISSIONS_SQL = """
with recursive r as (
  select seq, host, ts, epoch_us(ts) us, coalesce(cost, 1)::bigint c,
         row_number() over (partition by host order by ts, seq) rn
  from access_log),
walk(host, rn, seq, ts, clock, tokens, admitted) as (
  select host, rn, seq, ts, us, case when 0 >= c * 1000000 then -c * 1000000 else 0 end::hugeint, 0 >= c * 1000000
  from r where rn = 1
  union all
  select r.host, r.rn, r.seq, r.ts,
         case when (r.us - w.clock) * 5 >= 1000000 then r.us else w.clock end,
         (case when (r.us - w.clock) * 5 >= 1000000 then least(w.tokens + (r.us - w.clock) * 5, r.c * 1000000) else w.tokens end)
           - case when (case when (r.us - w.clock) * 5 >= 1000000 then least(w.tokens + (r.us - w.clock) * 5, r.c * 1000000)
                             else w.tokens end) >= r.c * 1000000 then r.c * 1000000 else 0 end,
         (case when (r.us - w.clock) * 5 >= 1000000 then least(w.tokens + (r.us - w.clock) * 5, r.c * 1000000) else w.tokens end)
           >= r.c * 1000000
  from walk w join r on r.host = w.host and r.rn = w.rn + 1)
select seq, host, ts, admitted from walk
"""

ADMISSION_RATE_SQL = f"""
with d as ({ADMISSIONS_SQL}),
s as (
  select seq, host, epoch_us(ts) us,
         sum(case when admitted then 1 else 0 end) over (partition by host order by ts, seq
             rows between unbounded preceding and current row) admitted_so_far,
         min(epoch_us(ts)) over (partition by host) first_us,
         row_number() over (partition by host order by ts, seq) rn
  from d),
q as (select *, case when us > first_us then admitted_so_far / ((us - first_us) / 1000000.0) end rate from s)
select seq, host, cast(admitted_so_far as bigint) admitted_so_far, rate,
       max(rate) over (partition by host order by rn rows between unbounded preceding and current row) max_rate
from q
"""

SMOOTHED_LABELS_SQL = """
with f as (select distinct device, seq, code from label_frames),
n as (
  select device, seq, code, row_number() over w - 1 n,
         code c0, lag(code, 1, -1) over w c1, lag(code, 2, -1) over w c2, lag(code, 3, -1) over w c3, lag(code, 4, -1) over w c4
  from f window w as (partition by device order by seq)),
s as (
  select device, seq, code, k,
         case ((n - k) % 5 + 5) % 5 when 0 then c0 when 1 then c1 when 2 then c2 when 3 then c3 else c4 end v
  from n, range(5) t(k)),
c as (select *, count(*) over (partition by device, seq, v) cnt from s),
m as (select *, row_number() over (partition by device, seq order by cnt desc, k) pick from c)
select device, seq, code, cast(v as integer) smoothed from m where pick = 1
"""

LABEL_TRANSITIONS_SQL = f"""
with s as ({SMOOTHED_LABELS_SQL})
select s.device, s.seq, s.smoothed,
       s.smoothed <> lag(s.smoothed, 1, -1) over (partition by s.device order by s.seq) changed,
       case when s.code = s.smoothed then l.name end name
from s left join label_names l on l.code = s.smoothed
"""

TRANSFER_REPORTS_SQL = """
with recursive c as (select distinct transfer, seq, started, ts, bytes, size from transfer_chunks),
r as (
  select transfer, seq, ts, epoch_us(ts) us, epoch_us(started) st, size,
         sum(bytes) over (partition by transfer order by seq rows between unbounded preceding and current row) received,
         row_number() over (partition by transfer order by seq) rn
  from c),
walk(transfer, rn, seq, ts, us, received, size, reported, prev_t, prev_r, last_t, last_r) as (
  select transfer, rn, seq, ts, us, received, size, us >= st + 1000000, st, 0::hugeint,
         case when us >= st + 1000000 then us else st end,
         case when us >= st + 1000000 then received else 0 end
  from r where rn = 1
  union all
  select r.transfer, r.rn, r.seq, r.ts, r.us, r.received, r.size, r.us >= w.last_t + 1000000, w.last_t, w.last_r,
         case when r.us >= w.last_t + 1000000 then r.us else w.last_t end,
         case when r.us >= w.last_t + 1000000 then r.received else w.last_r end
  from walk w join r on r.transfer = w.transfer and r.rn = w.rn + 1)
select transfer, seq, ts, cast(received as bigint) received,
       case when size <> 0 then 100.0 * received / size end percent,
       (received - prev_r) / ((us - prev_t) / 1000000.0) rate,
       case when received - prev_r <> 0
            then (size - received) / ((received - prev_r) / ((us - prev_t) / 1000000.0)) end eta
from walk where reported
"""

LIVE_PEERS_SQL = """
with p as (select seq, node, node_port, sender, string_split(message, ' ') parts from peer_messages),
a as (
  select seq, node, node_port, sender, parts[1] cmd, len(parts) n,
         case when parts[1] = 'SRG' then parts[3] else parts[2] end ip,
         case when parts[1] = 'REG' then try_cast(parts[3] as integer)
              when parts[1] = 'SRG' then try_cast(parts[2] as integer) end port
  from p),
e as (
  select seq, node, ip peer, port, case when cmd = 'URE' then 'remove' else 'set' end op from a
  where (cmd = 'REG' and n = 3 and port is not null and not (ip = node and port = node_port) and ip = sender)
     or (cmd = 'SRG' and n = 3 and port is not null and not (ip = node and port = node_port))
     or (cmd = 'URE' and n = 2 and ip = sender)),
l as (select *, row_number() over (partition by node, peer order by seq desc) rn from e)
select node, peer, port from l where rn = 1 and op = 'set'
"""

EDIT_SESSIONS_SQL = """
with e as (
  select distinct on (seq) doc, seq, ts, action, sha1(address || coalesce(user_agent, '')) client
  from edit_log where action in ('key', 'sync') and address is not null),
g as (
  select *, case when lag(ts) over (partition by doc, client order by ts, seq) is null
                   or epoch_us(ts) - epoch_us(lag(ts) over (partition by doc, client order by ts, seq)) >= 500000
                 then 1 else 0 end s
  from e),
n as (select *, sum(s) over (partition by doc, client order by ts, seq rows between unbounded preceding and current row) sid from g)
select doc, client, min(ts) start, max(ts) + interval 500 millisecond "end", count(*) events,
       count(*) filter (where action = 'sync') syncs
from n group by doc, client, sid
"""

LABEL_DWELL_TIMES_SQL = f"""
with s as (select * from ({SMOOTHED_LABELS_SQL}) join (select distinct device, seq, ts from label_frames) using (device, seq)),
m as (select device, seq, ts, smoothed, smoothed is distinct from lag(smoothed) over (partition by device order by seq) starts,
             max_by(ts, seq) over (partition by device) over_at from s),
r as (select device, smoothed as label, epoch_us(coalesce(lead(ts) over (partition by device order by seq), over_at)) - epoch_us(ts) us
      from m where starts)
select device, label, count(*) stays, sum(us)::bigint total_us, max(us) longest_us from r where label <> -1 group by all
"""
