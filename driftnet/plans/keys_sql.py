"""Brute-force SQL statements of the key and geohash queries, written independently of the Spark plans.

They run on DuckDB over views named like the tables and state what the jobs must return.
"""


def _points(nodes: list[str], replicas: int = 3) -> str:
    rows = ", ".join(f"('{n}', {i})" for n in nodes for i in range(replicas))
    return f"""
points as (
  select min(node) node, point from (
    select node, ('0x' || substr(md5(node || ':' || cast(i as varchar)), 25, 8))::ubigint point
    from (values {rows}) v(node, i))
  group by point)"""


def _placement(nodes: list[str], name: str) -> str:
    return f"""
{name} as (
  select k.key, k.hash,
         coalesce((select p.node from {name}_points p where p.point >= k.hash order by p.point limit 1),
                  (select p.node from {name}_points p order by p.point limit 1)) node
  from hashed k)"""


_NODES = ["node-a:6379", "node-b:6379", "node-c:6379", "node-d:6379", "node-e:6379"]
_NODES_AFTER = ["node-a:6379", "node-b:6379", "node-d:6379", "node-e:6379", "node-f:6379"]

_HASHED = """
hashed as (
  select url key, ('0x' || substr(md5(url), 25, 8))::ubigint hash
  from (select distinct url from access_log where url is not null))"""

SHARD_PLACEMENT_SQL = f"""
with {_points(_NODES).replace('points as', 'before_points as', 1)},
{_HASHED},
{_placement(_NODES, 'before')}
select key, cast(hash as bigint) hash, node from before
"""

SHARD_LOAD_SQL = f"""
with placed as ({SHARD_PLACEMENT_SQL})
select node, count(distinct key) keys from placed where node is not null group by node
"""

SHARD_MOVES_SQL = f"""
with {_points(_NODES).replace('points as', 'before_points as', 1)},
{_points(_NODES_AFTER).replace('points as', 'after_points as', 1)},
{_HASHED},
{_placement(_NODES, 'before')},
{_placement(_NODES_AFTER, 'after')}
select b.key, b.node from_node, a.node to_node
from before b join after a using (key)
where b.node is distinct from a.node
"""

TIME_IDS_SQL = """
with r as (
  select seq, epoch_us(ts) // 1000 ms, row_number() over (order by ts, seq) - 1 i from access_log),
s as (
  select seq, i + max(ms * 4096 - i) over (order by i rows between unbounded preceding and current row) slot from r)
select seq,
       ((slot >> 12) << 22) | (1 << 17) | (2 << 12) | (slot & 4095) id,
       slot >> 12 id_ms, 1 datacenter, 2 worker, cast(slot & 4095 as integer) sequence
from s
"""

SHORT_LINKS_SQL = """
with n as (select seq, url, row_number() over (order by seq) - 1 id from access_log),
d as (select 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789' a)
select seq, id,
       substr(a, cast((id // 56800235584) % 62 as integer) + 1, 1) ||
       substr(a, cast((id // 916132832) % 62 as integer) + 1, 1) ||
       substr(a, cast((id // 14776336) % 62 as integer) + 1, 1) ||
       substr(a, cast((id // 238328) % 62 as integer) + 1, 1) ||
       substr(a, cast((id // 3844) % 62 as integer) + 1, 1) ||
       substr(a, cast((id // 62) % 62 as integer) + 1, 1) ||
       substr(a, cast(id % 62 as integer) + 1, 1) code,
       url
from n, d
"""

# Cells by bit-by-bit halving, written as a recursive walk over the 30 bits of precision 6.
POINT_CELLS_SQL = """
with recursive walk(seq, lon, lat, k, lon_lo, lon_hi, lat_lo, lat_hi, bits) as (
  select seq, lon, lat, 0, -180.0::double, 180.0::double, -90.0::double, 90.0::double, ''
  from access_log where lon between -180 and 180 and lat between -90 and 90
  union all
  select seq, lon, lat, k + 1,
         case when k % 2 = 0 and lon >= (lon_lo + lon_hi) / 2 then (lon_lo + lon_hi) / 2 else lon_lo end,
         case when k % 2 = 0 and lon < (lon_lo + lon_hi) / 2 then (lon_lo + lon_hi) / 2 else lon_hi end,
         case when k % 2 = 1 and lat >= (lat_lo + lat_hi) / 2 then (lat_lo + lat_hi) / 2 else lat_lo end,
         case when k % 2 = 1 and lat < (lat_lo + lat_hi) / 2 then (lat_lo + lat_hi) / 2 else lat_hi end,
         bits || case when k % 2 = 0 then (case when lon >= (lon_lo + lon_hi) / 2 then '1' else '0' end)
                      else (case when lat >= (lat_lo + lat_hi) / 2 then '1' else '0' end) end
  from walk where k < 30),
done as (select * from walk where k = 30),
chars as (
  select seq, string_agg(substr('0123456789bcdefghjkmnpqrstuvwxyz',
                                 16 * cast(substr(bits, 5 * g + 1, 1) as integer) + 8 * cast(substr(bits, 5 * g + 2, 1) as integer)
                                 + 4 * cast(substr(bits, 5 * g + 3, 1) as integer) + 2 * cast(substr(bits, 5 * g + 4, 1) as integer)
                                 + cast(substr(bits, 5 * g + 5, 1) as integer) + 1, 1), '' order by g) hash
  from done, range(6) t(g) group by seq)
select a.seq, c.hash, d.lat_lo min_lat, d.lat_hi max_lat, d.lon_lo min_lon, d.lon_hi max_lon
from access_log a left join done d using (seq) left join chars c using (seq)
"""

_AFTER_PLACEMENT_SQL = f"""
with {_points(_NODES_AFTER).replace('points as', 'after_points as', 1)},
{_HASHED},
{_placement(_NODES_AFTER, 'after')}
select key, node from after
"""

SHARD_LOAD_CHANGE_SQL = f"""
select 'before' phase, node, count(distinct key) keys from ({SHARD_PLACEMENT_SQL}) where node is not null group by node
union all
select 'after', node, count(distinct key) from ({_AFTER_PLACEMENT_SQL}) where node is not null group by node
"""

# Cells overlapping each box; each cell's hash comes from a bit-by-bit walk on its centre.
BOX_CELLS_SQL = """
with recursive b as (
  select box_id, min_lon, min_lat, max_lon, max_lat, precision p,
         (5 * precision + 1) // 2 nx, (5 * precision) // 2 ny,
         360.0 / pow(2, (5 * precision + 1) // 2) wx, 180.0 / pow(2, (5 * precision) // 2) wy
  from geo_boxes where min_lon <= max_lon and min_lat <= max_lat),
x as (
  select b.*, xi from b,
    range(greatest(cast(floor((min_lon + 180) / wx) as bigint) - 1, 0),
          least(cast(floor((max_lon + 180) / wx) as bigint) + 1, cast(pow(2, nx) as bigint) - 1) + 1) t(xi)
  where -180 + xi * wx <= max_lon and (-180 + (xi + 1) * wx > min_lon or min_lon = 180)),
c as (
  select x.*, yi from x,
    range(greatest(cast(floor((min_lat + 90) / wy) as bigint) - 1, 0),
          least(cast(floor((max_lat + 90) / wy) as bigint) + 1, cast(pow(2, ny) as bigint) - 1) + 1) t(yi)
  where -90 + yi * wy <= max_lat and (-90 + (yi + 1) * wy > min_lat or min_lat = 90)),
cells as (
  select box_id, p, -90 + yi * wy min_lat, -90 + (yi + 1) * wy max_lat, -180 + xi * wx min_lon, -180 + (xi + 1) * wx max_lon
  from c),
walk(box_id, p, min_lat, max_lat, min_lon, max_lon, k, lo_x, hi_x, lo_y, hi_y, bits) as (
  select box_id, p, min_lat, max_lat, min_lon, max_lon, 0, -180.0::double, 180.0::double, -90.0::double, 90.0::double, ''
  from cells
  union all
  select box_id, p, min_lat, max_lat, min_lon, max_lon, k + 1,
         case when k % 2 = 0 and (min_lon + max_lon) / 2 >= (lo_x + hi_x) / 2 then (lo_x + hi_x) / 2 else lo_x end,
         case when k % 2 = 0 and (min_lon + max_lon) / 2 < (lo_x + hi_x) / 2 then (lo_x + hi_x) / 2 else hi_x end,
         case when k % 2 = 1 and (min_lat + max_lat) / 2 >= (lo_y + hi_y) / 2 then (lo_y + hi_y) / 2 else lo_y end,
         case when k % 2 = 1 and (min_lat + max_lat) / 2 < (lo_y + hi_y) / 2 then (lo_y + hi_y) / 2 else hi_y end,
         bits || case when k % 2 = 0 then (case when (min_lon + max_lon) / 2 >= (lo_x + hi_x) / 2 then '1' else '0' end)
                      else (case when (min_lat + max_lat) / 2 >= (lo_y + hi_y) / 2 then '1' else '0' end) end
  from walk where k < 5 * p),
done as (select * from walk where k = 5 * p),
hashed as (
  select box_id, min_lat, max_lat, min_lon, max_lon,
         string_agg(substr('0123456789bcdefghjkmnpqrstuvwxyz',
                           16 * cast(substr(bits, 5 * g + 1, 1) as integer) + 8 * cast(substr(bits, 5 * g + 2, 1) as integer)
                           + 4 * cast(substr(bits, 5 * g + 3, 1) as integer) + 2 * cast(substr(bits, 5 * g + 4, 1) as integer)
                           + cast(substr(bits, 5 * g + 5, 1) as integer) + 1, 1), '' order by g) hash
  from done, range(12) t(g) where g < p group by box_id, min_lat, max_lat, min_lon, max_lon)
select box_id, hash, min_lat, max_lat, min_lon, max_lon, (min_lat + max_lat) / 2 center_lat, (min_lon + max_lon) / 2 center_lon
from hashed
"""
