"""DuckDB SQL stating what the feed jobs return, used to test them.

Each constant is a query over the feed tables registered as views under
their own names (feed_lines, update_lines, feed_files, loaded_service,
loaded_segment, documents).  The SQL works on the raw JSON text, with no
Spark, so it is an independent statement of each job's result.  Object keys
are looked up with ``json_each`` taking the last occurrence, since a key
given twice counts its last value.
"""


def _get(expr: str, path: str) -> str:
    """JSON value at a dotted path, the last occurrence of each key."""
    for key in path.split("."):
        expr = (
            f"(select je.value from json_each({expr}) je "
            f"where je.key = '{key}' and json_type({expr}) = 'OBJECT' order by je.id desc limit 1)"
        )
    return expr


# Schedule lines in feed order: files by name, then line position.
_KEPT = f"""
kept as (
  select l.line_id, l.file_id, l.line_no, l.value, f.file_name,
         row_number() over (order by f.file_name nulls last, l.file_id, l.line_no) - 1 as id,
         {_get('l.value', 'JsonScheduleV1')} as r
  from feed_lines l
  left join (select distinct file_id, file_name from feed_files) f using (file_id)
  where contains(l.value, 'JsonScheduleV1')
)"""


def _text(expr: str, path: str) -> str:
    """The JSON string at a path; anything else gives NULL."""
    v = _get(expr, path.removeprefix("$."))
    return f"case when json_type({v}) = 'VARCHAR' then json_extract_string({v}, '$') end"


def _date(text: str) -> str:
    pattern = "'^[ \\t]*([0-9]+)-([0-9]+)-([0-9]+)'"
    y = f"cast(regexp_extract({text}, {pattern}, 1) as bigint)"
    m = f"cast(regexp_extract({text}, {pattern}, 2) as bigint)"
    d = f"cast(regexp_extract({text}, {pattern}, 3) as bigint)"
    return (
        f"case when regexp_matches({text}, {pattern}) then cast(make_date({y}, 1, 1) "
        f"+ to_months(cast({m} - 1 as integer)) + to_days(cast({d} - 1 as integer)) as date) end"
    )


_PARENT = f"""
  id,
  {_text('r', '$.CIF_train_uid')} as uid,
  {_text('r', '$.schedule_segment.CIF_train_category')} as train_category,
  {_text('r', '$.schedule_segment.CIF_train_service_code')} as train_service_code,
  {_text('r', '$.schedule_days_runs')} as scheduleDayRuns,
  {_date(_text('r', '$.schedule_start_date'))} as schedule_start_date,
  {_date(_text('r', '$.schedule_end_date'))} as schedule_end_date"""

# Calling points: elements of schedule_location when every one is an object.
_POINTS = f"""
points as (
  select k.id, k.line_id, p.pos, p.e
  from kept k,
  lateral (
    select generate_subscripts(cast({_get('k.r', 'schedule_segment.schedule_location')} as json[]), 1) - 1 as pos,
           unnest(cast({_get('k.r', 'schedule_segment.schedule_location')} as json[])) as e
  ) p
  where json_type({_get('k.r', 'schedule_segment.schedule_location')}) = 'ARRAY'
    and not exists (
      select 1 from (select unnest(cast({_get('k.r', 'schedule_segment.schedule_location')} as json[])) as x) q
      where json_type(q.x) <> 'OBJECT')
)"""

PROJECT_SERVICE_SQL = f"with {_KEPT} select {_PARENT} from kept"

EXPLODE_SEGMENTS_SQL = f"""with {_KEPT}, {_POINTS}
select id as service_id, {_text('e', '$.tiploc_code')} as tiploc,
       {_text('e', '$.departure')} as departure, {_text('e', '$.arrival')} as arrival
from points"""

SPLIT_PARENT_CHILD_SQL = f"""with {_KEPT}, {_POINTS},
parents as (select {_PARENT} from kept),
children as (select id as service_id, {_text('e', '$.tiploc_code')} as tiploc,
       {_text('e', '$.departure')} as departure, {_text('e', '$.arrival')} as arrival from points)
select p.*, c.tiploc, c.departure, c.arrival
from parents p left join children c on c.service_id = p.id"""

FILTER_RECORD_TYPE_SQL = """
select line_id from feed_lines where contains(value, 'JsonScheduleV1')
union all
select line_id from update_lines where contains(value, 'JsonScheduleV1')"""

ASSIGN_ORDINALS_SQL = """
select l.line_id,
       row_number() over (order by f.file_name nulls last, l.file_id, l.line_no) - 1 as ordinal
from feed_lines l left join (select distinct file_id, file_name from feed_files) f using (file_id)"""

EXTRACT_OPTIONAL_STRINGS_SQL = f"""with {_KEPT}
select line_id, {_text('r', '$.CIF_train_uid')} as uid,
       {_text('r', '$.schedule_days_runs')} as schedule_days_runs,
       {_text('r', '$.schedule_segment.CIF_train_category')} as train_category,
       {_text('r', '$.schedule_segment.CIF_train_service_code')} as train_service_code
from kept"""

EXTRACT_REQUIRED_STRINGS_SQL = f"""with {_KEPT}, {_POINTS}
select line_id, cast(pos as integer) as position, {_text('e', '$.tiploc_code')} as tiploc_code from points"""

EXTRACT_OBJECT_ARRAY_SQL = f"""with {_KEPT}, {_POINTS}
select k.line_id, cast(count(p.pos) as integer) as n_objects
from kept k left join points p on p.line_id = k.line_id
group by k.line_id"""

PARSE_DATES_SQL = f"""with {_KEPT}
select line_id, {_date(_text('r', '$.schedule_start_date'))} as schedule_start_date,
       {_date(_text('r', '$.schedule_end_date'))} as schedule_end_date
from kept"""

# Kind of a raw line: blank, malformed, not_object, or the first key as written.
_KIND = r"""case
  when regexp_matches(value, '^[ \t\n\f\r\x0B]*$') then 'blank'
  when not json_valid(value) then 'malformed'
  when json_type(value) <> 'OBJECT' then 'not_object'
  else regexp_extract(value, '^[ \t\r\n]*\{[ \t\r\n]*"((?:[^"\\]|\\.)*)"', 1)
end"""

RECORD_TYPE_COUNTS_SQL = f"""
select file_id, {_KIND} as kind, count(*) as n_lines
from (select file_id, value from feed_lines union all select file_id, value from update_lines)
group by all"""

REPEATED_SCHEDULE_RECORDS_SQL = """
select file_id, min(line_no) as first_line_no, count(*) as n_copies
from (select file_id, line_no, value from feed_lines union all select file_id, line_no, value from update_lines)
where contains(value, 'JsonScheduleV1')
group by file_id, value having count(*) >= 2"""

ORPHAN_SEGMENTS_SQL = """
select s.* from loaded_segment s
where s.service_id is null or s.service_id not in (select id from loaded_service)"""

CHILDLESS_SERVICES_SQL = """
select id, rtrim(uid) as uid, schedule_start_date, schedule_end_date from loaded_service
where id not in (select service_id from loaded_segment where service_id is not null)"""

OUT_OF_ORDER_FILES_SQL = """
with f as (select distinct * from feed_files)
select a.file_id, a.file_name,
       case when a.arrived_at is null then 'unknown' else 'overtaken' end as status,
       cast(floor(epoch_us(a.arrived_at - a.extracted_at) / 60000000.0) as bigint) as lateness
from f a
where a.arrived_at is null
   or exists (select 1 from f b where b.feed_kind = a.feed_kind and b.extracted_at > a.extracted_at
              and b.arrived_at < a.arrived_at)"""


def _numbered(index: str, text: str) -> str:
    """The index right-aligned to at least two characters, a space, the text."""
    return f"(case when {index} between 0 and 9 then ' ' else '' end || cast({index} as varchar) || ' ' || {text})"


FORMAT_NUMBERED_LINES_SQL = f"select line_id, {_numbered('line_no', 'value')} as formatted from feed_lines"

NUMBERED_LISTING_SQL = f"""
select id, {_numbered('id', 'value')} as line from (
  select l.value, row_number() over (order by f.file_name nulls last, l.file_id, l.line_no) - 1 as id
  from feed_lines l left join (select distinct file_id, file_name from feed_files) f using (file_id))"""

MAP_LINES_SQL = "select line_id, cast(length(value) as bigint) as n_chars from feed_lines"

NUMBER_DOCUMENT_LINES_SQL = f"""
with parts as (
  select doc_id, unnest(generate_series(0, len(string_split(text, chr(10))) - 1)) as line_no,
         unnest(string_split(text, chr(10))) as line
  from documents)
select row_number() over (order by doc_id, line_no) - 1 as id, doc_id, cast(line_no as integer) as line_no,
       {_numbered('row_number() over (order by doc_id, line_no) - 1', 'line')} as line
from parts"""

CALLS_PER_TIPLOC_SQL = f"""with {_KEPT}, {_POINTS},
children as (select id as service_id, {_text('e', '$.tiploc_code')} as tiploc,
       {_text('e', '$.departure')} as departure from points)
select tiploc, count(*) as n_calls, count(distinct service_id) as n_services, count(departure) as n_departures
from children group by tiploc"""

SCHEDULES_PER_UID_SQL = f"""
with kept as (
  select {_get('value', 'JsonScheduleV1')} as r from feed_lines
  where contains(value, 'JsonScheduleV1') and json_valid(value) and json_type(value) = 'OBJECT'
)
select {_text('r', '$.CIF_train_uid')} as uid, count(*) as n_records,
       count(distinct {_text('r', '$.schedule_start_date')}) as n_start_dates
from kept where json_type(r) = 'OBJECT' group by 1"""

_VALID_LINES = """(select line_id, file_id, line_no, value from feed_lines
  union all select line_id, file_id, line_no, value from update_lines) l"""

FEED_HEADERS_SQL = f"""
with h as (
  select file_id, line_no, {_get('value', 'JsonTimetableV1')} as r from {_VALID_LINES}
  where contains(value, 'JsonTimetableV1') and json_valid(value) and json_type(value) = 'OBJECT'
)
select file_id, line_no, {_text('r', '$.Metadata.type')} as feed_type,
       case when json_type({_get('r', 'Metadata.sequence')}) in ('BIGINT', 'UBIGINT')
            then cast({_get('r', 'Metadata.sequence')} as bigint) end as sequence,
       case when json_type({_get('r', 'timestamp')}) in ('BIGINT', 'UBIGINT')
            then make_timestamp(cast({_get('r', 'timestamp')} as bigint) * 1000000) end as extract_ts
from h where json_type(r) = 'OBJECT'"""

IMPORT_ASSOCIATIONS_SQL = f"""
with a as (
  select line_id, {_get('value', 'JsonAssociationV1')} as r from {_VALID_LINES}
  where contains(value, 'JsonAssociationV1') and json_valid(value) and json_type(value) = 'OBJECT'
)
select line_id,
  {_text('r', '$.main_train_uid')} as main_train_uid, {_text('r', '$.assoc_train_uid')} as assoc_train_uid,
  {_text('r', '$.category')} as category, {_text('r', '$.location')} as location,
  {_text('r', '$.CIF_stp_indicator')} as CIF_stp_indicator,
  {_date(_text('r', '$.assoc_start_date'))} as assoc_start_date,
  {_date(_text('r', '$.assoc_end_date'))} as assoc_end_date
from a where json_type(r) = 'OBJECT'"""

IMPORT_TIPLOCS_SQL = f"""
with t as (
  select l.file_id, l.line_no, f.extracted_at, f.file_name, {_get('l.value', 'TiplocV1')} as r
  from {_VALID_LINES} left join (select distinct file_id, extracted_at, file_name from feed_files) f using (file_id)
  where contains(l.value, 'TiplocV1') and json_valid(l.value) and json_type(l.value) = 'OBJECT'
), rec as (
  select {_text('r', '$.tiploc_code')} as tiploc_code, {_text('r', '$.nalco')} as nalco,
    {_text('r', '$.stanox')} as stanox, {_text('r', '$.crs_code')} as crs_code,
    {_text('r', '$.description')} as description, {_text('r', '$.tps_description')} as tps_description,
    {_text('r', '$.transaction_type')} as transaction_type, file_id, line_no, extracted_at, file_name
  from t where json_type(r) = 'OBJECT'
), ranked as (
  select *, row_number() over (partition by tiploc_code order by extracted_at desc, file_name desc, line_no desc) as k
  from rec where tiploc_code is not null
)
select tiploc_code, nalco, stanox, crs_code, description, tps_description, file_id, line_no
from ranked where k = 1 and coalesce(transaction_type, '') <> 'Delete'"""

END_BEFORE_START_SQL = f"""with {_KEPT}, p as (select {_PARENT} from kept)
select id, uid, schedule_start_date, schedule_end_date from p where schedule_end_date < schedule_start_date"""

CHECK_PRIMARY_KEY_SQL = f"""with {_KEPT}
select k.id, 'already_loaded' as reason, cast(1 as bigint) as n_rows
from kept k where k.id in (select id from loaded_service)"""

RECONCILE_LOADED_SERVICES_SQL = f"""with {_KEPT}, n as (select {_PARENT} from kept),
j as (
  select coalesce(n.id, o.id) as id, n.id is not null as has_new, o.id is not null as has_old,
    (rtrim(n.uid) is distinct from rtrim(o.uid))::int
    + (rtrim(n.train_category) is distinct from rtrim(o.train_category))::int
    + (rtrim(n.train_service_code) is distinct from rtrim(o.train_service_code))::int
    + (rtrim(n.scheduleDayRuns) is distinct from rtrim(o.scheduledayruns))::int
    + (n.schedule_start_date is distinct from o.schedule_start_date)::int
    + (n.schedule_end_date is distinct from o.schedule_end_date)::int as diff
  from n full outer join loaded_service o on n.id = o.id
)
select id, case when not has_old then 'only_new' when not has_new then 'only_loaded' else 'changed' end as status,
       cast(case when has_new and has_old then diff else 0 end as integer) as n_changed
from j where not has_old or not has_new or diff > 0"""

CONFORM_TO_TABLE_SQL = f"""with {_KEPT}, p as (select {_PARENT} from kept)
select cast(id as integer) as id,
  case when uid is not null then rpad(rtrim(uid), 6, ' ') end as uid,
  case when train_category is not null then rpad(rtrim(train_category), 10, ' ') end as train_category,
  case when train_service_code is not null then rpad(rtrim(train_service_code), 10, ' ') end as train_service_code,
  case when scheduleDayRuns is not null then rpad(rtrim(scheduleDayRuns), 7, ' ') end as scheduleDayRuns,
  schedule_start_date, schedule_end_date
from p"""


def _points_from(source: str, name: str = "pts") -> str:
    """Calling points (line_id, pos, e) of records r in ``source``, for all-object arrays only."""
    loc = _get("k.r", "schedule_segment.schedule_location")
    return f"""
{name} as (
  select k.line_id, p.pos, p.e
  from {source} k,
  lateral (select generate_subscripts(cast({loc} as json[]), 1) - 1 as pos, unnest(cast({loc} as json[])) as e) p
  where json_type(k.r) = 'OBJECT' and json_type({loc}) = 'ARRAY'
    and not exists (select 1 from (select unnest(cast({loc} as json[])) as x) q where json_type(q.x) <> 'OBJECT')
)"""


_BOTH_LINES = """lines as (
  select line_id, file_id, line_no, value from feed_lines
  union all select line_id, file_id, line_no, value from update_lines
)"""

# Schedule lines of both tables, parsed where valid: r is the record (NULL when absent).
_SCHEDULE_LINES = f"""{_BOTH_LINES},
sk as (
  select line_id, file_id, line_no, json_valid(value) as ok,
         case when json_valid(value) and json_type(value) = 'OBJECT' then {_get('value', 'JsonScheduleV1')} end as r
  from lines where contains(value, 'JsonScheduleV1')
)"""

LENIENT_DATE_REPORT_SQL = f"""with {_KEPT},
t as (
  select line_id, 'schedule_start_date' as field, {_text('r', '$.schedule_start_date')} as raw_text from kept
  union all
  select line_id, 'schedule_end_date' as field, {_text('r', '$.schedule_end_date')} as raw_text from kept
)
select line_id, field, raw_text, {_date('raw_text')} as parsed_date
from t where raw_text <> strftime({_date('raw_text')}, '%Y-%m-%d')"""

WIDTH_VIOLATIONS_SQL = f"""with {_SCHEDULE_LINES}, {_points_from("(select * from sk where ok and json_type(r) = 'OBJECT')")},
v as (
  select line_id, 'CIF_train_uid' as field, -1 as position, {_text('r', '$.CIF_train_uid')} as text, 6 as width
  from sk where ok and json_type(r) = 'OBJECT'
  union all select line_id, 'CIF_train_category', -1, {_text('r', '$.schedule_segment.CIF_train_category')}, 10
  from sk where ok and json_type(r) = 'OBJECT'
  union all select line_id, 'CIF_train_service_code', -1, {_text('r', '$.schedule_segment.CIF_train_service_code')}, 10
  from sk where ok and json_type(r) = 'OBJECT'
  union all select line_id, 'schedule_days_runs', -1, {_text('r', '$.schedule_days_runs')}, 7
  from sk where ok and json_type(r) = 'OBJECT'
  union all select line_id, 'tiploc_code', pos, {_text('e', '$.tiploc_code')}, 40 from pts
  union all select line_id, 'departure', pos, {_text('e', '$.departure')}, 6 from pts
  union all select line_id, 'arrival', pos, {_text('e', '$.arrival')}, 6 from pts
)
select line_id, field, cast(position as integer) as position, cast(length(rtrim(text)) as integer) as length
from v where text is not null and length(rtrim(text)) > width"""

QUARANTINE_SCHEDULE_RECORDS_SQL = f"""with {_SCHEDULE_LINES}, {_points_from("(select * from sk where ok and json_type(r) = 'OBJECT')")},
pf as (
  select line_id,
    bool_or({_text('e', '$.tiploc_code')} is null) as bad_tiploc,
    bool_or(coalesce(length(rtrim({_text('e', '$.tiploc_code')})) > 40, false)
         or coalesce(length(rtrim({_text('e', '$.departure')})) > 6, false)
         or coalesce(length(rtrim({_text('e', '$.arrival')})) > 6, false)) as wide
  from pts group by line_id
),
f as (
  select sk.line_id, sk.file_id, sk.line_no,
    case
      when not sk.ok then 'malformed_json'
      when sk.r is null or json_type(sk.r) <> 'OBJECT' then 'not_a_schedule'
      when {_date(_text('sk.r', '$.schedule_start_date'))} is null then 'bad_start_date'
      when {_date(_text('sk.r', '$.schedule_end_date'))} is null then 'bad_end_date'
      when coalesce(pf.bad_tiploc, false) then 'bad_tiploc'
      when coalesce(length(rtrim({_text('sk.r', '$.CIF_train_uid')})) > 6, false)
        or coalesce(length(rtrim({_text('sk.r', '$.schedule_segment.CIF_train_category')})) > 10, false)
        or coalesce(length(rtrim({_text('sk.r', '$.schedule_segment.CIF_train_service_code')})) > 10, false)
        or coalesce(length(rtrim({_text('sk.r', '$.schedule_days_runs')})) > 7, false)
        or coalesce(pf.wide, false) then 'too_wide'
    end as reason
  from sk left join pf using (line_id)
)
select * from f where reason is not null"""

RECONCILE_LOADED_SEGMENTS_SQL = f"""with {_KEPT}, {_POINTS},
n as (
  select id as service_id, rtrim({_text('e', '$.tiploc_code')}) as t, rtrim({_text('e', '$.departure')}) as d,
         rtrim({_text('e', '$.arrival')}) as a, count(*) as c
  from points group by all
),
o as (
  select service_id, rtrim(tiploc) as t, rtrim(departure) as d, rtrim(arrival) as a, count(*) as c
  from loaded_segment group by all
),
j as (
  select coalesce(n.service_id, o.service_id) as service_id, coalesce(n.c, 0) as x, coalesce(o.c, 0) as y
  from n full outer join o
    on n.service_id is not distinct from o.service_id and n.t is not distinct from o.t
   and n.d is not distinct from o.d and n.a is not distinct from o.a
)
select service_id, sum(x)::bigint as n_new, sum(y)::bigint as n_loaded,
       sum(greatest(x - y, 0))::bigint as n_only_new, sum(greatest(y - x, 0))::bigint as n_only_loaded
from j group by service_id
having sum(greatest(x - y, 0)) + sum(greatest(y - x, 0)) > 0"""

FEED_FILE_INTEGRITY_SQL = """
with files as (select distinct file_id, feed_kind from feed_files),
l as (
  select file_id, line_no, value, 'full' as tbl from feed_lines
  union all select file_id, line_no, value, 'update' as tbl from update_lines
),
objects as materialized (
  select file_id, line_no, value from l where json_valid(value) and json_type(value) = 'OBJECT'
),
marks as (
  select file_id, line_no,
    json_type(json_extract(value, '$.JsonTimetableV1')) = 'OBJECT' as is_header,
    coalesce(json_extract(value, '$.EOF') = 'true'::json, false) as is_eof
  from objects
),
per as (
  select file_id, count(*) as n, count(distinct line_no) as nd, min(line_no) as lo, max(line_no) as hi,
    bool_or(tbl = 'full') as in_full, bool_or(tbl = 'update') as in_update
  from l group by file_id
),
j as (
  select coalesce(p.file_id, f.file_id) as file_id, f.feed_kind, p.n, p.nd, p.lo, p.hi, p.in_full, p.in_update,
    exists (select 1 from marks m where m.file_id = p.file_id and m.line_no = 0 and m.is_header) as has_header,
    exists (select 1 from marks m where m.file_id = p.file_id and m.line_no = p.hi and m.is_eof) as has_eof
  from per p full outer join files f on p.file_id = f.file_id
)
select file_id, 'no_lines' as fault from j where n is null
union all select file_id, 'not_in_manifest' from j where n is not null and feed_kind is null
union all select file_id, 'wrong_table' from j where n is not null and feed_kind is not null
  and ((feed_kind = 'full' and in_update) or (feed_kind = 'update' and in_full))
union all select file_id, 'line_gap' from j where n is not null and not (lo = 0 and hi = n - 1 and nd = n)
union all select file_id, 'no_header' from j where n is not null and not has_header
union all select file_id, 'no_eof' from j where n is not null and not has_eof"""

UPSERT_SERVICES_BY_ID_SQL = f"""with {_KEPT}, {_POINTS},
np as (select {_PARENT} from kept),
parents as (
  select id, uid, train_category, train_service_code, scheduleDayRuns as scheduledayruns,
         schedule_start_date, schedule_end_date from np
  union all
  select id, uid, train_category, train_service_code, scheduledayruns, schedule_start_date, schedule_end_date
  from loaded_service where id not in (select id from np)
),
children as (
  select id as service_id from points
  union all select service_id from loaded_segment where service_id not in (select id from np)
)
select p.id, rtrim(p.uid) as uid, rtrim(p.train_category) as train_category,
       rtrim(p.train_service_code) as train_service_code, rtrim(p.scheduledayruns) as scheduledayruns,
       p.schedule_start_date, p.schedule_end_date, count(c.service_id) as n_children
from parents p left join children c on c.service_id = p.id
group by all"""

APPLY_UPDATE_FEEDS_SQL = f"""with
uk as (
  select u.line_id, u.file_id, u.line_no, f.extracted_at, f.file_name, json_valid(u.value) as ok,
         case when json_valid(u.value) and json_type(u.value) = 'OBJECT' then {_get('u.value', 'JsonScheduleV1')} end as r
  from update_lines u left join (select distinct file_id, extracted_at, file_name from feed_files) f using (file_id)
  where contains(u.value, 'JsonScheduleV1')
), {_points_from("(select * from uk where ok and json_type(r) = 'OBJECT')")},
pf as (
  select line_id,
    bool_or({_text('e', '$.tiploc_code')} is null) as bad_tiploc,
    bool_or(coalesce(length(rtrim({_text('e', '$.tiploc_code')})) > 40, false)
         or coalesce(length(rtrim({_text('e', '$.departure')})) > 6, false)
         or coalesce(length(rtrim({_text('e', '$.arrival')})) > 6, false)) as wide
  from pts group by line_id
),
rec as (
  select uk.line_id, uk.extracted_at, uk.file_name, uk.line_no,
    {_text('uk.r', '$.transaction_type')} as action,
    {_text('uk.r', '$.CIF_train_uid')} as uid,
    {_text('uk.r', '$.schedule_segment.CIF_train_category')} as train_category,
    {_text('uk.r', '$.schedule_segment.CIF_train_service_code')} as train_service_code,
    {_text('uk.r', '$.schedule_days_runs')} as scheduledayruns,
    {_date(_text('uk.r', '$.schedule_start_date'))} as schedule_start_date,
    {_date(_text('uk.r', '$.schedule_end_date'))} as schedule_end_date,
    case
      when not uk.ok then 'malformed_json'
      when uk.r is null or json_type(uk.r) <> 'OBJECT' then 'not_a_schedule'
      when {_date(_text('uk.r', '$.schedule_start_date'))} is null then 'bad_start_date'
      when {_date(_text('uk.r', '$.schedule_end_date'))} is null
           and {_text('uk.r', '$.transaction_type')} is distinct from 'Delete' then 'bad_end_date'
      when coalesce(pf.bad_tiploc, false) then 'bad_tiploc'
      when coalesce(length(rtrim({_text('uk.r', '$.CIF_train_uid')})) > 6, false)
        or coalesce(length(rtrim({_text('uk.r', '$.schedule_segment.CIF_train_category')})) > 10, false)
        or coalesce(length(rtrim({_text('uk.r', '$.schedule_segment.CIF_train_service_code')})) > 10, false)
        or coalesce(length(rtrim({_text('uk.r', '$.schedule_days_runs')})) > 7, false)
        or coalesce(pf.wide, false) then 'too_wide'
      when {_text('uk.r', '$.transaction_type')} is null
        or {_text('uk.r', '$.transaction_type')} not in ('Create', 'Delete') then 'bad_transaction_type'
    end as reason
  from uk left join pf using (line_id)
),
ranked as (
  select *, row_number() over (partition by rtrim(uid), schedule_start_date
                               order by extracted_at desc, file_name desc, line_no desc) as k
  from rec where reason is null and uid is not null
),
last as (select * exclude (k) from ranked where k = 1),
fin as (select * from last union all select * from rec where reason is null and uid is null),
base as (select coalesce(max(id), -1) as top from loaded_service),
kept as (
  select s.* from loaded_service s
  where not exists (select 1 from last l where rtrim(s.uid) = rtrim(l.uid) and s.schedule_start_date = l.schedule_start_date)
),
created as (
  select (select top from base) + 1 + line_id as id, line_id, uid, train_category, train_service_code,
         scheduledayruns, schedule_start_date, schedule_end_date
  from fin where action = 'Create'
),
parents as (
  select id, uid, train_category, train_service_code, scheduledayruns, schedule_start_date, schedule_end_date from kept
  union all
  select id, uid, train_category, train_service_code, scheduledayruns, schedule_start_date, schedule_end_date from created
),
children as (
  select service_id from loaded_segment where service_id in (select id from kept)
  union all select c.id from pts p join created c using (line_id)
)
select p.id, rtrim(p.uid) as uid, rtrim(p.train_category) as train_category,
       rtrim(p.train_service_code) as train_service_code, rtrim(p.scheduledayruns) as scheduledayruns,
       p.schedule_start_date, p.schedule_end_date, count(c.service_id) as n_children
from parents p left join children c on c.service_id = p.id
group by all"""
