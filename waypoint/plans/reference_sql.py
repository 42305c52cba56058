"""The core relations stated as plain SQL (DuckDB dialect) over the raw tables.

These statements say what each job returns in the most direct relational
form - self-joins that build every conversion x session pair, windows over
whole customers - which is fine for checking results on small tables and
exactly what the Spark jobs avoid at scale.  The tests run each statement
over the same Parquet files (registered as views named after the tables)
and compare its rows with the job's.
"""

CLEAN_EVENTS_SQL = """
with kept as (
    select * from web_events
    where event_name in ('session_start', 'form_submit', 'form_start', 'generated_lead', 'file_download')
), flat as (
    select
        cast(try_strptime(event_date, '%Y%m%d') as date) as event_date,
        make_timestamp(event_timestamp) as event_timestamp,
        event_name,
        user_pseudo_id,
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value as ga_session_id,
        list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value as page_location,
        list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value as page_referrer,
        list_filter(event_params, lambda p: p.key = 'form_id')[1].value.string_value as form_id,
        coalesce(nullif(session_traffic_source_last_click.source, '(not set)'),
                 collected_traffic_source.manual_source,
                 list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value) as source,
        coalesce(nullif(session_traffic_source_last_click.medium, '(not set)'),
                 collected_traffic_source.manual_medium,
                 list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value) as medium,
        coalesce(nullif(session_traffic_source_last_click.campaign, '(not set)'),
                 collected_traffic_source.manual_campaign_name,
                 list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value) as campaign,
        coalesce(collected_traffic_source.gclid,
                 list_filter(event_params, lambda p: p.key = 'gclid')[1].value.string_value) as gclid,
        device.category as device_category,
        geo.country as country
    from kept
)
select *, user_pseudo_id || '-' || coalesce(cast(ga_session_id as varchar), 'no-session') as session_uid
from flat
"""

VISITORS_SQL = f"""
with clean as ({CLEAN_EVENTS_SQL})
select user_pseudo_id as anon_id, user_pseudo_id,
       min(event_timestamp) as first_seen_at, max(event_timestamp) as last_seen_at
from clean group by user_pseudo_id
"""

_FEEDERS = f"""
clean as ({CLEAN_EVENTS_SQL}),
visitors as ({VISITORS_SQL.replace('with clean as', 'with clean2 as').replace('from clean group', 'from clean2 group')}),
session_ranked as (
    select *, row_number() over (
        partition by session_uid
        order by event_timestamp, source nulls first, medium nulls first, campaign nulls first,
                 gclid nulls first, form_id nulls first, page_location nulls first,
                 page_referrer nulls first) as rn
    from clean where event_name = 'session_start'
), session_rows as (
    select md5(coalesce(s.session_uid, '<null>') || '-' || cast(epoch_us(s.event_timestamp) as varchar)) as activity_id,
           s.event_timestamp as ts, v.anon_id as customer, 'session_started' as activity,
           s.user_pseudo_id as anonymous_customer_id, cast(null as double) as revenue_impact,
           s.page_location as link,
           to_json({{'session_uid': s.session_uid, 'source': s.source, 'medium': s.medium,
                    'campaign': s.campaign, 'gclid': s.gclid, 'page_referrer': s.page_referrer}}) as feature_json,
           s.session_uid, s.source, s.medium, s.campaign, s.gclid, s.page_referrer,
           cast(null as varchar) as form_id
    from session_ranked s left join visitors v on s.user_pseudo_id = v.user_pseudo_id
    where s.rn = 1
), form_ranked as (
    select *, row_number() over (
        partition by session_uid, event_timestamp
        order by source nulls first, medium nulls first, campaign nulls first, gclid nulls first,
                 form_id nulls first, page_location nulls first, page_referrer nulls first) as rn
    from clean where event_name = 'form_submit'
), form_rows as (
    select md5(coalesce(s.session_uid, '<null>') || '-' || cast(epoch_us(s.event_timestamp) as varchar)) as activity_id,
           s.event_timestamp as ts, v.anon_id as customer, 'form_submitted' as activity,
           s.user_pseudo_id as anonymous_customer_id, cast(null as double) as revenue_impact,
           s.page_location as link,
           to_json({{'session_uid': s.session_uid, 'source': s.source, 'medium': s.medium,
                    'campaign': s.campaign, 'gclid': s.gclid, 'form_id': s.form_id}}) as feature_json,
           s.session_uid, s.source, s.medium, s.campaign, s.gclid,
           cast(null as varchar) as page_referrer, s.form_id
    from form_ranked s left join visitors v on s.user_pseudo_id = v.user_pseudo_id
    where s.rn = 1
), feeders as (
    select * from session_rows union all select * from form_rows
), wide as (
    select *,
        row_number() over (partition by customer, activity order by ts, session_uid nulls first) as activity_occurrence,
        lead(ts) over (partition by customer, activity order by ts, session_uid nulls first) as activity_repeated_at
    from feeders
)"""

_CANONICAL = """activity_id, ts, customer, activity, anonymous_customer_id, revenue_impact, link,
       feature_json, activity_occurrence, activity_repeated_at"""

SESSION_ACTIVITIES_SQL = f"with {_FEEDERS}\nselect {_CANONICAL} from wide where activity = 'session_started'"
FORM_ACTIVITIES_SQL = f"with {_FEEDERS}\nselect {_CANONICAL} from wide where activity = 'form_submitted'"
ACTIVITY_STREAM_SQL = f"with {_FEEDERS}\nselect {_CANONICAL} from wide"

_PAIRS = f"""{_FEEDERS},
pairs as (
    select c.activity_id as conversion_id, s.session_uid, c.customer, s.source, s.medium, s.campaign,
           s.ts as activity_at, c.ts as conversion_at,
           row_number() over (partition by c.activity_id order by s.ts, s.session_uid) as position,
           count(*) over (partition by c.activity_id) as touches
    from wide c join wide s
      on c.customer = s.customer and s.ts < c.ts and s.activity = 'session_started'
    where c.activity = 'form_submitted' and c.customer is not null
)"""

_CREDIT = "conversion_id, session_uid, customer, source, medium, campaign, activity_at, conversion_at"

FIRST_TOUCH_SQL = f"with {_PAIRS}\nselect {_CREDIT}, 1.0::double as credit_weight from pairs where position = 1"
LAST_TOUCH_SQL = f"with {_PAIRS}\nselect {_CREDIT}, 1.0::double as credit_weight from pairs where position = touches"
LINEAR_ATTRIBUTION_SQL = f"with {_PAIRS}\nselect {_CREDIT}, 1.0::double / touches as credit_weight from pairs"
POSITION_BASED_ATTRIBUTION_SQL = f"""with {_PAIRS}
select {_CREDIT},
       case when touches = 1 then 1.0::double
            when touches = 2 then 0.5::double
            when position = 1 or position = touches then 0.4::double
            else 0.2::double / (touches - 2) end as credit_weight
from pairs"""

_MODELS = f"""{_PAIRS},
ft as (select {_CREDIT}, 1.0::double as credit_weight from pairs where position = 1),
lt as (select {_CREDIT}, 1.0::double as credit_weight from pairs where position = touches),
ln as (select {_CREDIT}, 1.0::double / touches as credit_weight from pairs),
pb as (select {_CREDIT},
              case when touches = 1 then 1.0::double when touches = 2 then 0.5::double
                   when position = 1 or position = touches then 0.4::double
                   else 0.2::double / (touches - 2) end as credit_weight from pairs)"""

USER_SUMMARY_SQL = f"""with {_MODELS},
visitors2 as (
    select user_pseudo_id as anon_id, min(event_timestamp) as first_seen_at, max(event_timestamp) as last_seen_at
    from clean group by user_pseudo_id
), stats as (
    select customer,
           count(*) filter (where activity = 'session_started') as num_sessions,
           count(*) filter (where activity = 'form_submitted') as total_conversions,
           first(source order by ts, session_uid) filter (where activity = 'session_started' and source is not null) as first_touch_source,
           first(medium order by ts, session_uid) filter (where activity = 'session_started' and medium is not null) as first_touch_medium,
           first(source order by ts desc, session_uid desc) filter (where activity = 'session_started' and source is not null) as last_touch_source,
           first(medium order by ts desc, session_uid desc) filter (where activity = 'session_started' and medium is not null) as last_touch_medium
    from wide where customer is not null group by customer
), ftc as (
    select customer, first(source order by conversion_at desc, conversion_id desc) as s,
           first(medium order by conversion_at desc, conversion_id desc) as m
    from ft group by customer
), ltc as (
    select customer, first(source order by conversion_at desc, conversion_id desc) as s,
           first(medium order by conversion_at desc, conversion_id desc) as m
    from lt group by customer
)
select v.anon_id, v.first_seen_at, v.last_seen_at,
       coalesce(st.num_sessions, 0)::bigint as num_sessions,
       coalesce(st.total_conversions, 0)::bigint as total_conversions,
       st.first_touch_source, st.first_touch_medium, st.last_touch_source, st.last_touch_medium,
       ftc.s as first_touch_conversion_source, ftc.m as first_touch_conversion_medium,
       ltc.s as last_touch_conversion_source, ltc.m as last_touch_conversion_medium
from visitors2 v
left join stats st on v.anon_id = st.customer
left join ftc on v.anon_id = ftc.customer
left join ltc on v.anon_id = ltc.customer
"""

CHANNEL_SUMMARY_SQL = f"""with {_MODELS},
s as (select source, medium, count(*) as total_sessions from wide
      where activity = 'session_started' group by all),
c as (select source, medium, count(*) as n, count(distinct customer) as u from wide
      where activity = 'form_submitted' group by all),
m_ft as (select source, medium, sum(credit_weight) as w, count(distinct customer) as u from ft group by all),
m_lt as (select source, medium, sum(credit_weight) as w, count(distinct customer) as u from lt group by all),
m_ln as (select source, medium, sum(credit_weight) as w, count(distinct customer) as u from ln group by all),
m_pb as (select source, medium, sum(credit_weight) as w, count(distinct customer) as u from pb group by all)
select s.source, s.medium, s.total_sessions::bigint as total_sessions,
       coalesce(c.n, 0)::bigint as total_conversions, coalesce(c.u, 0)::bigint as total_unique_converters,
       coalesce(m_ft.w, 0)::double as first_touch_conversions, coalesce(m_ft.u, 0)::bigint as first_touch_unique_converters,
       coalesce(m_lt.w, 0)::double as last_touch_conversions, coalesce(m_lt.u, 0)::bigint as last_touch_unique_converters,
       coalesce(m_ln.w, 0)::double as linear_conversions, coalesce(m_ln.u, 0)::bigint as linear_unique_converters,
       coalesce(m_pb.w, 0)::double as position_based_conversions, coalesce(m_pb.u, 0)::bigint as position_based_unique_converters
from s
left join c on s.source is not distinct from c.source and s.medium is not distinct from c.medium
left join m_ft on s.source is not distinct from m_ft.source and s.medium is not distinct from m_ft.medium
left join m_lt on s.source is not distinct from m_lt.source and s.medium is not distinct from m_lt.medium
left join m_ln on s.source is not distinct from m_ln.source and s.medium is not distinct from m_ln.medium
left join m_pb on s.source is not distinct from m_pb.source and s.medium is not distinct from m_pb.medium
"""

_CLEAN = f"with clean as ({CLEAN_EVENTS_SQL})"

DAILY_ACTIVE_VISITORS_SQL = f"""{_CLEAN}
select event_date, count(distinct user_pseudo_id)::bigint as visitors,
       count(distinct session_uid)::bigint as sessions, count(*)::bigint as events
from clean group by event_date"""

DEVICE_COUNTRY_SUMMARY_SQL = f"""{_CLEAN}
select device_category, country,
       count(*) filter (where event_name = 'session_start')::bigint as session_starts,
       count(*) filter (where event_name = 'form_submit')::bigint as form_submits,
       count(distinct user_pseudo_id)::bigint as visitors
from clean group by all"""

DUPLICATE_SESSION_STARTS_SQL = f"""{_CLEAN}
select session_uid, count(*)::bigint as starts, count(distinct event_timestamp)::bigint as distinct_times,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 as spread_seconds
from clean where event_name = 'session_start' group by session_uid having count(*) > 1"""

LATE_ARRIVALS_BY_DAY_SQL = """
with dated as (
    select event_date, cast(try_strptime(event_date, '%Y%m%d') as date) as shard,
           cast(make_timestamp(event_timestamp) - interval 5 hours as date) as own
    from web_events
)
select event_date,
       (case when date_diff('day', own, shard) < 0 then -1
             when date_diff('day', own, shard) > 3 then 4
             else date_diff('day', own, shard) end)::int as lag_days,
       count(*)::bigint as num_rows
from dated where shard is not null group by all"""

EVENT_PARAMS_LONG_SQL = """
select event_date, event_timestamp, event_name, user_pseudo_id, (pos - 1)::int as position,
       event_params[pos].key as param_key, event_params[pos].value.string_value as string_value,
       event_params[pos].value.int_value as int_value, event_params[pos].value.double_value as double_value
from web_events, range(1, coalesce(len(event_params), 0) + 1) as t(pos)"""

DUPLICATE_RAW_EVENTS_SQL = """
with copies as (
    select event_date, count(*) as n from web_events
    group by event_date, event_timestamp, event_name, user_pseudo_id, user_id, event_params,
             event_value_in_usd, session_traffic_source_last_click, collected_traffic_source,
             traffic_source, device, geo
)
select event_date, sum(n)::bigint as num_rows, count(*)::bigint as distinct_rows,
       (sum(n) - count(*))::bigint as extra_copies
from copies group by event_date"""

CHANNEL_RESOLUTION_TIERS_SQL = """
with kept as (
    select case
        when session_traffic_source_last_click.source is not null
             and session_traffic_source_last_click.source <> '(not set)' then 'last_click'
        when collected_traffic_source.manual_source is not null then 'collected'
        when list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value is not null then 'param'
        else 'none' end as tier
    from web_events
    where event_name in ('session_start', 'form_submit', 'form_start', 'generated_lead', 'file_download')
)
select tier, count(*)::bigint as num_events, count(*) / sum(count(*)) over () as share
from kept group by tier"""

ACTIVITY_ID_COLLISIONS_SQL = f"""with {_FEEDERS}
select s.session_uid, s.ts, s.customer from session_rows s
where exists (select 1 from form_rows f where f.session_uid is not distinct from s.session_uid and f.ts = s.ts)"""

ORPHAN_CONVERSIONS_SQL = f"""with {_FEEDERS}
select f.session_uid, f.ts, f.customer, f.source, f.medium from form_rows f
where f.session_uid is null
   or not exists (select 1 from session_rows s where s.session_uid = f.session_uid)"""

UNATTRIBUTED_CONVERSIONS_SQL = f"""with {_PAIRS}
select f.session_uid, f.ts as conversion_at, f.customer, f.source, f.medium,
       case when f.customer is null then 'no_customer' else 'no_prior_session' end as reason
from wide f
where f.activity = 'form_submitted'
  and not exists (select 1 from pairs p where p.conversion_id = f.activity_id)"""

PATH_LENGTH_DISTRIBUTION_SQL = f"""with {_FEEDERS},
counts as (
    select c.activity_id, (select count(*) from wide s where s.activity = 'session_started'
                           and s.customer = c.customer and s.ts < c.ts) as touches
    from wide c where c.activity = 'form_submitted' and c.customer is not null
)
select touches::bigint as touches, count(*)::bigint as conversions, count(*) / sum(count(*)) over () as share
from counts group by touches"""

FORM_SUMMARY_SQL = f"""with {_PAIRS}
select f.form_id, count(*)::bigint as conversions, count(distinct f.customer)::bigint as converters,
       count(*) filter (where exists (select 1 from pairs p where p.conversion_id = f.activity_id))::bigint as credited
from wide f where f.activity = 'form_submitted' group by f.form_id"""

MODEL_CHANNEL_SHARES_SQL = f"""with {_MODELS},
allc as (
    select 'first_touch' as model, * from ft union all select 'last_touch', * from lt
    union all select 'linear_attribution', * from ln union all select 'position_based_attribution', * from pb
), per as (
    select model, source, medium, sum(credit_weight) as credit, count(distinct conversion_id)::bigint as conversions
    from allc group by all
)
select model, source, medium, credit, credit / sum(credit) over (partition by model) as share, conversions
from per"""

CREDIT_SUM_VIOLATIONS_SQL = f"""with {_MODELS},
allc as (
    select 'first_touch' as model, * from ft union all select 'last_touch', * from lt
    union all select 'linear_attribution', * from ln union all select 'position_based_attribution', * from pb
)
select model, conversion_id, sum(credit_weight) as weight_sum, count(*)::bigint as touches
from allc group by all having abs(sum(credit_weight) - 1.0) > 1e-9"""

FIRST_EVER_SESSION_SQL = f"""with {_FEEDERS},
firsts as (
    select customer, session_uid, source, medium, ts from (
        select *, row_number() over (partition by customer order by ts, session_uid) as rn
        from wide where activity = 'session_started' and customer is not null) where rn = 1
)
select c.customer, c.ts as conversion_at, f.session_uid, f.source, f.medium, f.ts as activity_at,
       f.ts < c.ts as is_before
from wide c join firsts f on c.customer = f.customer
where c.activity = 'form_submitted'"""

LAST_EVER_SESSION_SQL = f"""with {_FEEDERS}
select customer, session_uid, source, medium, campaign, ts as activity_at from (
    select *, row_number() over (partition by customer order by ts desc, session_uid desc) as rn
    from wide where activity = 'session_started' and customer is not null) where rn = 1"""

SESSIONS_BEFORE_CONVERSION_SQL = f"""with {_FEEDERS}
select c.customer, c.ts as conversion_at, c.session_uid,
       (select count(*) from wide s where s.activity = 'session_started' and s.customer = c.customer
          and s.ts < c.ts)::bigint as sessions_before,
       (select min(s.ts) from wide s where s.activity = 'session_started' and s.customer = c.customer
          and s.ts < c.ts) as first_session_at
from wide c where c.activity = 'form_submitted'"""

SESSIONS_AFTER_CONVERSION_SQL = f"""with {_FEEDERS}
select c.customer, c.ts as conversion_at, c.session_uid,
       (select count(*) from wide s where s.activity = 'session_started' and s.customer = c.customer
          and s.ts > c.ts)::bigint as sessions_after,
       (select count(*) from wide s where s.activity = 'form_submitted' and s.customer = c.customer
          and s.ts > c.ts)::bigint as conversions_after
from wide c where c.activity = 'form_submitted' and c.customer is not null"""

CONVERSION_REPEAT_INTERVALS_SQL = f"""with {_FEEDERS}
select least(activity_occurrence, 5)::bigint as occurrence,
       floor((epoch_us(activity_repeated_at) - epoch_us(ts)) / 1e6 / 86400)::bigint as gap_days,
       count(*)::bigint as conversions, count(distinct customer)::bigint as customers
from wide where activity = 'form_submitted' and customer is not null and activity_repeated_at is not null
group by all"""

TIME_TO_CONVERT_SQL = f"""with {_PAIRS}
select floor((epoch_us(conversion_at) - epoch_us(activity_at)) / 1e6 / 86400)::bigint as days,
       count(*)::bigint as conversions, avg(touches::double) as avg_touches
from pairs where position = 1 group by all"""

ASSISTED_CONVERSIONS_SQL = f"""with {_PAIRS},
sets as (select distinct conversion_id, source, medium from pairs),
lasts as (select conversion_id, source as ls, medium as lm from pairs where position = touches),
flagged as (
    select s.source, s.medium, (s.source is not distinct from l.ls and s.medium is not distinct from l.lm) as is_last
    from sets s join lasts l using (conversion_id)
)
select source, medium, count(*) filter (where not is_last)::bigint as assisted,
       count(*) filter (where is_last)::bigint as last_click,
       case when count(*) filter (where is_last) > 0
            then count(*) filter (where not is_last) / count(*) filter (where is_last) end as assist_ratio
from flagged group by all"""

_FURTHER = "\n".join(f"""union all select * from (
    select md5(coalesce(s.session_uid, '<null>') || '-' || cast(epoch_us(s.event_timestamp) as varchar)) as activity_id,
           s.event_timestamp as ts, v.anon_id as customer, '{activity}' as activity,
           s.user_pseudo_id as anonymous_customer_id, cast(null as double) as revenue_impact, s.page_location as link,
           to_json({{'session_uid': s.session_uid, 'source': s.source, 'medium': s.medium,
                    'campaign': s.campaign, 'gclid': s.gclid, 'form_id': s.form_id}}) as feature_json,
           s.session_uid, s.source, s.medium, s.campaign, s.gclid, cast(null as varchar) as page_referrer, s.form_id
    from clean s left join visitors v on s.user_pseudo_id = v.user_pseudo_id where event_name = '{event}'
    qualify row_number() over (
        partition by s.session_uid, s.event_timestamp
        order by source nulls first, medium nulls first, campaign nulls first, gclid nulls first,
                 form_id nulls first, page_location nulls first, page_referrer nulls first) = 1)"""
    for activity, event in (("form_started", "form_start"), ("lead_generated", "generated_lead"),
                            ("file_downloaded", "file_download")))

EXTENDED_ACTIVITY_STREAM_SQL = "with " + _FEEDERS.replace(
    "select * from session_rows union all select * from form_rows",
    f"select * from session_rows union all select * from form_rows {_FURTHER}") + f"\nselect {_CANONICAL} from wide"

SESSION_SUMMARY_SQL = f"""with {_FEEDERS},
raw as (
    select distinct * from web_events
), keyed as (
    select *, user_pseudo_id || '-' || coalesce(cast(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]
                                                     .value.int_value as varchar), 'no-session') as session_uid,
           list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value as msec
    from raw
)
select k.session_uid, min(k.user_pseudo_id) as user_pseudo_id, make_timestamp(min(event_timestamp)) as started_at,
       make_timestamp(max(event_timestamp)) as ended_at, count(*) as events,
       count(*) filter (where event_name = 'page_view') as page_views, coalesce(sum(msec), 0) / 1000 as engagement_seconds,
       any_value(s.source) as source, any_value(s.medium) as medium, any_value(s.link) as landing_page,
       (select count(*) from form_rows f where f.session_uid = k.session_uid) as conversions
from keyed k left join session_rows s on s.session_uid = k.session_uid
where k.session_uid is not null group by k.session_uid"""

FORM_FUNNEL_BY_CHANNEL_SQL = f"""with {_FEEDERS},
t2 as (select s.session_uid, min(e.event_timestamp) as at from session_rows s join clean e
       on e.session_uid = s.session_uid and e.event_name = 'form_start' and e.event_timestamp >= s.ts group by all),
t3 as (select t2.session_uid, min(e.event_timestamp) as at from t2 join clean e
       on e.session_uid = t2.session_uid and e.event_name = 'form_submit' and e.event_timestamp >= t2.at group by all),
t4 as (select t3.session_uid, min(e.event_timestamp) as at from t3 join clean e
       on e.session_uid = t3.session_uid and e.event_name = 'generated_lead' and e.event_timestamp >= t3.at group by all)
select source, medium, count(*) as sessions, count(t2.at) as form_starts, count(t3.at) as form_submits, count(t4.at) as leads
from session_rows s left join t2 using (session_uid) left join t3 using (session_uid) left join t4 using (session_uid)
group by all"""

_EMAILS = r"""emails as (
    select contact_id, user_pseudo_id, captured_at, form_id,
           lower(regexp_replace(email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) as email
    from lead_contacts
), valid as (
    select * replace (case when regexp_matches(email, '^[^@]+@[^@\s\pZ.]+(\.[^@\s\pZ.]+)+$') then email end as email)
    from emails
)"""

LEAD_SOURCE_ENRICHMENT_SQL = f"""with {_MODELS}, {_EMAILS},
origin as (
    select c.contact_id, f.activity_id, f.ts from valid c join form_rows f
      on f.customer = c.user_pseudo_id and f.ts <= c.captured_at and coalesce(f.form_id = c.form_id, true)
    qualify row_number() over (partition by c.contact_id order by f.ts desc, f.session_uid desc) = 1
)
select c.contact_id, c.email as email_normalized, o.ts as conversion_at,
       (select count(*) from ln where ln.conversion_id = o.activity_id) as touches,
       ft.source, ft.medium, ft.campaign, lt.source, lt.medium, lt.campaign
from valid c left join origin o using (contact_id)
left join ft on ft.conversion_id = o.activity_id left join lt on lt.conversion_id = o.activity_id"""

ACCOUNT_LINEAR_CREDIT_BY_CHANNEL_SQL = f"""with {_MODELS}, {_EMAILS},
links as (
    select distinct c.user_pseudo_id as customer, a.account_id, a.account_name
    from valid c join crm_accounts a
      on split_part(c.email, '@', 2) = lower(regexp_replace(a.email_domain, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'))
), fan as (select customer, count(*) as k from links group by customer)
select account_id, account_name, source, medium, sum(credit_weight / k) as linear_credit,
       count(distinct conversion_id) as conversions, count(distinct customer) as converters
from ln join links using (customer) join fan using (customer) group by all"""

REFERENCE_SQL = {
    "extended_activity_stream": EXTENDED_ACTIVITY_STREAM_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "form_funnel_by_channel": FORM_FUNNEL_BY_CHANNEL_SQL,
    "lead_source_enrichment": LEAD_SOURCE_ENRICHMENT_SQL,
    "account_linear_credit_by_channel": ACCOUNT_LINEAR_CREDIT_BY_CHANNEL_SQL,
    "clean_events": CLEAN_EVENTS_SQL,
    "visitors": VISITORS_SQL,
    "session_activities": SESSION_ACTIVITIES_SQL,
    "form_activities": FORM_ACTIVITIES_SQL,
    "activity_stream": ACTIVITY_STREAM_SQL,
    "first_touch": FIRST_TOUCH_SQL,
    "last_touch": LAST_TOUCH_SQL,
    "linear_attribution": LINEAR_ATTRIBUTION_SQL,
    "position_based_attribution": POSITION_BASED_ATTRIBUTION_SQL,
    "user_summary": USER_SUMMARY_SQL,
    "channel_summary": CHANNEL_SUMMARY_SQL,
    "daily_active_visitors": DAILY_ACTIVE_VISITORS_SQL,
    "device_country_summary": DEVICE_COUNTRY_SUMMARY_SQL,
    "duplicate_session_starts": DUPLICATE_SESSION_STARTS_SQL,
    "late_arrivals_by_day": LATE_ARRIVALS_BY_DAY_SQL,
    "event_params_long": EVENT_PARAMS_LONG_SQL,
    "duplicate_raw_events": DUPLICATE_RAW_EVENTS_SQL,
    "channel_resolution_tiers": CHANNEL_RESOLUTION_TIERS_SQL,
    "activity_id_collisions": ACTIVITY_ID_COLLISIONS_SQL,
    "orphan_conversions": ORPHAN_CONVERSIONS_SQL,
    "unattributed_conversions": UNATTRIBUTED_CONVERSIONS_SQL,
    "path_length_distribution": PATH_LENGTH_DISTRIBUTION_SQL,
    "form_summary": FORM_SUMMARY_SQL,
    "model_channel_shares": MODEL_CHANNEL_SHARES_SQL,
    "credit_sum_violations": CREDIT_SUM_VIOLATIONS_SQL,
    "first_ever_session": FIRST_EVER_SESSION_SQL,
    "last_ever_session": LAST_EVER_SESSION_SQL,
    "sessions_before_conversion": SESSIONS_BEFORE_CONVERSION_SQL,
    "sessions_after_conversion": SESSIONS_AFTER_CONVERSION_SQL,
    "conversion_repeat_intervals": CONVERSION_REPEAT_INTERVALS_SQL,
    "time_to_convert": TIME_TO_CONVERT_SQL,
    "assisted_conversions": ASSISTED_CONVERSIONS_SQL,
}
