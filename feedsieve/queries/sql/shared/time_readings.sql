-- Each distinct time text, the instant that it names in any year, and that instant if plausible.
WITH texts AS (
    SELECT cell, trim(cell, (FROM white_space)) AS s
    FROM (SELECT time_text AS cell FROM feed_cells UNION SELECT event_time FROM delivered_event_cells)
), shapes AS (
    SELECT cell, s,
           regexp_extract(s, '^(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z| UTC|([+-])(\d\d):(\d\d))?)?$',
                          ['y', 'm', 'd', 'h', 'mi', 'sec', 'fraction', 'sign', 'zh', 'zm']) AS iso,
           regexp_extract(s, '^(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?$',
                          ['a', 'b', 'y', 'h', 'mi', 'sec']) AS slashed,
           regexp_extract(lower(s), '^([a-z]{3}) (\d\d?) (\d{4}) (0?[1-9]|1[0-2]):(\d\d)([ap])m$',
                          ['name', 'd', 'y', 'h', 'mi', 'half']) AS named
    FROM texts
), fields AS (
    SELECT cell,
           CASE WHEN regexp_full_match(s, '\d{10,}') THEN try_cast(s AS BIGINT) END AS since_epoch,
           list_transform(CASE
               WHEN regexp_full_match(s, '\d{8}') THEN [s[1:4], s[5:6], s[7:8], '', '', '']
               WHEN iso.y <> '' THEN [iso.y, iso.m, iso.d, iso.h, iso.mi, iso.sec]
               WHEN try_cast(slashed.a AS INTEGER) > 12
                   THEN [slashed.y, slashed.b, slashed.a, slashed.h, slashed.mi, slashed.sec]
               WHEN slashed.y <> ''
                   THEN [slashed.y, slashed.a, slashed.b, slashed.h, slashed.mi, slashed.sec]
               WHEN named.y <> '' THEN [
                   named.y,
                   list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep',
                                  'oct', 'nov', 'dec'], named.name)::VARCHAR,
                   named.d, (try_cast(named.h AS INTEGER) % 12 + if(named.half = 'p', 12, 0))::VARCHAR,
                   named.mi, '']
           END, lambda part: coalesce(try_cast(part AS BIGINT), 0)) AS n,
           left(concat(iso.fraction, '000000'), 6)::BIGINT AS micros,
           CASE WHEN coalesce(iso.sign, '') = '' THEN 0
                WHEN iso.zm < '60' AND iso.zh || iso.zm <= '1800'
                THEN if(iso.sign = '-', -1, 1)
                     * (try_cast(iso.zh AS BIGINT) * 60 + try_cast(iso.zm AS BIGINT)) END AS ahead
    FROM shapes
), instants AS (
    SELECT cell, CASE
               WHEN since_epoch < 253402300800 THEN make_timestamp(since_epoch * 1000000)
               WHEN since_epoch BETWEEN 1000000000000 AND 253402300799999
                   THEN make_timestamp(since_epoch * 1000)
               WHEN n[4] < 24 AND n[5] < 60 AND n[6] < 60
                   THEN try(make_date(n[1], n[2], n[3]))
                        + to_microseconds(((n[4] * 60 + n[5] - ahead) * 60 + n[6]) * 1000000 + micros)
           END AS instant
    FROM fields
)
SELECT cell,
       CASE WHEN year(instant) BETWEEN 1 AND 9999 THEN instant END AS in_any_year,
       CASE WHEN year(instant) BETWEEN 1900 AND year(current_date) + 1 THEN instant END AS time_utc
FROM instants
