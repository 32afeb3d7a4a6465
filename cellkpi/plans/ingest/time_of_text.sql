-- A value, not a table: the time that the enclosing row's ts_text names.
SELECT CASE WHEN year(on_day) > 0 AND NOT regexp_matches(clock, '^(2[4-9]|[3-9]\d)|:[6-9]')
            THEN on_day + try_cast(coalesce(nullif(clock, ''), '0:00') AS TIME) END
FROM (
    SELECT coalesce(
               try_cast(concat_ws('-', iso.y, iso.m, iso.d) AS DATE),
               try_cast(concat_ws('-', lpad(us.y, 4, '20'), us.a, us.b) AS DATE),
               if(length(us.y) = 4, try_cast(concat_ws('-', us.y, us.b, us.a) AS DATE), NULL)
           ) AS on_day,
           concat(iso.clock, us.clock) AS clock
    FROM (
        SELECT regexp_extract(
                   trim(ts_text, ' '),
                   '^(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?))?$',
                   ['y', 'm', 'd', 'clock']
               ) AS iso,
               regexp_extract(
                   trim(ts_text, ' '),
                   '^(\d\d?)/(\d\d?)/(\d{4}|\d\d)(?: (\d\d?:\d\d(?::\d\d)?))?$',
                   ['a', 'b', 'y', 'clock']
               ) AS us
    )
)
