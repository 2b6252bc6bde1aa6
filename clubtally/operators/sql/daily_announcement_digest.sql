-- Announcements per date joined by newlines in sheet order.
, notices AS (
    SELECT seq, CASE WHEN regexp_matches(date, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$')
                     THEN try_cast(replace(trim(date), '/', '-') AS DATE) END AS date, text
    FROM notice_board
)
SELECT date, count(*) AS n, string_agg(text, chr(10) ORDER BY seq) AS text
FROM notices WHERE date IS NOT NULL AND text IS NOT NULL GROUP BY date
